"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written and read back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.line_quality import clean_lines
from paylake.llm.mixing import mix_to_targets, with_topics
from paylake.llm.near_duplicates import drop_near_duplicates
from paylake.llm.packing import pack_documents
from paylake.llm.site_lines import drop_site_boilerplate
from paylake.llm.staging import documents, stage


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    changed = docs.withColumn("text", text)
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(columns)


def _tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop bad lines, and the documents that the quality rules reject."""
    return _with_text(clean_lines(docs).where("kept"), F.col("clean_text"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the lines that are frequent in their source."""
    return _with_text(drop_site_boilerplate(docs), F.col("text"), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents so that source, language and topic have their target shares of tokens."""
    return mix_to_targets(with_topics(docs, tokenizer_file=_tokenizer_file())).where("kept").select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs, _tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``."""
    docs = documents(spark, root)
    for name, function in STAGES:
        docs = stage(function(spark, docs, root), name.replace(" ", "-"))
    return docs
