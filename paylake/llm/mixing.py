"""Mix documents to target token shares in several dimensions at once, by iterative proportional fitting."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.packing import word_tokenizer
from paylake.llm.staging import documents, stage
from paylake.llm.words import ODD, text_slices

DIMENSIONS = ("source", "lang", "topic")
PROFILE = 32  # groups that tokens are hashed to


def word_profile(text: Column | str, tokenizer_file: str) -> Column:
    """``tokens``, the number of a text's tokens, and ``profile``, the damped shares of ``PROFILE`` groups of tokens among them."""

    @F.arrow_udf("tokens long, profile array<double>")
    def profiled(texts: pa.Array) -> pa.Array:
        tokenizer, tokens, profiles = word_tokenizer(tokenizer_file), [np.zeros(0, np.int64)], [np.zeros((0, PROFILE))]
        for part in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
            first, ids = tokenizer.encode(part.column("text"))
            tokens.append(np.diff(first))
            group = (ids.astype(np.uint64) * ODD >> np.uint64(40)) % np.uint64(PROFILE)
            places = np.repeat(np.arange(part.num_rows) * PROFILE, tokens[-1]) + group.astype(np.int64)
            counts = np.bincount(places, minlength=part.num_rows * PROFILE).reshape(-1, PROFILE)
            profiles.append(np.sqrt(counts / np.maximum(tokens[-1], 1)[:, None]))
        values = np.concatenate(profiles)
        lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * PROFILE, values.ravel())
        return pa.StructArray.from_arrays([np.concatenate(tokens), lists], ["tokens", "profile"])

    return profiled(text)


def with_topics(
    docs: DataFrame, text: str = "text", lang: str = "lang", topics: int = 8, seed: int = 7, tokenizer_file: str | None = None,
    carry_text: bool = True,
) -> DataFrame:
    """``docs`` with ``tokens``, its number of tokens, and ``topic``, a cluster of its words.

    Documents are clustered by how their words differ from the average of their language, since otherwise each topic would be a
    language.  Tokens are those of ``tokenizer_file``, by default the one that ``packed_documents`` uses.  The clusters are fitted on all
    rows.  A NULL text has no tokens, a NULL or missing language is one of its own, equal rows get one topic, and an empty table stays empty.
    Columns of these two names are replaced.  Without ``carry_text`` the text is left out of the result.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    columns = [c for c in docs.columns if c not in ("tokens", "topic") and (carry_text or c != text)]
    language = F.col(lang) if lang in docs.columns else F.lit(None).cast("string")
    own = docs.select(F.struct(*columns).alias("row"), language.alias("lang"), word_profile(text, tokenizer_file).alias("words"))
    # read several times, and by every step of the fit
    own = stage(own.select("row", "lang", "words.*"), "document-profiles")
    average = own.where("tokens > 0").groupBy("lang").agg(F.array(*[F.avg(F.col("profile")[i]) for i in range(PROFILE)]).alias("average"))
    average = average.withColumnRenamed("lang", "_lang")
    apart = own.join(average, F.col("lang").eqNullSafe(F.col("_lang")), "left").withColumn(
        "features", array_to_vector(F.coalesce(F.zip_with("profile", "average", lambda x, y: x - y), "profile")))
    if own.isEmpty():
        return own.select("row.*", "tokens", F.lit(0).alias("topic"))
    # the words of a short text say little about its topic
    weighed = apart.select("features", F.greatest("tokens", F.lit(1)).cast("double").alias("weight"))
    clusters = KMeans(featuresCol="features", predictionCol="topic", weightCol="weight", k=topics, seed=seed, maxIter=10).fit(weighed)
    return clusters.transform(apart).select("row.*", "tokens", "topic")


def tempered_shares(cells: pd.DataFrame, dimension: str, power: float) -> pd.Series:
    """Target shares that lie between the corpus's own (power 1) and equal ones (power 0)."""
    shares = cells.groupby(dimension, dropna=False)["tokens"].sum() ** power
    return shares / shares.sum()


def fit_tokens(
    cells: pd.DataFrame, targets: dict[str, pd.Series], amount: float, rounds: int = 200, tolerance: float = 1e-6
) -> pd.Series:
    """How many tokens to take from each cell: ``amount`` in all, shared out as the ``targets`` of each dimension say.

    Each round scales the cells to one dimension's targets after the other, and no cell gives more than it has.  It ends
    when nothing moves any more.  Targets that the cells can't meet are met as far as their tokens go.
    """
    most = cells["tokens"].to_numpy()
    groups = [(target.index.get_indexer(cells[dimension]), target.to_numpy()) for dimension, target in targets.items()]
    taken = most * (amount / most.sum())
    for _ in range(rounds):
        before = taken
        for group, target in groups:
            now = np.bincount(group, taken, len(target))
            factor = np.divide(target * amount, now, out=np.zeros(len(target)), where=now > 0)
            taken = np.minimum(taken * factor[group], most)
        if np.abs(taken - before).max() < tolerance * amount:
            break
    return pd.Series(taken, cells.index)


def missed_share(cells: pd.DataFrame, targets: dict[str, pd.Series], taken: pd.Series) -> float:
    """The share of the tokens taken that lies in other groups than the targets say, in the worst dimension."""
    return max(
        (taken.groupby(cells[d]).sum() / taken.sum()).sub(target, fill_value=0).abs().sum() / 2 for d, target in targets.items())


def largest_fit(cells: pd.DataFrame, targets: dict[str, pd.Series], slack: float = 0.01, least: float = 0.5) -> pd.Series:
    """The tokens to take from each cell, as many in all as the targets allow.

    More can be taken until scarce groups run out and others have to stand in for them.  That may happen to ``slack`` of
    the tokens, so that a group of a few documents doesn't decide how much of all others is kept.  The share ``least`` of all
    tokens is taken in any case.  Targets that can't be met with so many, as when two dimensions contradict each other, are
    met as closely as that amount allows.
    """
    total = cells["tokens"].sum()
    best = fit_tokens(cells, targets, total * least)
    allowed = missed_share(cells, targets, best) + slack
    most, share = 1.0, 1.0
    while most - least > 1e-6:
        taken = fit_tokens(cells, targets, share * total)
        if missed_share(cells, targets, taken) <= allowed:
            least, best = share, taken
        else:
            most = share
        share = (least + most) / 2
    return best


def mix_to_targets(
    docs: DataFrame, targets: dict[str, dict] | None = None, power: float = 0.7, dimensions: tuple[str, ...] = DIMENSIONS,
    share: float | None = None, key: str = "doc_id", seed: int = 7, most_cells: int = 1_000_000,
) -> DataFrame:
    """``docs`` with ``probability`` and ``kept``: kept rows have the target token shares in each dimension.

    ``docs`` has the column ``tokens`` and a column for each dimension.  A dimension without ``targets`` gets its own
    shares raised to ``power``.  As many tokens are kept as the targets allow, or about ``share`` of them all if it is
    given, and no row is taken twice.  Without ``targets`` at least half of the tokens are kept.  The draw depends only on the key and ``seed``, so a rerun keeps the same rows, and
    rows with one key are drawn together.
    NULL is a value like any other.  Rows without tokens weigh nothing and are kept.  The fit runs on one number for
    each combination of values; more than ``most_cells`` of them are an error.
    """
    spark = docs.sparkSession
    named = {d: F.coalesce(F.col(d).cast("string"), F.lit("\0")) for d in dimensions}
    grouped = docs.where("tokens > 0").groupBy(*[v.alias(f"_{d}") for d, v in named.items()]).agg(F.sum("tokens").alias("tokens"))
    cells = grouped.limit(most_cells + 1).toPandas()
    if len(cells) > most_cells:
        raise ValueError(f"{dimensions} have more than {most_cells} combinations of values")
    if cells.empty:
        return docs.withColumns({"probability": F.lit(1.0), "kept": F.lit(True)})
    cells["tokens"] = cells["tokens"].astype("float64")
    goals = {}
    for d in dimensions:
        given = pd.Series((targets or {}).get(d, {}), dtype="float64")
        if given.empty:
            goals[f"_{d}"] = tempered_shares(cells, f"_{d}", power)
        else:
            present = given.reindex(cells[f"_{d}"].unique()).fillna(0)
            goals[f"_{d}"] = present / present.sum()
    # targets that the caller names are met even if that takes most documents away
    taken = largest_fit(cells, goals, least=1e-6 if targets else 0.5) if share is None else fit_tokens(cells, goals, share * cells["tokens"].sum())
    cells["probability"] = taken / cells["tokens"]
    chances = spark.createDataFrame(cells.drop(columns="tokens"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 32)) / float(1 << 32)
    keyed = docs.drop("probability", "kept").withColumns({f"_{d}": v for d, v in named.items()})
    return (
        keyed.join(chances, [f"_{d}" for d in dimensions], "left").drop(*[f"_{d}" for d in dimensions])
        .withColumn("probability", F.when(F.col("tokens") > 0, F.col("probability")).otherwise(1.0))
        .withColumn("kept", draw < F.col("probability"))
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens, topic and chance to be taken into the mix, and whether it was."""
    return mix_to_targets(with_topics(documents(spark, root), carry_text=False))
