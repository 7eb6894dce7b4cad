"""Words grouped with their likely misspellings, over a reduced alphabet.

Letters are hashed to a few symbols, which keeps the number of one-edit neighbours of a word small.  Two words that differ by
one edit have reduced forms that are equal or differ by one edit, so all neighbours of each reduced word are looked up among the
reduced words, and what is found is verified on the words themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.staging import stage

#: The letters of a word in lower case: a-z, and the code points from U+00C0 to U+00FF as they are.
LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
MOST_COUNTED = 400_000  # different words that a task holds before it passes their counts on
PIECE = 1 << 20         # characters searched at once


def word_counts(docs: DataFrame, text: str = "text", letters: int = 6) -> DataFrame:
    """``word`` and ``n`` for all runs of at least ``letters`` letters.  A-Z count as a-z; a NULL text has no words."""
    run = re.compile(f"[{LETTERS}]{{{letters},}}")
    rest = re.compile(f"[{LETTERS}]*")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()

        def passed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in pc.ascii_lower(batch.column(0)):
                whole, start = value.as_py() or "", 0
                while start < len(whole):
                    end = rest.match(whole, min(start + PIECE, len(whole))).end()  # no word is cut
                    words.update(run.findall(whole, start, end))
                    start = end
                    if len(words) > MOST_COUNTED:
                        yield passed()
                        words.clear()
        yield passed()

    return docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _one_edit_away(word: Column, symbols: str) -> Column:
    """All strings over ``symbols`` that one insertion, deletion or replacement makes of ``word``, and ``word`` itself."""
    places = F.sequence(F.lit(0), F.length(word))
    choices = F.array(*[F.lit(s) for s in symbols])

    def edited(place: Column) -> Column:
        head, tail, after = F.substring(word, F.lit(1), place), F.substring(word, place + 1, F.length(word)), F.substring(word, place + 2, F.length(word))
        put = F.transform(choices, lambda s: F.concat(head, s, tail))
        replaced = F.transform(choices, lambda s: F.concat(head, s, after))
        return F.concat(put, F.when(place < F.length(word), F.concat(replaced, F.array(F.concat(head, after)))).otherwise(F.array(word)))

    return F.array_distinct(F.flatten(F.transform(places, edited)))


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (columns word and n, each word once) that differ by exactly one edit, seen from both sides.

    The reduced alphabet grows with the sixth root of the vocabulary, so that words of six letters stay spread over about
    as many reduced words as there are words.
    """
    size = min(36, max(4, math.ceil(words.count() ** (1 / 6))))
    symbols = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"[:size]
    reduced = words.withColumn("reduced", F.translate("word", LETTERS, "".join(symbols[ord(c) % size] for c in LETTERS)))
    known = reduced.select("reduced").distinct()
    edits = known.select("reduced", F.explode(_one_edit_away(F.col("reduced"), symbols)).alias("near"))
    meet = edits.join(known.withColumnRenamed("reduced", "near"), "near", "left_semi")
    others = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("reduced").alias("near"))
    return reduced.join(meet, "reduced").join(others, "near").where(
        (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Each word with the word that it may be a misspelling of.

    Words are runs of at least ``letters`` letters that occur ``least`` times or more.  For each there is ``n``, how often it occurs;
    ``n_near``, how many words differ from it by one edit; ``form``, the most frequent of these (of equally frequent ones the first by
    code points), if that occurs at least ``times`` times as often, and its count ``form_n``; and ``root``, the last word that
    following the forms leads to, which is the word itself if it has no form.  A NULL or empty text has no words, and an empty
    table gives an empty result.  Repeated rows count each time.
    """
    words = stage(word_counts(docs, text, letters).where(F.col("n") >= least), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("form_n", -F.col("best.col1"))
    is_form = F.col("form_n") >= times * F.col("n")
    forms = stage(joined.select(
        "word", F.when(is_form, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "word-forms")
    # each step doubles how far a word sees, and a chain can only be as long as its counts can grow
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    growth = (forms.agg(F.max("n")).first()[0] or least) / least
    for _ in range(math.ceil(math.log2(math.log(growth, times) + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
