"""Line-first quality rules: drop bad lines, then drop documents that lost too much of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.staging import documents

#: ASCII white space; a word is a run of anything else.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: A sentence ends with one of these, perhaps followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?…:;。！？][)"'”’»\]]*$"""
#: Phrases of page furniture.
BOILERPLATE = r"(?i)\b(all rights reserved|cookies?|javascript|terms of (use|service)|privacy policy|sign up|log ?in|subscribe)\b"
SYMBOLS = "[#*$%&|<>]"

WINDOWS = """
CASE WHEN size(_words) < 3 THEN cast(array() AS array<bigint>)
ELSE transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"""

#: How many words lie in a window of three that occurs at least twice.  Window hashes are sorted, each with its place in
#: its low bits, and a window repeats if a neighbour in that order has its hash.  So the time doesn't grow with the
#: square of a text's length.
REPEATED_WORDS = """
CASE WHEN size(array_distinct(_windows)) = size(_windows) THEN 0 ELSE
  transform(array(cast(pow(2, ceil(log2(size(_windows)))) AS bigint)), room ->
    transform(array(sort_array(transform(_windows, (hash, place) -> (hash & -room) | place))), sorted ->
      transform(array(transform(
        filter(sorted, (x, i) ->
          ((x ^ get(sorted, i - 1)) & -room) <=> 0 AND _windows[int(x & (room - 1))] = _windows[int(sorted[i - 1] & (room - 1))]
          OR ((x ^ get(sorted, i + 1)) & -room) <=> 0 AND _windows[int(x & (room - 1))] = _windows[int(sorted[i + 1] & (room - 1))]),
        x -> x & (room - 1))), starts ->
        size(array_union(array_union(starts, transform(starts, x -> x + 1)), transform(starts, x -> x + 2)))
      )[0])[0])[0]
END"""


def _or_none(words: Column) -> Column:
    return F.coalesce(words, F.array().cast("array<string>"))


def line_fails(line: Column) -> Column:
    """True for a line that isn't running text.

    - punctuation: it doesn't end as a sentence does, or one in ten of its characters is part of a "!!";
    - navigation: symbols that separate links or cells, or mark up text, make up a twentieth of it;
    - boilerplate: it has at most 100 characters and one of the phrases above.
    """
    length = F.length(line)
    return (
        ~F.right(F.rtrim(line), F.lit(8)).rlike(SENTENCE_END)
        | (F.regexp_count(line, F.lit("!!")) * 20 > length)
        | (F.regexp_count(line, F.lit(SYMBOLS)) * 20 > length)
        | ((length <= 100) & line.rlike(BOILERPLATE))
    )


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """``docs`` with the counts that the rules use, ``clean_text`` and the verdict ``kept``.

    ``base_failed``: under 50 words, or over half of the words lie in repeated windows of three words.  ``kept``: not
    so, and the lines that fail hold at most ``max_lost`` of the characters.  Blank lines never fail.  A NULL text
    counts as having no words: it is rejected, and its ``clean_text`` is NULL.  Columns of ``docs`` that have the name
    of an added one are replaced.
    """
    counts = (
        docs.withColumn("_words", _or_none(F.filter(F.split(text, SPACES), lambda word: word != "")))
        .withColumn("_lines", _or_none(F.split(text, "\n")))
        .withColumn("_windows", F.expr(WINDOWS))
        .withColumn("_with_words", F.filter("_lines", lambda line: line.rlike(WORD)))
        .withColumn("_failing", F.filter("_with_words", line_fails))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("_with_words") - F.size(F.array_distinct("_with_words"))).cast("long"),
            "n_repeat_words": F.expr(REPEATED_WORDS).cast("long"),
            "lost_chars": F.aggregate("_failing", F.lit(0).cast("long"), lambda total, line: total + F.length(line)),
            "clean_text": F.when(F.size("_failing") == 0, F.col(text)).when(
                F.col(text).isNotNull(),
                F.array_join(F.filter("_lines", lambda line: ~line.rlike(WORD) | ~line_fails(line)), "\n")),
        })
    )
    return (
        counts.withColumn("base_failed", (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50))
        # The id is never negative.  It keeps a later filter on the verdict above this step: below it, Spark would write
        # the rules into the filter and count the words anew for each place where they are used.
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= F.length(text) * max_lost)
                    & (F.monotonically_increasing_id() >= 0))
        .drop("_words", "_lines", "_windows", "_with_words", "_failing")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    return clean_lines(documents(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
