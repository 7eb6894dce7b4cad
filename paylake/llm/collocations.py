"""Phrases whose words occur together more often than apart, mined by Toivonen's method (1996).

A sample of the documents proposes phrases.  A pass over all documents then counts these and their negative border: the phrases
that were not proposed although the phrases one word shorter at both ends were.  Should one of the border turn out frequent,
so may longer phrases around it that nobody counted.  One further pass counts all of these, of any length.

The passes count 64-bit hashes, and ask a bitmap of fixed size which phrases were proposed.  A false yes there only makes them
count more.  The last pass counts the words themselves of all that may be frequent, so that the results are exact.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.llm.staging import documents, stage
from paylake.llm.words import ODD, text_slices

#: What a byte is: part of a word, a blank between words, or the end of a piece, which no phrase crosses.
WORD, BLANK, STOP = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\v\f\r")] = STOP
BETWEEN_WORDS = re.compile(rb"[ \t.,;:!?\n\v\f\r]|$")
BLOCK = 4 << 20  # bytes of text that are counted at once
BITMAP_BITS = 27  # 16 MB
MOST_COUNTED = 400_000  # different phrases that a task holds before it passes their counts on
TASKS_PER_CORE = 2  # in the last pass


def _blocks(text: bytes, words: int) -> Iterator[tuple[int, bytes]]:
    """``text`` in blocks; each begins with the last ``words`` words of the one before, as many bytes as the number says."""
    before, start = b"", 0
    while start < len(text):
        end = BETWEEN_WORDS.search(text, start + BLOCK).start()
        block = before + text[start:end]
        yield len(before), block
        before = b" ".join(block.rsplit(None, words)[-words:]) + block[len(block.rstrip()):] if words and end < len(text) else b""
        start = end


def _hashed_phrases(text: bytes, own: int, seed: np.uint64, longest: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For 1 to ``longest`` words: all phrases' hashes, which of them are real, and where each begins and ends in ``text``.

    A phrase is real if it doesn't cross the end of a piece, and its last word begins at byte ``own`` or later.
    """
    data = np.frombuffer(text, np.uint8)
    kinds = KINDS[data]
    edges = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return
    begin = np.zeros(len(data), np.int32)
    begin[starts] = starts
    place = np.arange(len(data), dtype=np.int32) - np.maximum.accumulate(begin)
    powers = np.multiply.accumulate(np.full(int(place.max()) + 1, ODD))
    words = np.add.reduceat(np.append((data + np.uint64(1)) * powers[place], np.uint64(0)), edges)[::2] ^ seed
    words ^= words >> np.uint64(31)
    piece = np.cumsum(kinds == STOP, dtype=np.int32)[starts]
    hashes = words * ODD
    for k in range(1, longest + 1):
        if k > 1:
            hashes = (hashes[:-1] ^ words[k - 1:]) * ODD
            hashes ^= hashes >> np.uint64(32)
        if not len(hashes):
            return
        yield hashes, (piece[k - 1:] == piece[:len(hashes)]) & (starts[k - 1:] >= own), starts[:len(hashes)], ends[k - 1:]


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _texts_by_lang(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in text_slices(batches, "text", BLOCK):
        langs, texts = batch.column("lang"), pc.ascii_lower(batch.column("text"))
        for lang in langs.unique():
            some = texts.filter(pc.equal(langs, lang)).drop_null()
            yield lang.as_py(), "\n".join(some.to_pylist()).encode()


def _seed(lang: str) -> np.uint64:
    return np.uint64(zlib.crc32(lang.encode()) << 20)


def _count_hashes(docs: DataFrame, longest: int, asked: np.ndarray | None = None, counted: np.ndarray | None = None) -> DataFrame:
    """``hash`` and ``n`` of phrases.  With a bitmap ``asked``, of words and of phrases that it holds without their first and without
    their last word.

    With ``counted`` too, ``asked`` has what was frequent when ``counted`` was asked for.  Then only phrases that were not counted there
    come out, if each shorter phrase in them is in ``asked`` or comes out as well."""
    context = docs.sparkSession.sparkContext
    filters = [None if b is None else context.broadcast(b) for b in (asked, counted)]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = (f and f.value for f in filters)
        for lang, text in _texts_by_lang(batches):
            for own, block in _blocks(text, longest - 1):
                taken, shorter, hopeful = [], None, None  # hopeful: which of the shorter phrases may be frequent
                for hashes, real, _, _ in _hashed_phrases(block, own, _seed(lang), longest):
                    if shorter is None:
                        new = np.full(len(hashes), known is None)
                    elif wanted is not None:
                        new = hopeful[:-1] & hopeful[1:]
                        if known is not None:
                            held = _holds(known, shorter)
                            new &= ~(held[:-1] & held[1:])
                    else:
                        new = np.full(len(hashes), True)
                    taken.append(hashes[real & new])
                    if wanted is not None:
                        hopeful = _holds(wanted, hashes)
                        if known is not None:
                            hopeful |= new
                    shorter = hashes
                if taken:
                    values, n = np.unique(np.concatenate(taken), return_counts=True)
                    yield pa.record_batch([values.view(np.int64), n], ["hash", "n"])

    return docs.mapInArrow(hashed, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """The bits that the hashes name; its size doesn't depend on how many there are."""
    place = F.col("hash").bitwiseAND((1 << BITMAP_BITS) - 1) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(1 << BITMAP_BITS - 3, np.uint8)
    for block, bits in blocks.collect():
        bitmap[(block - 1) * len(bits):block * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _count_phrases(docs: DataFrame, longest: int, asked: np.ndarray) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases in the bitmap ``asked``; the phrase '' has the number of all words."""
    return _phrases_by_task(docs, longest, asked).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _phrases_by_task(docs: DataFrame, longest: int, asked: np.ndarray) -> DataFrame:
    """What :func:`_count_phrases` adds up.

    Nearly every task meets nearly every frequent phrase.  So the tasks are as many as keep the cluster busy, and not more with more text.
    """
    context = docs.sparkSession.sparkContext
    held = context.broadcast(asked)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases: dict[int, tuple[str, bytes]] = {}
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def passed() -> pa.RecordBatch:
            hashes, group = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            n = np.zeros(len(hashes), np.int64)
            np.add.at(n, group, np.concatenate([f[1] for f in found]))
            langs, words = zip(*(phrases[h] for h in hashes.tolist()))
            return pa.record_batch([pa.array(langs), pa.array(words, pa.binary()).cast(pa.string()), n], ["lang", "phrase", "n"])

        for lang, text in _texts_by_lang(batches):
            seed = _seed(lang)
            for own, block in _blocks(text, longest - 1):
                for k, (hashes, real, starts, ends) in enumerate(_hashed_phrases(block, own, seed, longest)):
                    if k == 0:
                        phrases[int(seed)] = lang, b""
                        found.append((np.array([seed]), np.array([real.sum()])))
                    real = np.flatnonzero(real & _holds(held.value, hashes))
                    hashes, first, n = np.unique(hashes[real], return_index=True, return_counts=True)
                    found.append((hashes, n))
                    first = real[first]
                    for h, a, b in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
                        if h not in phrases:
                            phrases[h] = lang, b" ".join(block[a:b].split())
                if len(phrases) > MOST_COUNTED:
                    yield passed()
                    phrases.clear()
                    found.clear()
        if found:
            yield passed()

    return docs.coalesce(TASKS_PER_CORE * context.defaultParallelism).mapInArrow(spelled, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, least: int, longest: int, sample: int = 16) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words in ``docs`` (columns lang, never NULL, and text) that occur ``least``
    times or more, and of the phrase '', which stands for all words.  One text in ``sample`` proposes phrases."""
    # a lower bar in the sample, so that few frequent phrases are missed and have to be made up for
    proposed = _count_hashes(docs.where(F.pmod(F.xxhash64("text"), F.lit(sample)) == 0), longest).where(F.col("n") >= max(2, 0.6 * least / sample))
    asked = _bitmap(proposed)
    frequent = stage(_count_hashes(docs, longest, asked).where(F.col("n") >= least), "frequent-phrases")
    found = _bitmap(frequent)
    if (found & ~asked).any():
        found |= _bitmap(_count_hashes(docs, longest, found, asked).where(F.col("n") >= least))
    counts = _count_phrases(docs, longest, found)
    return counts.where((F.col("n") >= least) | (F.col("phrase") == ""))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 100, longest: int = 5, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Phrases have 2 to ``longest`` words, occur ``least`` times or more (``a``), and don't cross punctuation or line ends.  The score
    says how many thousandths of the times that chance would bring the phrase's two parts together they do come together:
    1000 * a * n / (l * r), where l and r are the counts of the parts and n that of all words.  The cut with the lowest score counts,
    of equal ones the first.  A phrase that never occurs outside a longer one of up to ``longest`` words is left out.

    A-Z count as a-z.  Rows without a language are one language, ``und``.  A NULL or empty text has no words, repeated rows count
    each time, and an empty table gives an empty result.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counts = stage(frequent_phrases(rows, least, longest), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    parts = counts.where("phrase <> ''")

    def joined(begin, length):
        return F.concat_ws(" ", F.slice("words", begin, length))

    size = F.size("words")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "cut", joined(1, F.col("cut")).alias("left"), joined(F.col("cut") + 1, size).alias("right"))
    whole = "CAST({} AS DECIMAL(19, 0))"
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(counts.where("phrase = ''").select("lang", "n"), "lang")
        .withColumn("score", F.expr(f"1000 * {whole.format('a')} * {whole.format('n')} div ({whole.format('l')} * {whole.format('r')})"))
        .groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("least")))
    # a phrase within a longer one is also within one that is a single word longer
    inside = phrases.where(size > 2).select(
        "lang", "a", F.explode(F.array(joined(1, size - 1), joined(2, size))).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(inside, ["lang", "phrase"], "left").where("within IS NULL OR within < least.a").select("lang", "phrase", "least.*")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(documents(spark, root))
