"""Remove passages that occur more than once in the corpus, byte for byte.

A passage is a window of ``length`` bytes.  The least hash among a window's short substrings is its anchor.  It depends
on the window's content alone, so equal windows have equal anchors and meet in the anchor's bucket.  Neighbouring windows
with one anchor form a run, and only runs are shuffled, about one for each 60 bytes of text:

1. anchors that occur once are dropped, with all the windows that they stand for;
2. runs with equal text repeat as a whole;
3. where an anchor has runs of different text, one run of each text goes to a block of bounded size.  A suffix array of
   the block puts equal windows next to each other.

An anchor with more texts than a block takes is spread over several.  Each of these blocks reports its different windows
once, and they are counted across blocks.  No step needs all texts of a bucket in one place, and copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.staging import documents, stage
from paylake.llm.suffix_groups import suffix_order
from paylake.llm.words import ranges, text_slices

ANCHOR = 80  # bytes of the substrings that windows are grouped by; lines that many pages share are mostly shorter
BASE = 0x9E3779B97F4A7C15
BLOCK = 4096  # texts of runs in a block, on average; each has fewer than two lengths of a window
STEP = 8  # bytes that count as one symbol in a block's suffix array
RUNS = "id long, start long, windows short, place short, anchor long, run long"
TEXTS = "id long, start long, place short, single boolean, anchor long, spread boolean, block long, text binary"
REPEATS = "id long, start long, stop long, anchor long, window long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


class Substrings:
    """64-bit hashes of any substrings of ``data``, equal for equal bytes wherever they stand."""

    BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))

    def __init__(self, data: np.ndarray):
        def powers(base: int) -> np.ndarray:
            steps = np.full(len(data) + 1, base, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        self.inverse = powers(pow(BASE, -1, 1 << 64))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.BYTES[data] * powers(BASE)[:-1], dtype=np.uint64)])

    def __call__(self, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
        return _mixed((self.sums[starts + lengths] - self.sums[starts]) * self.inverse[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(data, first): text i has the bytes ``data[first[i]:first[i + 1]]``; a NULL text has none."""
    data = np.frombuffer(b"".join(pc.fill_null(texts, "").cast(pa.binary()).to_pylist()), np.uint8)
    return data, np.cumsum([0, *pc.fill_null(pc.binary_length(texts), 0).to_pylist()])


def anchored_runs(data: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, place of the anchor, its hash and the text's hash for each run of windows that share one."""
    room = np.maximum(np.diff(first) - length + 1, 0)
    windows = ranges(first[:-1], room)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 5
    hashed = Substrings(data)
    places = np.arange(len(data) - ANCHOR + 1)
    # the upper half of a hash orders the substrings, and the place below it lets the first of equal ones win
    least = hashed(places, ANCHOR) & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
    wide, reach = length - ANCHOR + 1, 1
    while reach * 2 <= wide:
        least, reach = np.minimum(least[:-reach], least[reach:]), reach * 2
    if wide > reach:
        least = np.minimum(least[:reach - wide], least[wide - reach:])
    anchors = (least[windows] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.diff(anchors, prepend=-1))
    counts = np.diff(begins, append=len(anchors))
    starts = windows[begins]
    places = anchors[begins]
    return starts, counts, places - starts, hashed(places, ANCHOR).view(np.int64), hashed(starts, counts + length - 1).view(np.int64)


def windows_in_order(data: np.ndarray, first: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(windows, same): the starts of all windows of a block, equal ones together, and whether each equals the one before it.

    Run i has the bytes ``data[first[i]:first[i + 1]]`` and its anchor at ``place[i]``.  Equal windows have their anchor at
    the same distance.  So the runs are cut into symbols of ``STEP`` bytes that line up with the anchors, and the suffix
    array over these symbols also orders the windows that start inside a symbol.
    """
    padded = np.concatenate([data, np.zeros(STEP, np.uint8)])
    ahead = np.lib.stride_tricks.as_strided(padded[:STEP].view(">u8"), (len(data) + 1,), (1,)).astype(np.uint64)
    sizes, shift = np.diff(first), place % STEP
    symbols = (sizes - shift + STEP - 1) // STEP
    _, ranks = np.unique(ahead[ranges(first[:-1] + shift, symbols * STEP)[::STEP]], return_inverse=True)
    rank = np.empty(len(ranks), np.int64)
    rank[suffix_order(ranks)] = np.arange(len(ranks))

    counts = sizes - length + 1
    run = np.repeat(np.arange(len(counts)), counts)
    offsets = ranges(np.zeros(len(counts), np.int64), counts)
    symbol = (offsets - shift[run] + STEP - 1) // STEP  # the first that starts at the window or after it
    left = (symbol * STEP + shift[run] - offsets).astype(np.uint64)  # bytes before that symbol, fewer than STEP
    windows = first[run] + offsets
    begin = ahead[windows] >> np.uint64(8) >> np.uint64(56) - left * np.uint64(8) | left << np.uint64(56)
    windows = windows[np.lexsort((rank[(np.cumsum(symbols) - symbols)[run] + symbol], begin))]
    alike = np.arange(1, len(windows))
    for i in [*range(0, length - STEP, STEP), length - STEP]:
        alike = alike[ahead[windows[alike] + i] == ahead[windows[alike - 1] + i]]
    same = np.zeros(len(windows), bool)
    same[alike] = True
    return windows, same


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """The parts of ``docs`` (id, text) that repeat elsewhere: ``id``, ``start`` and ``stop``, in bytes; they may overlap."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, first = text_bytes(batch.column("text"))
            starts, counts, places, anchors, runs = anchored_runs(data, first, length)
            row = np.searchsorted(first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row)), pa.array(starts - first[row]), pa.array(counts.astype(np.int16)),
                pa.array(places.astype(np.int16)), pa.array(anchors), pa.array(runs),
            ], ["id", "start", "windows", "place", "anchor", "run"])

    def cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, first = text_bytes(batch.column("text"))
            lists = batch.column("runs")
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            runs = pa.RecordBatch.from_struct_array(lists.flatten())
            sizes = runs.column("windows").to_numpy().astype(np.int64) + length - 1
            text = data[ranges(runs.column("start").to_numpy() + first[row], sizes)]
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row)),
                *(runs.column(name) for name in ("start", "place", "single", "anchor", "spread", "block")),
                pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(text)]),
            ], ["id", "start", "place", "single", "anchor", "spread", "block", "text"])

    def compare_block(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids, start, place, single, anchor, spread = (
            block.column(name).to_numpy() for name in ("id", "start", "place", "single", "anchor", "spread"))
        data, first = text_bytes(block.column("text").combine_chunks())
        windows, same = windows_in_order(data, first, place.astype(np.int64), length)
        run = np.searchsorted(first, windows, "right") - 1
        begins = start[run] + windows - first[run]
        again = same | np.append(same[1:], False)
        found = np.flatnonzero(again & single[run])
        found = found[np.argsort(windows[found])]
        # neighbouring windows that repeat are one span
        opens = np.flatnonzero((np.diff(windows[found], prepend=-2) != 1) | (np.diff(run[found], prepend=-1) != 0))
        closes = np.append(opens[1:], len(found))[:len(opens)] - 1
        open_, close = found[opens], found[closes]
        # one row for each different window of an anchor that other blocks have too
        other = np.flatnonzero(~same & spread[run])
        settled, new = np.zeros(len(open_), bool), np.zeros(len(other), bool)
        return pa.table({
            "id": pa.array(np.concatenate([ids[run[open_]], ids[run[other]]]), mask=np.concatenate([settled, again[other] | ~single[run[other]]])),
            "start": np.concatenate([begins[open_], begins[other]]),
            "stop": np.concatenate([begins[close], begins[other]]) + length,
            "anchor": np.concatenate([anchor[run[open_]], anchor[run[other]]]),
            "window": pa.array(
                np.concatenate([np.zeros(len(open_), np.int64), Substrings(data)(windows[other], length).view(np.int64)]),
                mask=np.concatenate([~settled, new])),
        })

    runs = stage(docs.mapInArrow(find_runs, RUNS), "runs")
    repeated = runs.groupBy("anchor").agg(F.count("*").alias("found")).where("found > 1")
    runs = stage(runs.join(repeated.select("anchor"), "anchor"), "repeated-anchors")
    texts = stage(
        runs.groupBy("anchor", "run").agg(F.count("*").alias("copies"), F.min(F.struct("id", "start", "windows", "place")).alias("at")), "run-texts")
    whole = runs.join(texts.where("copies > 1").select("anchor", "run"), ["anchor", "run"]).select(
        "id", "start", (F.col("start") + F.col("windows") + length - 1).alias("stop"))

    several = stage(texts.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1"), "anchors-to-compare")
    blocks = -(-(several.agg(F.sum("texts")).first()[0] or 1) // BLOCK)
    part = F.pmod("run", F.ceil(F.col("texts") / BLOCK))
    compared = texts.join(several, "anchor").groupBy("at.id").agg(F.collect_list(F.struct(
        "at.start", "at.windows", "at.place", (F.col("copies") == 1).alias("single"), "anchor",
        (F.col("texts") > BLOCK).alias("spread"), F.pmod(F.xxhash64("anchor", part), F.lit(blocks)).alias("block"))).alias("runs"))
    repeats = stage(
        docs.join(compared, "id").mapInArrow(cut_runs, TEXTS).groupBy("block").applyInArrow(compare_block, REPEATS), "repeats")
    spread = repeats.where("window IS NOT NULL")
    again = spread.groupBy("anchor", "window").agg(F.count("*").alias("found")).where("found > 1")
    return whole.union(repeats.where("window IS NULL").select("id", "start", "stop")).union(
        spread.where("id IS NOT NULL").join(again, ["anchor", "window"]).select("id", "start", "stop"))


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """For each row of ``docs``: the key, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes``.

    Each byte goes that lies in a ``length``-byte string which also starts anywhere else, in this text or another.
    Strings are judged on the texts as given, and overlaps count.  ``n_spans`` counts the gaps left, and ``kept_bytes``
    may start or end inside a character.  A NULL text counts as empty, and short texts stay whole.  Keys are unique: rows
    with one key have the parts removed that repeat in any of them.  Rows without a key stay whole.
    """
    named = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    spans = repeated_windows(named.where("id IS NOT NULL"), length).groupBy("id").agg(
        F.collect_list(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, first = text_bytes(batch.column("text"))
            rows = []
            for i, spans in enumerate(batch.column("spans")):
                own = data[first[i]:first[i + 1]]
                if spans.is_valid:
                    edges = np.zeros(len(own) + 1, np.int64)
                    for field, step in ((0, 1), (1, -1)):
                        np.add.at(edges, np.minimum(spans.values.field(field).to_numpy(), len(own)), step)
                    gone = np.cumsum(edges)[:-1] > 0
                    rows.append((len(own), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum()), own[~gone].tobytes()))
                else:
                    rows.append((len(own), 0, 0, own.tobytes()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())],
                [key, "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return named.join(spans, "id", "left").select("id", "text", "spans").mapInArrow(
        cut, f"`{key}` long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur again, as a checksum."""
    return drop_repeated_passages(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
