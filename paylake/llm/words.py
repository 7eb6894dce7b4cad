"""Words of text columns as arrays, for operators that work on whole Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD = np.uint64(0x9E3779B97F4A7C15)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of at most ``most_bytes`` of text, or of one row if that alone has more."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(first, codes, vocabulary): row i has the words ``vocabulary[codes[first[i]:first[i + 1]]]``.

    Words are runs of anything but ASCII white space.  A NULL text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    first = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    # white space at either end of a text leaves an empty word there
    empty = pc.index(encoded.dictionary, "").as_py()
    if empty >= 0:
        real = codes != empty
        first = np.concatenate([[0], np.cumsum(real)])[first]
        codes = codes[real]
    return first, codes, encoded.dictionary


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def word_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): text i has the hashed ``words``-word shingles ``hashes[first[i]:first[i + 1]]``, in its order.

    A text of fewer words has one shingle, of them all.
    """
    first, codes, vocabulary = split_words(texts)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in vocabulary.to_pylist()] or [0], np.uint64)[codes]
    lengths = np.diff(first)
    windows = np.where(lengths >= words, lengths - words + 1, np.minimum(lengths, 1))
    starts, ends = ranges(first[:-1], windows), np.repeat(first[1:], windows)
    shingles = np.zeros(len(starts), np.uint64)
    for place in (starts + i for i in range(words if len(starts) else 0)):
        word = np.where(place < ends, hashes[np.minimum(place, len(hashes) - 1)], np.uint64(0))
        shingles = (shingles ^ word) * ODD
        shingles ^= shingles >> np.uint64(32)
    return np.concatenate([[0], np.cumsum(windows)]), shingles
