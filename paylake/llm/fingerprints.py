"""Document fingerprints by order MinHash, whose likeness follows edit distance (Marçais et al., 2019).

Each coordinate picks the two word pairs with the least hashes and keeps them in the order of the text.  A pair's hash
includes how often it occurred before.  Moved and repeated passages therefore change a fingerprint, while they leave an
ordinary MinHash of the set of words as it is.  Long runs without white space, as in Chinese or in encoded data, are
taken as overlapping pieces of a few characters.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.llm.near_duplicates import permuted
from paylake.llm.words import ODD, text_slices, word_shingles

COORDINATES = 32
DIGITS = 8  # of each coordinate in a fingerprint
PIECE = 4  # characters
LONG_RUN = r"[^\t\n\v\f\r ]{33,}"


def with_runs_cut(texts: pa.Array) -> pa.Array:
    """``texts`` with each long run replaced by all its pieces of ``PIECE`` characters, with spaces between them."""
    long = pc.fill_null(pc.match_substring_regex(texts, LONG_RUN), False)
    if not pc.any(long).as_py():
        return texts

    def pieces(run: re.Match) -> str:
        return " ".join(run[0][i:i + PIECE] for i in range(len(run[0]) - PIECE + 1))

    cut = [re.sub(LONG_RUN, pieces, text) for text in texts.filter(long).to_pylist()]
    return pc.replace_with_mask(texts, long, pa.array(cut, texts.type))


def order_minhash(texts: pa.Array) -> np.ndarray:
    """A row of coordinates for each text; texts without words have only zeros."""
    first, pairs = word_shingles(with_runs_cut(texts), 2)
    result = np.zeros((len(texts), COORDINATES), np.uint32)
    if not len(pairs):
        return result
    row = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    own = (pairs ^ row * ODD) * ODD
    order = np.argsort(own, kind="stable")
    new = np.flatnonzero(np.diff(own[order], prepend=own[order[0]] + np.uint64(1)))
    seen = np.empty(len(pairs), np.uint64)
    seen[order] = np.arange(len(pairs)) - np.repeat(new, np.diff(new, append=len(pairs)))
    numbered = (pairs + seen * np.uint64(0xD6E8FEB86659FD93)) * ODD
    numbered = (numbered ^ numbered >> np.uint64(32)).astype(np.uint32)

    filled = np.flatnonzero(np.diff(first))
    starts = first[filled]
    places = np.arange(len(pairs), dtype=np.uint64)
    none = np.uint64(0xFFFFFFFFFFFFFFFF)
    for k in range(COORDINATES):
        ranked = permuted(numbered + np.uint32(k * 0x3C6EF35F & 0xFFFFFFFF)).astype(np.uint64) << np.uint64(32) | places
        least = np.minimum.reduceat(ranked, starts)
        a = least & np.uint64(0xFFFFFFFF)
        ranked[a] = none
        second = np.minimum.reduceat(ranked, starts)
        b = np.where(second == none, a, second & np.uint64(0xFFFFFFFF))
        tuples = (numbered[np.minimum(a, b)] * ODD ^ numbered[np.maximum(a, b)]) * ODD
        result[filled, k] = (tuples >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    return result


def fingerprint(text: Column | str) -> Column:
    """A text's fingerprint as hexadecimal digits.  Equal texts have equal ones; NULL counts as empty."""

    @F.arrow_udf("string")
    def digits(texts: pa.Array) -> pa.Array:
        parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        return pa.array([row.tobytes().hex() for part in parts for row in order_minhash(part.column("text"))], pa.string())

    return digits(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of coordinates in which two fingerprints agree, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = [F.when(a.substr(i, DIGITS) == b.substr(i, DIGITS), 1).otherwise(0) for i in range(1, COORDINATES * DIGITS, DIGITS)]
    return sum(same[1:], same[0]) / float(COORDINATES)
