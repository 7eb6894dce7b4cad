"""Token counts that follow edits without a new pass over the text.

A document is cut into leaves of some hundred characters, always between a word and the white space after it.  The
tokenizer's split pattern never joins characters across such a place, so that leaves can be encoded one by one.  A
segment tree holds the leaves' token counts and their sums.  An edit encodes only the leaves that it touches, up to the
nearest cuts that it leaves intact, and updates the sums above them.  Long new text is cut into leaves of its own.
"""

from __future__ import annotations

import base64
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from paylake.llm.words import text_slices

#: The split pattern of byte-level BPE vocabularies with about 50,000 entries.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 512  # characters, at least
CUT = re.compile(r"\S[ \n]")
TREE = "leaf_starts array<long>, token_sums array<long>"


@lru_cache(maxsize=1)
def token_counter(rank_file: str) -> Callable[[str], int]:
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def leaf_starts(text: str) -> list[int]:
    starts = [0]
    while found := CUT.search(text, starts[-1] + LEAF):
        starts.append(found.start() + 1)
    return starts


def summed(leaves: list[int]) -> list[int]:
    """The tree over ``leaves``, which are its last level."""
    room = 1 << (len(leaves) - 1).bit_length()
    sums = [0] * room + leaves + [0] * (room - len(leaves))
    for i in reversed(range(1, room)):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


class TokenTree:
    """``sums[1]`` is the document's count, and ``sums[i]`` the sum of ``sums[2 * i]`` and ``sums[2 * i + 1]``."""

    def __init__(self, text: str, starts: list[int], sums: list[int]):
        self.text, self.starts, self.sums = text, starts, sums
        self.encoded = 0  # characters

    @classmethod
    def build(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        starts = leaf_starts(text)
        return cls(text, starts, summed([count(text[a:b]) for a, b in zip(starts, [*starts[1:], len(text)])]))

    def _set(self, leaf: int, tokens: int) -> None:
        node = len(self.sums) // 2 + leaf
        change = tokens - self.sums[node]
        while change and node:
            self.sums[node] += change
            node //= 2

    def replace(self, start: int, length: int, new: str, count: Callable[[str], int]) -> None:
        """Put ``new`` in place of ``length`` characters from ``start``."""
        start = min(max(start, 0), len(self.text))
        stop = min(start + max(length, 0), len(self.text))
        left = max(bisect_left(self.starts, start) - 1, 0)
        right = max(bisect_right(self.starts, stop), left + 1)
        end = self.starts[right] if right < len(self.starts) else len(self.text)
        region = self.text[self.starts[left]:start] + new + self.text[stop:end]
        moved = len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        cuts = leaf_starts(region)
        tokens = [count(region[a:b]) for a, b in zip(cuts, [*cuts[1:], len(region)])]
        spare = right - left - len(cuts)  # leaves that are left empty
        room = len(self.sums) // 2
        old = self.sums[room + right:room + len(self.starts)]
        self.starts[left:] = [self.starts[left] + c for c in cuts] + [end + moved] * spare + [s + moved for s in self.starts[right:]]
        if spare >= 0:
            for leaf, n in enumerate(tokens + [0] * spare, left):
                self._set(leaf, n)
        else:  # the leaves behind move up, with the counts that they have
            self.sums = summed(self.sums[room:room + left] + tokens + old)
        self.encoded += len(region)


def count_tokens(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: key, text, ``n_tokens`` and its tree, ``leaf_starts`` and ``token_sums``.

    A NULL text has no tokens.  Equal rows are counted each for itself, and other columns aren't read.
    """

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(rank_file)
        for batch in text_slices(batches, text):
            trees = [TokenTree.build(t or "", count) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(key), batch.column(text), pa.array([t.sums[1] for t in trees], pa.int64()),
                pa.array([t.starts for t in trees], pa.list_(pa.int64())), pa.array([t.sums for t in trees], pa.list_(pa.int64()))],
                [key, text, "n_tokens", "leaf_starts", "token_sums"])

    kinds = {name: docs.schema[name].dataType.simpleString() for name in (key, text)}
    return docs.select(key, text).mapInArrow(built, f"`{key}` {kinds[key]}, `{text}` {kinds[text]}, n_tokens long, {TREE}")


def apply_edits(counted: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``count_tokens`` after the edits in their column ``edits``, with ``encoded_chars``, the text encoded anew.

    ``edits`` is an array of (start, length, text): each puts a text in place of ``length`` characters of the text as it
    was before.  They don't overlap, and one that reaches beyond the text's end is cut there.  NULL means no edits.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = token_counter(rank_file)
        for batch in text_slices(batches, text):
            trees = []
            for row in batch.select([text, "leaf_starts", "token_sums", "edits"]).to_pylist():
                tree = TokenTree(row[text] or "", row["leaf_starts"], row["token_sums"])
                for edit in sorted(row["edits"] or [], key=lambda e: e["start"], reverse=True):  # so that starts stay right
                    tree.replace(edit["start"], edit["length"], edit["text"] or "", count)
                trees.append(tree)
            yield pa.RecordBatch.from_arrays([
                batch.column(key), pa.array([t.text for t in trees], pa.string()), pa.array([t.sums[1] for t in trees], pa.int64()),
                pa.array([t.starts for t in trees], pa.list_(pa.int64())), pa.array([t.sums for t in trees], pa.list_(pa.int64())),
                pa.array([t.encoded for t in trees], pa.int64())],
                [key, text, "n_tokens", "leaf_starts", "token_sums", "encoded_chars"])

    kind = counted.schema[key].dataType.simpleString()
    return counted.select(key, text, "leaf_starts", "token_sums", "edits").mapInArrow(
        edited, f"`{key}` {kind}, `{text}` string, n_tokens long, {TREE}, encoded_chars long")
