"""Pack tokenized documents into training sequences of fixed length by minimum bin slack.

Tokens beyond whole sequences are a document's remainder.  Remainders are put together so that each sequence is as
full as their lengths allow: a subset-sum search over the multiset of waiting lengths finds the closest total.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.staging import documents
from paylake.llm.words import ranges, split_words, text_slices

#: Tokens that wait in a task, at most, before its sequences are filled.  It bounds memory, and no sequence but the last
#: of each such lot has padding to speak of.
WAITING_TOKENS = 1 << 23
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordTokenizer:
    """Token ids of texts, for a tokenizer that ignores case and drops white space.

    Words can then be encoded one at a time, and each distinct word is encoded once.  All known words are forgotten when
    they are too many.
    """

    MOST_WORDS = 1_000_000
    #: Words of printable ASCII split into these runs before they are encoded.  An apostrophe may start a contraction and
    #: "<|" a special token; words with either go through the whole tokenizer.
    PLAIN = re.compile(r"(?!.*<\|)[!-&(-~]+")
    RUNS = re.compile(r"[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _add(self, word: str, ids: Iterable[int]) -> None:
        self.place[word] = len(self.ends)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))

    def _learn(self, words: list[str]) -> None:
        other = []
        for word in words:
            if not self.PLAIN.fullmatch(word):
                other.append(word)
            elif word not in self.place:
                runs = self.RUNS.findall(word.lower())
                for run in runs:
                    if run not in self.place:
                        self._add(run, [token.id for token in self.tokenizer.model.tokenize(run)])
                if len(runs) > 1:
                    self._add(word, [i for run in runs for i in self._ids_of(run)])
                elif word not in self.place:
                    self.place[word] = self.place[runs[0]]
        for word, encoding in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self._add(word, encoding.ids)

    def _ids_of(self, word: str) -> array:
        at = self.place[word]
        return self.ids[self.ends[at - 1]:self.ends[at]]

    def _places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first, starts, lengths): text i has the words ``first[i]`` to ``first[i + 1]``, whose ids lie there."""
        first, codes, vocabulary = split_words(texts)
        words = vocabulary.to_pylist()
        if len(self.place) > self.MOST_WORDS:
            self.forget()
        self._learn([word for word in words if word not in self.place])
        places = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
        ends = np.array(self.ends)
        return first, ends[places - 1][codes], (ends[places] - ends[places - 1])[codes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(first, ids): text i has the tokens ``ids[first[i]:first[i + 1]]``."""
        first, starts, lengths = self._places(texts)
        return np.concatenate([[0], np.cumsum(lengths)])[first], np.array(self.ids)[ranges(starts, lengths)]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        first, _, lengths = self._places(texts)
        return np.diff(np.concatenate([[0], np.cumsum(lengths)])[first])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python process, with the words that earlier tasks have left in it."""
    return WordTokenizer(path)


def token_count(text: Column | str, tokenizer_file: str) -> Column:
    """The number of a text's tokens; NULL has none."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        tokenizer = word_tokenizer(tokenizer_file)
        parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text")
        return pa.array(np.concatenate([np.zeros(0, np.int64), *[tokenizer.count(part.column("text")) for part in parts]]), pa.int64())

    return counted(text)


def closest_fill(waiting: dict[int, int], order: list[int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that their total is the largest up to ``room``.

    ``waiting`` has the number of pieces of each length, ``order`` the lengths in ascending order.  Bit t of a set is on
    if total t can be reached.  One set is kept for each step, and walking back through them gives the counts.
    """
    reached, steps, within = 1, [], (2 << room) - 1
    for length in reversed(order[:bisect_right(order, room)]):
        left, lot = min(waiting[length], room // length), 1
        while left > 0:  # lots of 1, 2, 4, ... pieces make up every number of them
            lot = min(lot, left)
            steps.append((length, lot, reached))
            reached |= reached << length * lot & within
            left, lot = left - lot, lot * 2
        if reached >> room & 1:
            break
    total, taken = reached.bit_length() - 1, defaultdict(int)
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            taken[length] += lot
            total -= length * lot
    return taken


def fill_sequences(lengths: list[int], capacity: int) -> Iterator[list[int]]:
    """The pieces of each sequence, by their place in ``lengths``: the longest that waits, and what fills up its rest."""
    places = defaultdict(list)
    for place, length in enumerate(lengths):
        places[length].append(place)
    waiting, order = {length: len(found) for length, found in places.items()}, sorted(places)
    while order:
        longest = order[-1]
        waiting[longest] -= 1
        taken = closest_fill(waiting, order, capacity - longest)
        for length, count in taken.items():
            waiting[length] -= count
        taken[longest] += 1
        yield [places[length].pop() for length, count in taken.items() for _ in range(count)]
        for length in taken:
            if not waiting[length]:
                order.pop(bisect_right(order, length) - 1)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row for each piece of a document: where it starts in its document's tokens and where it lies in a sequence.

    ``ids`` holds the piece's token ids as little-endian 32-bit numbers.  A document's tokens are its text's and
    ``end_id``; a NULL or empty text has only that.  Each task packs its own input, so nothing is shuffled and a lost
    task is simply run again.  Of the sequences that a task fills, only the last may be far from full.  Equal rows are
    packed each for itself; columns other than the two named aren't read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        rests: list[tuple] = []
        waiting = 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[]] * 7
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        def fill() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, waiting
            for n, places in enumerate(fill_sequences([len(r[3]) for r in rests], capacity)):
                offset = 0
                for place in places:
                    doc, start, total, ids = rests[place]
                    rows.append((doc, start, len(ids), total, sequence, offset, ids.tobytes()))
                    offset += len(ids)
                sequence += 1
                if n % 500 == 499:
                    yield flush()
            rests.clear()
            waiting = 0
            yield flush()

        for batch in text_slices(batches, text):
            first, ids = tokenizer.encode(batch.column(text))
            for doc, a, b in zip(batch.column(key).to_pylist(), first[:-1], first[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                whole = len(own) // capacity * capacity
                for start in range(0, whole, capacity):
                    rows.append((doc, start, capacity, len(own), sequence, 0, own[start:start + capacity].tobytes()))
                    sequence += 1
                if whole < len(own):
                    rests.append((doc, whole, len(own), own[whole:]))
                    waiting += len(own) - whole
            yield flush()
            if waiting > WAITING_TOKENS:
                yield from fill()
        yield from fill()

    return docs.select(F.col(key).alias(key), text).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(documents(spark, root), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
