"""Training examples from preference pairs: one prompt, and a chosen and a rejected completion with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXAMPLE = (
    "prompt string, prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<int>, "
    "rejected_ids array<int>, rejected_mask array<int>")
BATCH_TOKENS = 500_000  # ids and masks that a task holds before it hands them on


def conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row for each conversation: ``turns`` (turn, role, text) becomes an array of (role, text) in turn order.

    Equal rows count once.  Turns with one number keep a fixed order, by role and text.
    """
    ordered = F.array_sort(F.collect_set(F.struct("turn", "role", "text")))
    return turns.groupBy(key).agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many turns two conversations have in common before the first that differs."""
    same = F.zip_with(chosen, rejected, lambda a, b: a.isNotNull() & b.isNotNull() & a.eqNullSafe(b))
    first_difference = F.array_position(same, F.lit(False))
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(same)).cast("int")


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # text that looks like the end token is ordinary text
    return tokenizer


def format_preferences(pairs: DataFrame, tokenizer_file: str, key: str = "conv_id", end_token: str = "<|endoftext|>") -> DataFrame:
    """For each row of ``pairs``: the key, ``prompt_turns``, the rendered prompt, and token ids and masks.

    ``chosen`` and ``rejected`` are arrays of (role, text).  The turns that both begin with are rendered once, as the
    prompt.  A turn is its role, its text and the end token.  Masks are 1 on what the assistant says, its end token
    included, and 0 on roles and on other turns.  A side without a turn of its own has an empty completion, and a NULL
    conversation counts as empty.  Every row is handled by itself, so equal rows give equal results.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        end = tokenizer.token_to_id(end_token)

        def completion(turns: list[dict]) -> tuple[np.ndarray, np.ndarray]:
            ids, mask = [], []
            for turn in turns:
                role = tokenizer.encode(f"{turn['role'] or ''}:\n", add_special_tokens=False).ids
                said = [*tokenizer.encode(turn["text"] or "", add_special_tokens=False).ids, end]
                ids += role + said
                mask += [0] * len(role) + [int(turn["role"] == "assistant")] * len(said)
            return np.array(ids, np.int32), np.array(mask, np.int32)

        for batch in batches:
            rows, first, tokens = [], 0, 0
            for i in range(batch.num_rows):  # one conversation at a time becomes Python objects
                row = batch.slice(i, 1).to_pylist()[0]
                sides = [completion(row["shared"])[0], *completion(row["chosen"]), *completion(row["rejected"])]
                rows.append((row["prompt_turns"], "".join(f"{t['role'] or ''}:\n{t['text'] or ''}{end_token}" for t in row["shared"]), *sides))
                tokens += sum(map(len, sides))
                if tokens >= BATCH_TOKENS or i == batch.num_rows - 1:
                    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), [pa.int32(), pa.string(), *[pa.list_(pa.int32())] * 5])]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *columns], [
                        key, "prompt_turns", "prompt", "prompt_ids", "chosen_ids", "chosen_mask", "rejected_ids", "rejected_mask"])
                    rows, first, tokens = [], i + 1, 0

    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = [F.coalesce(F.col(side), none).alias(side) for side in ("chosen", "rejected")]
    kind = pairs.schema[key].dataType.simpleString()
    own = [F.slice(side, F.col("prompt_turns") + 1, F.size(side)).alias(side) for side in ("chosen", "rejected")]
    return (
        pairs.select(key, *sides).withColumn("prompt_turns", common_turns(F.col("chosen"), F.col("rejected")))
        .select(key, "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("shared"), *own)
        .mapInArrow(formatted, f"`{key}` {kind}, prompt_turns int, {EXAMPLE}"))
