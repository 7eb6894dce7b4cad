"""Collocations against counts of all phrases, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from paylake.llm import collocations as C


def plain(rows, least, longest, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            run = re.findall("[^ \t]+", piece)
            words[lang] += len(run)
            found.update(tuple(run[i:i + k]) for k in range(1, longest + 1) for i in range(len(run) - k + 1))
    out = set()
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and found[p[i:j]] <= a}
        scored = []
        for p in often.keys() - inner:
            score, cut = min((1000 * often[p] * words[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        out |= {(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdeéÉ ", k=rng.randint(1, 4))) for _ in range(80)]
    phrases = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 7))) for _ in range(30)]
    rows = []
    for i in range(400):
        parts = [rng.choice(phrases) if rng.random() < 0.3 else rng.choice(vocabulary) for _ in range(60)]
        rows.append((["en", "de", None][i % 3], "".join(p + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", "!"]) for p in parts)))
    return rows + [("en", None), ("fr", ""), ("fr", " ,. "), ("en", "Only ONE")] + [rows[0]] * 20


@pytest.mark.parametrize("block", [4 << 20, 150])
def test_phrases_equal_a_full_count(spark, rows, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(3)
    got = C.collocations(docs, least=12, top=40).collect()
    assert {tuple(r) for r in got} == plain(rows, 12, 5, 40) and len(got) > 60
    assert C.collocations(docs.limit(0)).count() == 0


def test_border_makes_up_for_a_sample_that_proposes_nothing(spark, rows):
    docs = spark.createDataFrame([(lang or "und", text) for lang, text in rows], "lang string, text string")
    whole = C.frequent_phrases(docs, 12, 5, sample=1)
    assert sorted(C.frequent_phrases(docs, 12, 5, sample=1 << 40).collect()) == sorted(whole.collect())


def test_one_pass_counts_all_that_the_sample_missed(spark, rows, monkeypatch):
    passes, plain_count = [], C._count_hashes
    monkeypatch.setattr(C, "_count_hashes", lambda *args: passes.append(args) or plain_count(*args))
    docs = spark.createDataFrame([(lang or "und", text) for lang, text in rows], "lang string, text string")
    assert C.frequent_phrases(docs, 12, 5, sample=1 << 40).where("size(split(phrase, ' ')) = 5").count() > 0
    assert len(passes) == 3  # the sample, what it proposed, and the rest


def test_counts_to_add_up_do_not_grow_with_the_partitions(spark, rows):
    docs = spark.createDataFrame([(lang or "und", text) for lang, text in rows], "lang string, text string")
    every = np.full(1 << 10, 255, np.uint8)
    phrases = C._count_phrases(docs, 1, every).count()
    tasks = C.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    assert C._phrases_by_task(docs.repartition(8 * tasks), 1, every).count() <= phrases * tasks
