"""Spelling variants against a plain search for one-edit neighbours, on words made up for the test."""

import random
import re
from collections import Counter

from paylake.llm import spelling


def one_edit(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}) - {word}


def plain(texts):
    runs = re.findall("[a-zÀ-ÿ]+", "\n".join("".join(c.lower() if c < "\x80" else c for c in t or "") for t in texts))
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 6 and k >= 5}
    form, near = {}, {}
    for w in n:
        near[w] = one_edit(w, "abcdeéÉ÷x") & n.keys()
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= 5 * n[w] else None
    root = {}
    for w in n:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {w: (form[w], root[w], n[w], len(near[w]), n.get(form[w])) for w in n}


def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeéÉ÷", k=rng.randint(6, 9))) for _ in range(60)]
    counts = Counter()
    for w in words:
        n = 5000 // rng.randint(1, 40)
        counts[w] += n
        for _ in range(3):
            w = rng.choice(sorted(one_edit(w, "abcdeéÉ÷")))
            n //= 6
            counts[w] += n
    made = list(counts.elements())
    rng.shuffle(made)
    return [" ".join(made[i:i + 400]) for i in range(0, len(made), 400)] + [None, "", "ABCDEF Abcdef-abcdef_ABCdef abcdef", "short x" * 9]


def test_forms_roots_and_neighbours(spark, monkeypatch):
    rows = [(i, t, "a", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string, n long").repartition(3)
    expected = plain([t for _, t, _, _ in rows])
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(docs).collect()}
    assert got == expected
    assert sum(r[0] is not None for r in expected.values()) > 20 and any(r[1] != r[0] and r[0] for r in expected.values())
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def test_words_are_whole_in_long_texts(spark):
    text = "abcdefgh " * 300_000 + "x" * 3_000_000
    got = {len(r.word): r.n for r in spelling.word_counts(spark.createDataFrame([(text,)], "text string")).collect()}
    assert got == {8: 300_000, 3_000_000: 1}
