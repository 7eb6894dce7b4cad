"""Each corpus operator against a plain version of it, on texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paylake.llm import hilbert_shards, line_quality, mixing, near_duplicates, packing, preferences, repeated_passages, site_lines, token_counts
from paylake.llm.fingerprints import fingerprint, likeness
from paylake.llm.preferences import format_preferences
from paylake.llm.suffix_groups import suffix_order

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"
rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 9))) for _ in range(900)]


def prose(words):
    return " ".join(rng.choices(VOCABULARY, k=words)) + "."


@pytest.fixture(scope="module")
def rows():
    base = prose(120)
    words = base.split()
    texts = [None, "", " \n ", "one", "one two", base, base, base.upper(), prose(3000), prose(60), "word " * 80, "é" * 500]
    texts += [" ".join([*words[:i * 9], "changed", *words[i * 9 + 1:]]) for i in range(1, 9)]
    texts += [f"{prose(60)}\nThe same footer.\n{prose(5)}" for _ in range(12)]
    rows = [(i, t, ["en", None, "de"][i % 3], "big" if i % 4 else f"s{i}", len(t or ""), "x") for i, t in enumerate(texts)]
    return [*rows, (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = {hilbert_shards.hilbert_index((x, y, z), 3): (x, y, z) for x in range(8) for y in range(8) for z in range(8)}
    assert sorted(cells) == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(cells[i], cells[i + 1])) == 1 for i in range(511))


def test_shards_are_even_and_gapless(docs, empty, rows):
    columns = ["source", "lang", "n_chars"]
    got = hilbert_shards.shard_by_hilbert_curve(docs, columns, shards=5).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in rows)
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert hilbert_shards.shard_by_hilbert_curve(empty, columns).count() == 0


def test_site_boilerplate(docs, empty):
    got = {r.doc_id: r for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert [got[i].lines_removed for i in (21, 22, 23, 25)] == [1] * 4 and "footer" not in got[21].text
    assert "footer" in got[20].text  # alone on its site
    assert got[0].text is None and got[2].text == " \n "
    assert site_lines.drop_site_boilerplate(empty).count() == 0


def test_copies_of_a_page_are_not_boilerplate(spark):
    own = random.Random(1)

    def page():
        return [" ".join(own.choices(VOCABULARY, k=15)) for _ in range(8)]

    copied, edited = page(), page()
    rows = [("exact", "\n".join(copied))] * 100
    for i in range(100):
        lines = list(edited)
        lines[i % 8] = lines[i % 8].replace(" ", f" new{i} ", 1)
        rows.append(("near", "\n".join(lines)))
    rows += [("other", "\n".join([*page(), "The same footer."])) for _ in range(100)]
    table = spark.createDataFrame([(i, kind, text, "site") for i, (kind, text) in enumerate(rows)], "doc_id long, kind string, text string, source string")
    small = spark.createDataFrame([(i, "exact", rows[0][1], "small") for i in range(300, 305)], table.schema)
    got = site_lines.drop_site_boilerplate(table.union(small)).groupBy("kind", "lines_removed").count().collect()
    assert {tuple(r) for r in got} == {("exact", 0, 105), ("near", 0, 100), ("other", 1, 100)}


def test_quality_counts_and_verdict(docs, empty, rows):
    got = {r.doc_id: r for r in line_quality.clean_lines(docs).collect()}
    for doc, text, *_ in rows:
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        found = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if found[w] > 1 for j in range(3)}
        assert (got[doc].n_words, got[doc].word_chars, got[doc].n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert got[5].kept and not got[10].kept and not got[0].kept
    assert line_quality.clean_lines(docs).where("kept").count() == sum(r.kept for r in got.values())
    assert line_quality.clean_lines(empty).count() == 0


def test_mix_meets_its_targets(spark, empty):
    made = [(i, f"s{i % 10 // 7}", "en" if i % 3 else None, i % 2, 10 + i % 5) for i in range(6000)]
    table = spark.createDataFrame(made, "doc_id long, source string, lang string, topic int, tokens long")
    got = mixing.mix_to_targets(table, {"source": {"s0": 0.5, "s1": 0.5}}, share=0.4).withColumn("t", F.expr("tokens * probability"))
    by = {r.source: r.t for r in got.groupBy("source").agg(F.sum("t").alias("t")).collect()}
    assert by["s0"] == pytest.approx(by["s1"], rel=1e-3)
    kept = got.where("kept").agg(F.sum("tokens")).first()[0] / sum(r[4] for r in made)
    assert kept == pytest.approx(0.4, abs=0.03)
    assert mixing.mix_to_targets(mixing.with_topics(empty)).count() == 0


def test_mix_weighs_documents_by_their_tokens(docs, rows, tokenizers):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    got = Counter((r.text, r.tokens) for r in mixing.with_topics(docs).select("text", "tokens").collect())
    assert got == Counter((t, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for _, t, *_ in rows)


def test_topics_are_fitted_on_all_rows(spark):
    texts = F.when(F.col("id") == 11_111, "quite another text").otherwise("the same words")
    got = mixing.with_topics(spark.range(30_000).withColumn("text", texts), topics=2).groupBy("text", "topic").count().collect()
    assert len(got) == 2 and got[0].topic != got[1].topic


def test_mix_keeps_all_that_its_targets_allow(spark):
    made = [(i, "rare" if i % 10 == 0 else "common", "tiny" if i == 5 else "en", 100) for i in range(4000)]
    table = spark.createDataFrame(made, "doc_id long, source string, lang string, tokens long")

    def kept(**options):
        got = mixing.mix_to_targets(table, dimensions=("source", "lang"), **options)
        return {r.source: r.p for r in got.groupBy("source").agg(F.avg("probability").alias("p")).collect()}

    assert kept(power=1.0) == pytest.approx({"rare": 1, "common": 1}, abs=1e-3)  # its own shares are met already
    even = kept(targets={"source": {"rare": 0.5, "common": 0.5}})
    assert even == pytest.approx({"rare": 1, "common": 1 / 9}, abs=0.01)


def test_closest_fill_is_the_best_total():
    for _ in range(200):
        waiting = Counter(rng.choices(range(1, 40), k=rng.randint(1, 12)))
        room, reached = rng.randint(1, 90), {0}
        for length in waiting.elements():
            reached |= {t + length for t in reached if t + length <= room}
        taken = packing.closest_fill(waiting, sorted(waiting), room)
        assert sum(k * n for k, n in taken.items()) == max(reached) and all(n <= waiting[k] for k, n in taken.items())


@pytest.fixture(scope="module")
def tokenizers():
    import os
    return os.environ["TOKENIZER_DIR"]


def test_packing_round_trip(docs, rows, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    tokenizer, pieces = Tokenizer.from_file(path), {}
    got = packing.pack_documents(docs, path, capacity=128).collect()
    for r in sorted(got, key=lambda r: r.start):
        pieces.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    assert pieces == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for d, t, *_ in rows}
    full = Counter()
    for r in got:
        full[r.sequence_id] += r.length
    assert max(full.values()) <= 128


def test_odd_words_have_the_tokenizer_s_ids(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    texts = ["It's we'LL <|endoftext|> <|ENDOFTEXT|> a1b22,c!? É́ x y \x00\x1f 漢字", "", None, "  The  the.THE "]
    first, ids = packing.WordTokenizer(path).encode(pa.array(texts))
    plain = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_near_duplicates_match_all_pairs(docs, empty, rows):
    sets = {}
    for d, t, *_ in rows:
        w = (t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).split()
        sets[d] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {d: d for d in sets}
    for _ in root:
        for a in sets:
            for b in sets:
                if None not in (a, b) and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs, words=4).collect()}
    assert {d: g[1] for d, g in got.items()} == root
    assert all(g[0] == len(sets[d]) and g[2] == (g[1] == d) for d, g in got.items())
    assert near_duplicates.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [4096, 3])
def test_repeated_passages_match_all_windows(spark, docs, empty, rows, monkeypatch, block):
    monkeypatch.setattr(repeated_passages, "BLOCK", block)
    shared = prose(70)
    quoting = [(1000 + i, f"{prose(30)}{shared[i % 7:len(shared) - i % 5]}{prose(30)}") for i in range(40)]
    texts = {d: (t or "").encode() for d, t, *_ in [*rows, *quoting] if d is not None}
    found = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    table = docs.select("doc_id", "text").union(spark.createDataFrame(quoting, "doc_id long, text string"))
    for r in repeated_passages.drop_repeated_passages(table).where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - 199) if found[text[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert (r.n_removed, bytes(r.kept_bytes)) == (len(gone), bytes(b for i, b in enumerate(text) if i not in gone))
    assert repeated_passages.drop_repeated_passages(empty).count() == 0


def test_suffix_order_matches_sorting():
    own = np.random.default_rng(1)
    for _ in range(2000):
        symbols = own.integers(0, own.integers(1, 5), own.integers(0, 30))
        suffixes = [symbols[i:].tolist() for i in range(len(symbols))]
        assert suffix_order(symbols).tolist() == sorted(range(len(symbols)), key=suffixes.__getitem__)


def test_fingerprints_follow_edits(spark):
    text = prose(300)
    words = text.split()
    texts = [text, text, " ".join([*words[:290], *["new"] * 10]), " ".join(words[150:] + words[:150]), prose(300), "", None]
    table = spark.createDataFrame([(i, text, t) for i, t in enumerate(texts)], "i int, a string, b string")
    near = [r.n for r in table.select("i", likeness(fingerprint("a"), fingerprint("b")).alias("n")).orderBy("i").collect()]
    assert near[:2] == [1.0, 1.0] and near[2] > 0.7 and near[3] < near[2] and near[4:] == [0.0] * 3


def test_fingerprints_follow_edits_without_spaces(spark):
    own = random.Random(1)
    text, other = ("".join(chr(own.randrange(0x4E00, 0x9000)) for _ in range(1500)) for _ in range(2))
    rows = [(0, text, text[:700] + other[:5] + text[705:]), (1, text, text[:1125] + other[1125:]), (2, text, other)]
    table = spark.createDataFrame(rows, "i int, a string, b string")
    near = [r.n for r in table.select("i", likeness(fingerprint("a"), fingerprint("b")).alias("n")).orderBy("i").collect()]
    assert near[0] > 0.7 and near[0] > near[1] > 0.1 and near[2] == 0


def test_token_counts_after_edits(tokenizers):
    count = token_counts.token_counter(f"{tokenizers}/byte_bpe_50k.tiktoken")
    for _ in range(60):
        text = "".join(rng.choices([" ", "\n", "  ", "it's", "word", "12", "é", "!?", " "], k=rng.randint(0, 2500)))
        tree = token_counts.TokenTree.build(text, count)
        for _ in range(4):
            start, length = rng.randint(0, len(text)), rng.choice([0, 3, 900])
            new = rng.choice(["", " ", "new words ", "x" * 700])
            text = text[:start] + new + text[start + length:]
            tree.replace(start, length, new, count)
            assert tree.text == text and tree.sums[1] == count(text)


def test_long_insert_is_cut_into_leaves(tokenizers):
    count = token_counts.token_counter(f"{tokenizers}/byte_bpe_50k.tiktoken")
    tree = token_counts.TokenTree.build(prose(400), count)
    tree.replace(900, 0, prose(20_000), count)
    tree.encoded = 0
    tree.replace(50_000, 1, "x", count)
    assert tree.encoded < 4 * token_counts.LEAF and tree.sums[1] == count(tree.text)


def test_preference_pairs(spark, tokenizers):
    from tokenizers import Tokenizer

    # made-up chat turns
    a, b, c = ("user", "Hi"), ("assistant", "Hello <|endoftext|>"), ("assistant", "Go away")
    table = spark.createDataFrame(
        [(1, [a, b], [a, c]), (2, [a], [a]), (3, None, [a]), (4, [a, b, a], [a, b])],
        "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>")
    path = f"{tokenizers}/byte_bpe_50k.json"
    got = {r.conv_id: r for r in format_preferences(table, path).collect()}
    assert [got[i].prompt_turns for i in (1, 2, 3, 4)] == [1, 1, 0, 2]
    said = [i for i, m in zip(got[1].chosen_ids, got[1].chosen_mask) if m]
    assert Tokenizer.from_file(path).decode(said[:-1]) == "Hello <|endoftext|>" and said.count(50256) == 1 and said[-1] == 50256
    assert got[2].chosen_ids == [] and got[3].chosen_ids == [] and sum(got[4].chosen_mask) == 0


def test_preference_pairs_are_handed_on_in_small_batches(spark, tokenizers, monkeypatch):
    # made-up chat turns
    table = spark.createDataFrame(
        [(i, [("user", "Hi"), ("assistant", f"Answer {i} " * i)], [("user", "Hi"), ("assistant", "No")]) for i in range(40)],
        "conv_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>").coalesce(1)
    path = f"{tokenizers}/byte_bpe_50k.json"
    whole = format_preferences(table, path).collect()
    monkeypatch.setattr(preferences, "BATCH_TOKENS", 100)
    assert format_preferences(table, path).collect() == whole and [r.conv_id for r in whole] == list(range(40))
