"""Corpus operators against brute-force versions, on small texts made up for the tests."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
import regex
import tiktoken

from roadflow.llm import bpe, contamination, near_sets, quality, repeats, shards, toxicity, word_pieces
from roadflow.llm.text import shingles, words

SCHEMA = "doc_id long, text string, id string, t string, score double"
ODD = [None, "", "  \n\t ", "one", "a b c", "日本語 🙂🙂 ééé", "x " * 3000, "word" * 2000]


def prose(seed: int, n: int) -> list[str]:
    """Made-up words; each seed gives others."""
    r = random.Random(seed)
    return ["".join(r.choice("abdeiklmnorstu") for _ in range(r.randint(3, 9))) for _ in range(n)]


def table(spark, texts):
    """Documents with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "x", "y", 0.5) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_token_ids_equal_the_tokenizer_library(spark, ranks):
    texts = [*ODD, "I'll say: it's 12,345   things\n\n  " + " ".join(prose(1, 300)), "a" * 500, "= " * 70 + "=" * 99]
    library = tiktoken.Encoding("t", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = bpe.decode_texts(bpe.encode_texts(table(spark, texts), ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = texts[r.doc_id] or ""
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(want)
        assert r.decoded == want and r.n_tokens * 4 == len(r.ids)


def test_a_full_transducer_still_encodes(ranks):
    small, large = bpe.Transducer(ranks, moves=50, remembered=3), bpe.Transducer(ranks)
    for w in prose(2, 200):
        assert small[w] == large[w]


def test_short_and_long_pieces_are_encoded_alike(ranks):
    small, large = bpe.Transducer(ranks, moves=50, remembered=3), bpe.Transducer(ranks)
    short = prose(3, 200)
    assert all(large[piece] for piece in short) and "start" not in vars(large)  # short pieces need no tables of states
    for piece in short:
        assert large[piece] == small.encode_piece(piece.encode()) == large.encode_piece(piece.encode())
    for i in range(0, 200, 20):
        piece = "".join(short[i : i + 20])
        assert len(piece) > bpe.SHORT
        assert np.frombuffer(large[piece], "<u4").tolist() == large.merged(piece.encode())


def test_plain_words_are_encoded_without_the_pattern(monkeypatch, ranks):
    library = tiktoken.Encoding("t", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    matched, split = [], bpe.split_pieces
    monkeypatch.setattr(bpe, "split_pieces", lambda word: matched.append(word) or split(word))
    text = "Plain words, one's  été x2 \x1c a\x1fb ſ s"
    assert np.frombuffer(bpe.Transducer(ranks).encode(text), "<u4").tolist() == library.encode_ordinary(text)
    assert {" words,", " one's", " été", " x2"} <= set(matched) and not {"Plain", " words", " one", " s"} & set(matched)


def test_words_are_split_where_pieces_are():
    r = random.Random(5)
    for _ in range(3000):
        text = "".join(r.choice(["a", "É", "7", "'s", "'", ",", " ", "  ", "\n", "\t", "\u00a0", "\x1c", "\x85", "\u3000", "語"]) for _ in range(12))
        pieces = [p for word in regex.findall(bpe.WORDS, text) for p in regex.findall(bpe.PIECES, word)]
        assert pieces == regex.findall(bpe.PIECES, text), repr(text)


def test_decoding_waits_for_whole_characters(ranks):
    tokens = {i: t for t, i in ranks.items()}
    ids = np.array([ranks[bytes([b])] for b in "é🙂".encode()], "<u4")
    assert list(bpe.decode((ids[i : i + 1] for i in range(len(ids))), tokens)) == ["", "é", "", "", "", "🙂", ""]


def edited(text, every, mark):
    return " ".join(mark if i % every == every - 1 else w for i, w in enumerate(text))


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD)
    shared = prose(99, 40)
    for k, n in enumerate((5, 8, 14, 30, 60, 120, 400)):
        base = prose(k, n)
        texts += [" ".join(base), " ".join(base).upper(), *(edited(base, e, f"edit{e}") for e in (20, 37, 61, 150))]
        texts += [" ".join(shared + prose(100 + 10 * k + j, n)) for j in range(4)]
    sets = [set(shingles(t).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_sets.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_documents_with_many_common_parts_meet_once(spark):
    alike = [(1, 100 + part, i, i) for part in range(30) for i in range(1, 21) if (i + part) % 7]
    apart = [(50, 200 + part, i, i) for part in range(5) for i in (50, *range(60 + 10 * part, 69 + 10 * part))]
    one_group = [(200, 300, i, 200) for i in range(200, 210)]
    placed = spark.createDataFrame(alike + apart + one_group, "hub long, part long, id long, group long")
    rows = [tuple(r) for r in near_sets._meetings(placed).collect()]
    assert sorted(rows) == sorted([(1, 0, i, i) for i in range(1, 21)] + apart)


def test_near_misses_of_one_text_stay_apart(spark):
    base = prose(7, 300)
    near = [" ".join(base), edited(base, 60, "mark")]
    # every 25th word is another in each, which leaves two thirds of the shingles in common
    misses = [edited(base, 25, f"own{i}") for i in range(60)]
    texts = [*near, *misses, misses[20] + " end", *ODD]
    got = {r.doc_id: r.component_id for r in near_sets.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: {1: 0, 62: 22}.get(i, i) for i in range(len(texts))}


def test_parities_never_exceed_the_difference():
    r = np.random.default_rng(3)
    for n in (1, 10, 100, 1000):
        a = r.integers(0, 2**63, n).astype(np.uint64)
        b = np.r_[a[: int(0.8 * n)], r.integers(0, 2**63, n // 3).astype(np.uint64)]
        assert near_sets.fewest_differences(near_sets.parities(a), near_sets.parities(b)) <= len(np.setxor1d(a, b))


def test_repeated_passages_are_found_and_cut_once(spark):
    passage = prose(5, 55)
    texts = [*ODD, *(" ".join(prose(20 + i, 70) + passage + prose(40 + i, 30)) for i in range(6)), " ".join(prose(6, 200)),
             " ".join(prose(50, 10) + passage[:45] + prose(51, 10))]
    docs = table(spark, texts)
    found = [r for r in repeats.repeated_passages(docs).collect() if r.doc_id >= len(ODD)]
    assert {(r.doc_id, r.first_word, r.n_words) for r in found} == {(len(ODD) + i, 70, 55) for i in range(1, 6)}
    cut = {r.doc_id: r.text for r in repeats.without_repeats(docs).collect()}
    assert len(cut) == len(texts) and cut[0] is None
    assert sum(" ".join(passage) in (t or "") for t in cut.values()) == 1 and " ".join(passage) in cut[len(ODD)]
    assert cut[len(ODD) + 1] == " ".join(prose(21, 70) + prose(41, 30))


def test_repeats_are_found_past_a_shorter_match(spark):
    texts, want = [], set()
    for k in range(12):
        passage, at = prose(600 + k, 50), len(texts)
        for i, held in enumerate((passage, [*passage[:-1], "other"], ["another", *passage[1:]], passage)):
            texts.append(" ".join(prose(700 + 10 * k + i, 30) + held + prose(900 + 10 * k + i, 30)))
        want.add((at + 3, 30, 50, at, 30))
    assert {tuple(r) for r in repeats.repeated_passages(table(spark, texts)).collect()} == want


def test_benchmark_items_are_found_also_when_reworded(spark):
    items = [" ".join(prose(60 + i, 40)) + "." for i in range(12)]
    texts = [*ODD, *(" ".join(prose(80 + i, 150)) for i in range(20))]
    texts[10] += " " + items[3] + " " + " ".join(prose(7, 50))
    texts[12] = " ".join([*prose(8, 33), edited(items[5].split(), 8, "other"), *prose(9, 33)])
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, ""), (None, "a b c d e f")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contamination.contaminated(table(spark, texts), benchmark).collect()}
    assert got == {(10, 3), (12, 5)}


def test_short_benchmark_items_are_found_between_rare_words(spark):
    common, r = prose(400, 60), random.Random(4)
    items = [" ".join(r.sample(common, 15)), " ".join(r.sample(common, 5))]
    # common words stand apart from each other, so that no other text holds an item
    texts = [" ".join(w for pair in zip(r.sample(common, 6), prose(500 + i, 6)) for w in pair) for i in range(300)]
    for at, item in ((40, 0), (41, 1)):
        texts[at] = " ".join([*prose(900 + at, 37), items[item], *prose(950 + at, 37)])
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.share) for r in contamination.contaminated(table(spark, texts), benchmark).where("share = 1").collect()}
    assert got == {(40, 0, 1.0), (41, 1, 1.0)}


def test_shards_fit_their_limit(spark):
    docs = table(spark, [*ODD, *("x" * (i % 900) for i in range(3000))])
    rows = shards.assign_shards(docs, 20_000).collect()
    held, sizes = collections.Counter(), collections.Counter()
    for r in rows:
        held[r.shard] += 1
        sizes[r.shard] += r.n_bytes
    assert len(rows) == docs.count() and all(n <= 20_000 or held[s] == 1 for s, n in sizes.items())
    equal = spark.range(500).selectExpr("1L AS doc_id", "repeat('x', 100) AS text")
    sizes = {r.shard: r.n for r in shards.assign_shards(equal, 5_000).groupBy("shard").agg({"n_bytes": "sum"}).toDF("shard", "n").collect()}
    assert sum(sizes.values()) == 50_000 and max(sizes.values()) <= 5_000


def test_word_piece_counts_equal_greedy_matching(spark):
    vocabulary = word_pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    known = set(vocabulary)

    def greedy(word):
        data, i, n = word.encode(), 0, 0
        while i < len(data):
            i = next((j for j in range(len(data), i, -1) if (data[i:j], j == len(data)) in known), i + 1)
            n += 1
        return n

    automaton = word_pieces.Automaton(vocabulary)
    for w in [*prose(11, 2000), "international", "é", "語語"]:
        assert automaton[w] == greedy(w)
    rows = {r.doc_id: r.n_tokens for r in word_pieces.count_tokens(table(spark, ODD), vocabulary).collect()}
    assert rows[0] == rows[1] == rows[2] == 0 and rows[4] == 3


def test_toxicity_learns_telling_words(spark):
    # made-up documents; "grobian" stands for an insult
    texts = [*ODD, *(" ".join(prose(200 + i, 60) + (["grobian", "grobians"] if i % 4 == 0 else [])) for i in range(240))]
    labels = [(i + len(ODD), int(i % 4 == 0)) for i in range(160)] + [(None, 1), (5000, 1), (3, None)]
    rows = toxicity.toxicity_scores(table(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    for r in rows:
        assert (r.score >= 0.3) == (r.doc_id >= len(ODD) and (r.doc_id - len(ODD)) % 4 == 0)
    toxic = {i + len(ODD) for i in range(0, 160, 4)}
    assert all(r.nearest in toxic and 0 < r.cosine < 1 + toxicity.NOISE for r in rows if r.score >= 0.3)
    assert {r.doc_id for r in rows if r.nearest is None} >= {0, 1, 2}
    none = toxicity.toxicity_scores(table(spark, texts[:9]), spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert [r.score for r in none] == [0.0] * 9


@pytest.mark.parametrize("common", [16, 0])
def test_block_maxima_skip_no_near_example(monkeypatch, common):
    monkeypatch.setattr(toxicity, "COMMON", common)
    r = np.random.default_rng(5)

    def vector():
        terms = r.choice(40, 5, replace=False)
        v = r.random(5)
        return dict(zip(terms.tolist(), (v / np.sqrt(v @ v)).tolist()))

    def parts(v):
        return np.array(sorted(v), int), np.array([v[t] for t in sorted(v)])

    vectors = [vector() for _ in range(700)]
    vectors[5] = {}
    vectors[6:30] = [vectors[5 + 30]] * 24
    index = toxicity.Index([parts(v) for v in vectors], 40)
    for without in range(-1, 50):
        q = vector() if without % 2 else vectors[35]
        cosine = np.array([sum(q.get(t, 0) * x for t, x in v.items()) if i != without else 0 for i, v in enumerate(vectors)])
        near = np.argsort(-np.round(cosine, 6), kind="stable")[: toxicity.NEAREST]
        [(places, cosines)] = index.nearest([parts(q)], [without])
        assert places.tolist() == near.tolist() and np.allclose(cosines, cosine[near])


def test_quality_needs_no_labels(spark):
    good = [" ".join(w if i % 4 else "the" for i, w in enumerate(prose(300 + i, 80))) + "." for i in range(120)]
    poor = [" ".join(w.upper() + "!!" for w in prose(500 + i, 80)) for i in range(30)]
    rows = {r.doc_id: r for r in quality.quality_scores(table(spark, good + poor + ODD)).collect()}
    assert len(rows) == 150 + len(ODD)
    assert all(rows[i].good for i in range(120)) and not any(rows[i].good for i in range(120, 150))


def test_empty_tables(spark, ranks):
    docs, labels = table(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for found in (bpe.encode_texts(docs, ranks), near_sets.near_duplicates(docs), repeats.without_repeats(docs), shards.assign_shards(docs, 10),
                  contamination.contaminated(docs, benchmark), toxicity.toxicity_scores(docs, labels), quality.quality_scores(docs)):
        assert found.count() == 0


def test_words_split_at_ascii_space_only():
    text = "Ab\x0bcd e f  É"
    hashes, first, end = words(text)
    data = text.encode()
    assert [data[a:b].decode() for a, b in zip(first, end)] == ["Ab", "cd", "e f", "É"]
    assert hashes[0] == words("aB")[0][0] and hashes[3] != words("é")[0][0]


def test_word_hashes_do_not_depend_on_the_stretch(monkeypatch):
    texts = [" ".join(prose(800, 300)) + " " + "long" * 100 + " end", "x" * 999, "", " "]
    whole = [words(t)[0].tolist() for t in texts]
    monkeypatch.setattr("roadflow.llm.text.STRETCH", 50)
    monkeypatch.setattr("roadflow.llm.text._powers", {})
    assert [words(t)[0].tolist() for t in texts] == whole


def test_toxicity_index_is_built_in_little_memory():
    import tracemalloc

    numbers = np.random.default_rng(7)
    vectors = [(np.sort(numbers.choice(50_000, 500, replace=False)), numbers.random(500)) for _ in range(1_000)]
    tracemalloc.start()
    index = toxicity.Index(vectors, 50_000)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 75 * 500_000  # bytes for each word of an example
    (places, cosines), = index.nearest([vectors[3]], [-1])
    assert places[0] == 3 and np.isclose(cosines[0], vectors[3][1] @ vectors[3][1])
