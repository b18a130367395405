"""Duplicate finders compared with brute force over small tables built here."""

import random

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from cratedig.llm import substring_dedup
from cratedig.operators.components import connected_components
from cratedig.llm.embedding_dedup import CapFilters, group_vectors
from cratedig.llm.fm_index import FIRST_WORD, FMIndex
from cratedig.llm.simhash import group_near_duplicates
from cratedig.llm.substring_dedup import remove_repeats


def _texts():
    """Random words, with copies, near copies, shared passages and odd rows."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 260))) for _ in range(60)]
    passage = " ".join(draw.choices(words, k=70))
    texts += [f"{a[:200]} {passage}\n{b[:300]}" for a, b in zip(texts[:15], texts[20:])]
    texts += texts[:8] + [t.replace("w7 ", "x7 ", 1) for t in texts[8:20]]
    texts += [None, "", "  \n", "one", "one two", passage, " ".join(["la"] * 400), "é ü ñ " * 60]
    return list(enumerate(texts))


def _smallest_reachable(near, ids):
    label = np.array(ids)
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return dict(zip(ids, label.tolist()))
        label = new


def test_windows_of_a_crowded_anchor_only_meet_their_equals():
    draw = random.Random(6)
    passage, windows, shards = draw.choices(range(900), k=70), [], []
    for _ in range(20):
        words = [b"w%d" % i for i in passage + draw.choices(range(900), k=60)]
        crowded = np.unique(substring_dedup._anchors(words, 50))
        shards += substring_dedup._shards(words, 50, crowded)[1].tolist()
        windows += [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
    assert len(set(windows)) == len(set(shards)) == len(set(zip(windows, shards))) < len(windows)


@pytest.mark.parametrize("crowded", [1, 20_000])
def test_passages_of_earlier_documents_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "_CROWDED", crowded)
    rows = _texts()
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, kept string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(table).collect()}
    first, want = {}, {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for start in range(len(words) - 49):
            if first.setdefault(tuple(words[start:start + 50]), i) < i:
                gone[start:start + 50] = [True] * 50
        want[i] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    assert got == want and any(n for _, n, _ in want.values())


def test_fingerprints_and_groups(spark):
    rows = _texts()
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    prints = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = np.bitwise_count(np.array(prints, np.uint64)[:, None] ^ np.array(prints, np.uint64)) <= 2
    groups = _smallest_reachable(near, [i for i, _ in rows])
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in group_near_duplicates(table).collect()}
    assert got == {i: (p, groups[i]) for (i, _), p in zip(rows, prints)}


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = (" ".join(random.Random(i).choices([f"w{n}" for n in range(300)], k=80)) for i in range(4))
    rows = [(1, a), (1, a), (None, a), (2, b), (3, a), (3, c), (None, d), (None, d), (5, b)]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, a), (2, b), (3, c), (None, d)], key=str)


def test_vectors_are_linked_by_cosine(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(40, 32))
    vectors = np.repeat(centres, 5, axis=0) + draw.normal(size=(200, 32)) * draw.choice([0.1, 0.3], (200, 1))
    vectors[::9] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(200, None), (201, []), (202, [0.0] * 32), (203, [float("nan")] * 32), (204, [None] + [1.0] * 31), (205, [1.0, 2.0])]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in group_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    groups = _smallest_reachable(near, list(range(200)))
    want = {i: (int(near[i].sum()) - 1, groups[i], groups[i] == i) for i in range(200)} | {i: (0, i, True) for i in range(200, 206)}
    right = sum(got[i] == want[i] for i in want)
    assert right >= 0.97 * len(want) and all(got[i] == want[i] for i in range(200, 206))


def test_vectors_with_repeated_or_no_ids_are_linked_each(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (1, [0.0, 1.0, 0.0]), (2, [1.0, 0.01, 0.0]), (3, [0.0, 1.0, 0.01]), (0, [0.0, 1.0, 0.02]), (None, [1.0, 0.0, 0.0]), (None, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "'x' id", "1 copies")
    got = sorted((tuple(r) for r in group_vectors(table).collect()), key=str)
    assert got == sorted([(1, 2, 1, True), (1, 2, 0, False), (2, 2, 1, False), (3, 2, 0, False), (0, 2, 0, True), (None, 2, 1, False), (None, 0, None, False)], key=str)
    assert group_vectors(table.limit(0)).collect() == []


@pytest.mark.parametrize("codewords", [141, 1013, 14_142])
def test_pairs_at_the_limit_meet_in_a_filter_however_many_there_are(codewords):
    """14,142 codewords a half are those of ten million vectors. The vectors lie nearly in one half of the space."""
    draw, filters = np.random.default_rng(9), CapFilters(64, codewords)
    a, side = draw.normal(size=(2, 1000, 64))
    a[:, 32:] *= 0.1
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(0.19) * side / np.linalg.norm(side, axis=1, keepdims=True)
    met = 0
    for start in range(0, 1000, min(1000, filters.rows)):
        part = slice(start, start + min(1000, filters.rows))
        met += len({row for row, _ in set(zip(*filters.decode(a[part]))) & set(zip(*filters.decode(b[part])))})
    assert met >= 985


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 3), (3, 5), (7, 7)], "a bigint, b bigint")
    got = dict(connected_components(links, "a", "b").collect())
    assert got == {i: 10 for i in range(10, 61)} | {3: 3, 5: 3}
    assert connected_components(links.limit(0), "a", "b").collect() == []


def test_index_finds_every_occurrence():
    text = np.random.default_rng(1).integers(FIRST_WORD, 6, 3000)
    index = FMIndex(text)
    patterns = np.array([[2, 3, 4], [5, 5, 5], [3, 2, 3], [9, 9, 9]])
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        places = [i for i in range(len(text) - 2) if (text[i:i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == places


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert remove_repeats(docs).collect() == [] and group_near_duplicates(docs).collect() == []
    assert group_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).collect() == []
