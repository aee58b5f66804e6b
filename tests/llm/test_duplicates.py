"""Exact and near duplicates against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from sellerscope.llm import exact_duplicates, near_duplicates, queries
from sellerscope.llm.components import connected_components


def components(vertices, edges) -> dict:
    """The smallest vertex that each one can reach."""
    root = {v: v for v in vertices}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {v: find(v) for v in root}


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if 0 < len(words) < size:
        return frozenset([tuple(words)])
    return frozenset(zip(*(words[i:] for i in range(size)), strict=False))


def near_groups(texts: dict, size: int, percent: int) -> dict:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    some = sorted(i for i in sets if sets[i])
    edges = []
    for n, a in enumerate(some):
        for b in some[n + 1 :]:
            if 5 * min(len(sets[a]), len(sets[b])) >= 3 * max(len(sets[a]), len(sets[b])):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    edges.append((a, b))
    return {i: (len(sets[i]), c) for i, c in components(sets, edges).items()}


def test_near_duplicates_match_all_pairs(spark, odd_dir, odd_documents):
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    want = near_groups(texts, 4, 80)
    rows = queries.near_duplicate_documents(spark, odd_dir).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want
    assert len(rows) == len(want) and all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_one_row_of_each_near_group_stays_with_its_columns(odd_documents):
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    want = {i for i, (n, c) in near_groups(texts, 5, 80).items() if i == c or not n}
    kept = near_duplicates.without_near_duplicates(odd_documents)
    assert kept.schema == odd_documents.schema
    rows = kept.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(want)
    assert all(r["text"] == texts[r["doc_id"]] and r["key"] == "k" for r in rows)


def test_rows_without_or_with_repeated_ids(spark):
    text = "these eight words stand here for the test"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text + " too"), (None, None), (None, "alone")], "doc_id long, text string")
    kept = near_duplicates.without_near_duplicates(docs, percent=60).collect()
    assert sorted((r["text"] or "") for r in kept) == ["", "alone", text]


def test_no_near_duplicates_in_an_empty_table(no_documents):
    assert near_duplicates.without_near_duplicates(no_documents).count() == 0


def test_links_between_groups_that_share_a_bucket(spark):
    """With one weak band, buckets mix groups, and their links must come from the exact comparison."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(50)}" for _ in range(300)]
    texts, words = {}, list(base)
    for i in range(60):  # each text is like its neighbours only
        words[(5 * i) % 300] = f"x{i}"
        texts[i] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs, words=4, percent=80)
    want = near_groups(texts, 4, 80)
    assert {r["component_id"] for r in found.collect()} == {c for _, c in want.values()}


@pytest.mark.parametrize("first_bytes", [1, 128])
def test_exact_duplicates_match_a_dictionary(spark, odd_dir, odd_documents, monkeypatch, first_bytes):
    monkeypatch.setattr(exact_duplicates, "FIRST_BYTES", first_bytes)
    groups = defaultdict(list)
    for r in odd_documents.collect():
        groups[re.sub("[ \t-\r]+", " ", r["text"] or "")].append(r["doc_id"])
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    rows = queries.duplicate_documents(spark, odd_dir).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_exact_duplicates_without_ids(spark, scratch_dir):
    rows = [(None, "a"), (None, "a"), (3, "a"), (3, "a"), (None, "b"), (None, "b")]
    path = f"{scratch_dir}/docs"
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(path)
    found = exact_duplicates.exact_duplicates(spark.read.parquet(path)).select("doc.text", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted([("a", 3, 4, k) for k in (True, False, False, False)] + [("b", None, 2, k) for k in (True, False)], key=str)


def test_no_exact_duplicates_in_an_empty_table(no_documents):
    assert exact_duplicates.exact_duplicates(no_documents).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    want = components({v for e in edges for v in e}, edges)
    found = connected_components(spark.createDataFrame([*edges, (None, 1), (2, None)], "a long, b long")).collect()
    assert {r["vertex"]: r["component"] for r in found} == {v: c for v, c in want.items() if v != c}


def test_no_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
