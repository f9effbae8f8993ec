"""Repeated strings, similar sets and repeated lines against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from schoolyard.llm import jaccard, line_dedup, substring_dedup
from schoolyard.llm.components import components
from schoolyard.llm.suffix_array import repeated


@pytest.mark.parametrize("max_runs", [5000, 2])
def test_repeated_strings_match_a_count_of_all_strings(documents, max_runs):
    width = 400
    texts = {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    often = Counter(t[i : i + width] for t in texts.values() for i in range(len(t) - width + 1))
    found = substring_dedup.remove_repeated_strings(documents, width, max_runs=max_runs).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id]
        gone = np.zeros(len(text) + 1, int)
        for i in range(len(text) - width + 1):
            if often[text[i : i + width]] > 1:
                gone[i : i + width] = 1
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = int((np.diff(np.concatenate(([0], gone))) == 1).sum())
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(text), gone.sum(), runs, hashlib.sha256(kept).hexdigest())


def test_suffix_array_finds_repeats_within_and_between_texts():
    texts = [b"abcdefghijklmnopqrstuvwxyz", b"0123abcdefghijklmnop", b"z" * 20]
    found = repeated(texts, 16)
    strings = Counter(t[i : i + 16] for t in texts for i in range(len(t) - 15))
    assert [f.tolist() for f in found] == [[strings[t[i : i + 16]] > 1 for i in range(len(t) - 15)] for t in texts]


def _components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return group


@pytest.mark.parametrize("short_list", [24, 2])
def test_similar_documents_match_all_pairs(documents, monkeypatch, short_list):
    monkeypatch.setattr(jaccard, "SHORT_LIST", short_list)
    sets = {}
    for row in documents.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets[row.doc_id] = frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()
    expected = _components(sets, 75)
    assert len(set(expected.values())) < len(expected)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.group_similar(documents).collect()}
    assert found == {d: (len(s), expected[d]) for d, s in sets.items()}
    kept = jaccard.one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_one_row_stays_of_repeated_and_null_keys(spark):
    first, second = (" ".join(f"{w}{i}" for i in range(40)) for w in "ab")
    rows = [(None, first), (None, first), (None, first + " more"), (5, second), (5, second), (5, second + " more"), (None, second), (7, "alone"), (None, None), (None, None), (7, "")]
    kept = jaccard.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.text or "")[:2] for r in kept) == {"a0": 1, "b0": 1, "al": 1, "": 3}
    assert [r.doc_id for r in kept if (r.text or "").startswith("b0")] == [5]


def test_no_link_is_lost_in_a_long_list(spark, monkeypatch):
    """Texts made up to share a passage: those that link have others between them in every list."""
    monkeypatch.setattr(jaccard, "SHORT_LIST", 2)
    monkeypatch.setattr(jaccard, "LEADERS", 1)
    monkeypatch.setattr(jaccard, "FREQUENT", 1)
    passage = " ".join(f"p{i}" for i in range(50))
    own = [" ".join(f"w{i}_{j}" for j in range(40 + i % 7)) for i in range(20)]
    texts = [f"{passage} {o}" for o in own] + [f"{passage} {o} and {i} more words here" for i, o in enumerate(own)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.group_similar(documents).collect()}
    assert found == {i: i % 20 for i in range(40)}


def test_shingles_of_many_sets_are_frequent_in_any_corpus(spark, monkeypatch):
    """Made-up texts in which each word group is in 5 of 5000 texts: few, but enough for a long list in a larger corpus."""
    monkeypatch.setattr(jaccard, "SEARCHED", 1)
    texts = [" ".join(f"g{i % 1000}w{j}" for j in range(12)) + f" own{i}" for i in range(5000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(7)
    found, times = jaccard.frequent_shingles(jaccard.document_sets(documents, 5, "doc_id", "text"))
    assert len(found) >= 1000 and (np.diff(found.astype(object)) > 0).all() and set(times.tolist()) <= {2, 3, 4, 5}


@pytest.mark.parametrize("nearest", [True, False])
def test_a_leader_with_many_sets_is_compared_in_parts(spark, monkeypatch, nearest):
    monkeypatch.setattr(jaccard, "MEETING", 20)
    sets = {i: np.unique(np.concatenate((np.arange(100 * (i % 3), 100 * (i % 3) + 90), [1000 + i]))).astype(np.uint64) for i in range(150)}
    known = spark.createDataFrame([(i, len(s), jaccard._sketch(s)) for i, s in sets.items()], "set long, n long, sketch binary")
    stars = spark.createDataFrame([(0, i) for i in range(1, 150)], "a long, b long")
    # The first kind is one group but for the set 147; the others are alone.
    linked = spark.createDataFrame([(i, 0) for i in range(0, 147, 3)], "node long, component long")
    placed = linked.select(F.lit(0).cast("long").alias("a"), F.col("node").alias("set"), F.col("component").alias("group"))
    alone = known.where("set % 3 != 0 OR set = 147").select(F.lit(0).cast("long").alias("a"), "set", F.col("set").alias("group"))
    met = jaccard._meetings(placed.unionByName(alone), known).groupBy("block", "chunk").count().collect()
    assert len(met) == 6 * 8 and max(r["count"] for r in met) < 75
    found = {tuple(r) for r in jaccard.pairs_across_groups(stars, linked, known, 75, nearest).collect()}
    every = {(i, j) for i in range(150) for j in range(i + 1, 150) if i % 3 == j % 3 and (i % 3 or j == 147)}
    assert found <= every if nearest else found == every
    assert {i for p in found for i in p} >= {i for i in range(150) if i % 3 or i == 147}


def test_very_large_sets_in_a_long_list():
    many = jaccard.SHORT_LIST + 2
    sizes = np.arange(300_000, 300_000 + many, dtype=np.int32)
    lists = pd.DataFrame({"shingle": 7, "set": np.arange(many), "n": sizes, "head": np.arange(many) << 32})
    pairs = {tuple(p) for p in jaccard._pairs_of(lists, 75).tolist()}
    assert {(0, i, 1) for i in range(1, many)} <= pairs


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_lines_keep_their_first_place(spark):
    line = "A line of nine words that two documents have in common."
    rows = [(2, f"Own start.\n{line}\nOwn end"), (1, f"{line}\nsomething else"), (3, None), (4, "Short. Short. Short."), (5, line.upper())]
    found = {r.doc_id: r for r in line_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].n_removed == 0 and found[1].text == rows[1][1]
    assert line not in found[2].text and "Own start." in found[2].text and "Own end" in found[2].text
    assert found[3].text is None and found[4].text == "Short. Short. Short." and found[5].text.strip() == ""
    start, end = map(int, found[2].removed.split(":"))
    assert rows[0][1][start:end].strip() == line


def test_empty_tables(documents):
    none = documents.limit(0)
    assert substring_dedup.remove_repeated_strings(none).count() == 0
    assert jaccard.group_similar(none).count() == 0
    assert line_dedup.remove_repeats(none).count() == 0
