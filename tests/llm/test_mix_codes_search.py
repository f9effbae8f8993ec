"""Source mixing, vector codes and ranked search against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolyard.llm import mixing, ranked_search, vector_codes


def _targets(sizes: dict, weights=(3, 1, 2), share=1.5, most=2.0) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        aims = {s: most * sizes[s] if s in full else rest * weight[s] / total for s in names}
        over = {s for s in names if s not in full and aims[s] > most * sizes[s]}
        if not over:
            return aims
        full |= over


@pytest.fixture(scope="module")
def sourced(spark):
    """Made-up rows: one source with most of them, a null and an empty source, repeated and null ids, blanks of all kinds."""
    rows = [(i, f"w{i} " * (i % 23), "big") for i in range(300)] + [(1000 + i, "a\tb\x0bc\nd" * (i + 1), "Ωmega") for i in range(9)]
    rows += [(i, " lead and trail \r\n", None) for i in (7, 7, None, None)] + [(2000, "", ""), (2001, None, ""), (2002, "é" * 9, "small")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix_meets_its_targets(sourced):
    rows = sourced.collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows]
    sizes: dict = {}
    for row, n in zip(rows, words):
        sizes[row.source] = sizes.get(row.source, 0) + n
    mixed = mixing.mix(sourced, mixing.word_count("text"))
    found = mixed.collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((r.doc_id or -1, n) for r, n in zip(rows, words))
    for source, aim in _targets(sizes).items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(aim) for r in own)
        assert abs(sum(r.taken for r in own) - aim) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    again = mixing.mix(sourced.repartition(5), mixing.word_count("text")).collect()
    assert Counter((r.doc_id, r.source, r.size, r.taken) for r in again) == Counter((r.doc_id, r.source, r.size, r.taken) for r in found)


def test_copies_hold_the_words_taken(sourced):
    mixed = mixing.mix(sourced, mixing.word_count("text"), seed=4)
    copied = mixing.copies(mixed).withColumn("words", mixing.word_count("text"))
    assert copied.agg(F.sum("words")).first()[0] == mixed.agg(F.sum("taken")).first()[0]
    whole = {(r.doc_id, r.source): r.text for r in sourced.collect()}
    assert all(whole[r.doc_id, r.source].startswith(r.text) for r in copied.collect())


def test_mix_of_nothing(spark, sourced):
    assert mixing.mix(sourced.limit(0), mixing.word_count("text")).count() == 0
    empty = spark.createDataFrame([(1, None, "a"), (2, " ", "b")], sourced.schema)
    assert [(r.size, r.target, r.taken) for r in mixing.mix(empty, mixing.word_count("text")).collect()] == [(0, 0.0, 0)] * 2


def _codes(vectors: list, parts: int = 8, entries: int = 16, rounds: int = 6):
    whole = np.floor(np.array(vectors, np.float64) * 4096).astype(np.int64)
    cut = np.split(whole, parts, axis=1)
    books = [part[:entries].copy() for part in cut]

    def nearest(part, book):
        apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        for part, book in zip(cut, books):
            at, _ = nearest(part, book)
            for k in set(at.tolist()):
                book[k] = part[at == k].sum(axis=0) // (at == k).sum()
    found = [nearest(part, book) for part, book in zip(cut, books)]
    return [bytes(at) for at in np.array([f[0] for f in found]).T.tolist()], sum(f[1] for f in found).tolist(), np.array(books)


@pytest.mark.parametrize("stretch", [4096, 3])
def test_vector_codes_match_plain_rounds(spark, monkeypatch, stretch):
    monkeypatch.setattr(vector_codes, "STRETCH", stretch)
    draw = np.random.default_rng(3)
    good = draw.normal(0, 0.001, (60, 16)).astype(np.float32).tolist()  # few distinct numbers, so many parts start alike
    good[40] = good[41] = good[5]
    odd = [None, [], [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [0.0] * 15, [0.5] * 8, [0.5] * 3]
    rows = [(i, v, i % 3 if i % 5 else None) for i, v in enumerate(good)] + [(100 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    books = vector_codes.fit(table)
    codes, errors, expected = _codes(good)
    assert (books == expected).all()
    assert vector_codes.fingerprint(books) == hashlib.sha256(",".join(str(x) for x in expected.reshape(-1)).encode()).hexdigest()
    by_label: dict = {}
    for i, error in enumerate(errors):
        by_label[rows[i][2]] = by_label.get(rows[i][2], 0) + error
    found = vector_codes.group_errors(vector_codes.encode(table, books), "label").orderBy("vec_id").collect()
    assert [(r.vec_id, bytes(r.code), r.error, r.label_error) for r in found] == [(i, codes[i], errors[i], by_label[rows[i][2]]) for i in range(60)]


def test_vector_codes_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1e30, -1.0])], "vec_id long, embedding array<double>")
    books = vector_codes.fit(table, parts=2, entries=16)
    assert books.shape == (2, 3, 1)
    assert [bytes(r.code) for r in vector_codes.encode(table, books).orderBy(F.asc_nulls_last("vec_id")).collect()] == [b"\0\0", b"\0\0", b"\2\2"]
    none = table.limit(0)
    assert vector_codes.encode(none, vector_codes.fit(none)).count() == 0


TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs: list, items: list, top: int) -> list:
    counts = [Counter(_terms(text)) for _, text in docs]
    lengths = [sum(c.values()) for c in counts]
    n, total, have = sum(x > 0 for x in lengths), sum(lengths), Counter(t for c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for (doc, _), count, length in zip(docs, counts, lengths):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * have[t] + 1))) * ((10**9 * count[t]) // (1000 * count[t] + 12 * (75 + 25 * length * n // total)))
                        for t in _terms(text) if t in count)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, k + 1, doc, -score) for k, (score, _, doc) in enumerate(sorted(scored, key=lambda x: x[:2] + (x[2] or 0,))[:top])]
    return out


@pytest.mark.parametrize("opened, points", [(256, 1 << 21), (1, 50)])
def test_search_matches_scores_of_all_documents(spark, documents, monkeypatch, opened, points):
    monkeypatch.setattr(ranked_search, "OPENED", opened)
    monkeypatch.setattr(ranked_search, "TREE_POINTS", points)
    docs = [(r.doc_id, r.text) for r in documents.collect()] + [(None, "plage ÉTÉ été"), (3, "one")]
    texts = [t for _, t in docs if t]
    items = [(0, texts[12][:200]), (1, "été! One one"), (1, "la la-LA"), (2, None), (None, texts[9]), (4, "nowhere"), (5, "?")]
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                         spark.createDataFrame(items, "item_id long, text string"), top=5)
    assert Counter(tuple(r) for r in found.collect()) == Counter(_ranked(docs, items, 5))


def test_search_in_turns_and_in_nothing(spark, documents, monkeypatch):
    docs = [(r.doc_id, r.text) for r in documents.collect()]
    items = [(i, text[:80]) for i, text in docs if text]
    table = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(ranked_search, "SEARCH_BYTES", 1500)
    found = ranked_search.rank_documents(documents, table, top=3).collect()
    assert Counter(tuple(r) for r in found) == Counter(_ranked(docs, items, 3))
    assert ranked_search.rank_documents(documents.limit(0), table).count() == 0
    assert ranked_search.rank_documents(documents, table.limit(0)).count() == 0
