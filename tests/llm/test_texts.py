"""Operators that judge or cut single texts, against plain Python or known answers."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest

from schoolyard.llm import credentials, decontaminate, html_text, language_id, packing, quality, url_filter

FRENCH = "le chat de la voisine est dans le jardin et il ne veut pas rentrer avec nous pour la nuit"
ENGLISH = "the cat of the neighbour is in the garden and it does not want to come home with us for the night"


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.sample(text.split(), 12)), lang) for i in range(60) for lang, text in (("fr", FRENCH), ("en", ENGLISH))]
    train = spark.createDataFrame([*rows, (900, None, "fr"), (901, "x", None)], "doc_id long, text string, lang string")
    model = language_id.fit(train)
    odd = [(1, "the garden of the neighbour " * 50_000), (2, "la nuit dans le jardin"), (3, None), (4, ""), (5, "12 + 3!"), (6, "a"), (6, "a")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    found = [(r.doc_id, r.lang_pred) for r in language_id.identify(docs, model).collect()]
    assert sorted(found)[:5] == [(1, "en"), (2, "fr"), (3, "und"), (4, "und"), (5, "und")] and len(found) == 7
    assert {r.doc_id for r in language_id.keep_known(docs, model).collect()} >= {1, 2}
    nothing = language_id.fit(train.limit(0))
    assert {r.lang_pred for r in language_id.identify(docs, nothing).collect()} == {"und"}


def test_quality_counts_and_verdict(spark, documents):
    found = {r.doc_id: r for r in quality.judge_quality(documents).collect()}
    for row in documents.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        got = found[row.doc_id]
        assert (got.n_words, got.word_chars, got.n_dup_lines, got.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(inside))
        assert got.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
    usual = [(i, " ".join(random.Random(i).choices(ENGLISH.split(), k=300)), "en") for i in range(40)]
    noisy = (99, " ".join(w.upper() + "###" for w in usual[0][1].split()), "en")
    judged = quality.judge_quality(spark.createDataFrame([*usual, noisy], "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in judged if not r.kept and not r.base_failed} == {99}


def test_secrets(spark):
    # All credentials here are made up.
    draw = random.Random(3)
    key = base64.b64encode(draw.randbytes(48)).decode()
    texts = [
        f"api_key: 'abcdef12' and AKIA{'Q7' * 9} {'0a1b' * 7}", "password=short token = tiny", None, "",
        f"signed with {key} today", "keitlichenlichkeitberlich is a long word",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in credentials.find_secrets(docs).collect()}
    spans = ["assign:0:18", "access:24:46", "hex:47:75"]
    assert found[0].spans.split(",") == spans and found[0].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 1, 1)
    assert found[1].n_assign == 0 and found[1].spans == found[2].spans == found[3].spans == found[5].spans == ""
    assert found[4].spans == f"random:12:{12 + len(key.rstrip('='))}"
    masked = {r.doc_id: r.text for r in credentials.redact_secrets(docs).collect()}
    assert masked[0] == "[SECRET]' and [SECRET] [SECRET]" and masked[2] is None and masked[5] == texts[5]


def test_secrets_of_repeated_and_null_ids_are_masked(spark):
    # The credentials are made up.
    rows = [(None, "token=abcdef12 a"), (None, "token=abcdef12 b"), (3, "token=abcdef12 c"), (3, "token=abcdef12 c"), (None, None)]
    masked = credentials.redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [tuple(r) for r in masked] == [(i, t and t.replace("token=abcdef12", "[SECRET]")) for i, t in rows]


def test_short_keys_of_every_encoding(spark):
    # All keys here are made up.
    draw = random.Random(8)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    encodings = {"base62": lower + upper + digits, "base64": lower + upper + digits + "+/", "base32": upper + "234567", "lower": lower + digits, "hex": digits + "ABCDEF"}
    words = sorted(set((FRENCH + " " + ENGLISH).split()))
    rows = [(name, n, "".join(draw.choices(symbols, k=n))) for name, symbols in encodings.items() for n in (20, 24, 32, 40) for _ in range(25)]
    keys = [(i, f"{' '.join(draw.choices(words, k=30))} {key} {draw.choice(words)}") for i, (_, _, key) in enumerate(rows)]
    plain = [(1000 + i, " ".join([*draw.choices(words, k=30), draw.choice(["", "-", "_", "/"]).join(draw.choices(words, k=9))])) for i in range(500)]
    found = {r.doc_id: r.spans for r in credentials.find_secrets(spark.createDataFrame(keys + plain, "doc_id long, text string")).collect()}
    hits = Counter((name, n) for i, (name, n, key) in enumerate(rows) if found[i] == f"random:{keys[i][1].index(key)}:{keys[i][1].index(key) + n}")
    assert all(hits[name, n] >= 23 for name in encodings for n in (20, 24, 32, 40)), hits
    assert sum(found[i] != "" for i, _ in plain) <= 5


def test_packing_round_trip(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    docs = documents.unionByName(spark.createDataFrame([(900, "It's <|endoftext|>x a\x1cb é İst ΑΣ. " * 90, "en", "s", 0)], documents.schema))
    found = packing.pack(docs, path, capacity=128).toPandas().sort_values(["doc_id", "piece"])
    for row in docs.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = found[found.doc_id == row.doc_id]
        assert mine["start"].tolist() == list(range(0, len(ids), 128))
        assert mine.ids_crc32.tolist() == [zlib.crc32(ids[a : a + 128].tobytes()) for a in range(0, len(ids), 128)]
    for _, inside in found.sort_values("offset").groupby("sequence_id"):
        assert inside.offset.tolist() == [0, *inside.length.cumsum()[:-1]] and inside.length.sum() <= 128


def test_plan_is_best_fit_decreasing():
    draw = random.Random(4)
    lengths = [draw.randint(1, 40) for _ in range(500)]
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        best = min(fits, key=rooms.__getitem__) if fits else len(rooms)
        rooms[best:] = rooms[best:] or [40]
        rooms[best] -= length
    made = packing.plan(Counter(lengths), 40)
    used = max(row.sequence - (-row.n // row.per) for row in made.itertuples())
    assert used == len(rooms) and made.n.sum() == 500


@pytest.mark.parametrize("max_words", [decontaminate.MAX_WORDS, 40])
def test_leaked_windows_match_a_set_of_windows(spark, monkeypatch, max_words):
    monkeypatch.setattr(decontaminate, "MAX_WORDS", max_words)
    draw = random.Random(2)
    words = "a b c d e f".split()
    items = [(i, " ".join(draw.choices(words, k=draw.choice([0, 2, 3, 5, 9])))) for i in range(25)] + [(None, "a b c"), (26, None)]
    texts = [None, "", *(" ".join(draw.choices(words, k=60)) for _ in range(30))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), window=4).collect()}
    for doc, text in enumerate(texts):
        body, hit, leaked = (text or "").split(), set(), set()
        for name, item in items:
            item = (item or "").split()
            size = min(4, len(item))
            for at in range(len(item) - size + 1 if size else 0):
                for i in range(len(body) - size + 1):
                    if body[i : i + size] == item[at : at + size]:
                        hit |= set(range(i, i + size))
                        leaked.add(tuple(item) if name is None else str(name))
        digest = hashlib.sha256(",".join(sorted(n for n in leaked if isinstance(n, str))).encode()).hexdigest()
        assert (found[doc].n_words, found[doc].n_hit, found[doc].n_items, found[doc].items_sha256) == (len(body), len(hit), len(leaked), digest)
    cleaned = decontaminate.remove_leaks(docs, spark.createDataFrame(items, "item_id long, text string"), window=4, max_share=1)
    assert {r.doc_id: len((r.text or "").split()) for r in cleaned.collect()} == {d: r.n_words - r.n_hit for d, r in found.items()}
    assert decontaminate.cut_words("Keep, this: leaked Text! here", [(2, 4)]) == "Keep, this: ! here"


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><nav><a>Home</a></nav>
    <div class="cookie-notice">We use cookies on this site to make it better for you and all of us.</div>
    {}<h1>Head &amp; line</h1><p>First <b>bold</b>
      text that is long enough to count as article text, surely.<br>More.<p>Second &lt;one&gt;.</p>{}
    <div id="comments"><p>A reader says that this long comment is not part of the article at all.</p></div>
    <footer>&copy; all</footer></body></html>"""
    expected = "Head & line\n\nFirst bold text that is long enough to count as article text, surely. More.\n\nSecond <one>."
    assert html_text.main_text(page.format("<article>", "</article>")) == expected
    assert html_text.main_text(page.format("", "")) == expected
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<!-- open", "<script>x")] == [""] * 5


def test_short_pages_and_short_ends_are_kept():
    assert html_text.main_text("<p>Closed today.</p>") == "Closed today."
    assert html_text.main_text("<div>Closed today.</div>") == "Closed today."
    long = "A sentence that is long enough to be an article of its own, surely. " * 2
    page = f"<div>Log in</div><div>Help</div><div>{long}</div><p>So.</p><p>It.</p><p>Ends.</p><p>Here.</p>"
    assert html_text.main_text(page).split("\n\n")[-5:] == [long.strip(), "So.", "It.", "Ends.", "Here."]
    assert html_text.main_text(f'<p class="share">Share<div>{long}</div>') == long.strip()


@pytest.mark.parametrize("broken", ["<a x ", "<!x ", "<a x='", "<li>x</b>", "<p><div>", "<li></ul>", "</li>"])
def test_a_broken_megabyte_takes_seconds(broken):
    start = time.perf_counter()
    html_text.main_text(broken * (1_000_000 // len(broken)))
    assert time.perf_counter() - start < 20


def test_random_runs_beside_known_secrets():
    """The keys are made up."""
    draw, letters = random.Random(1), "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    text = " ".join(f"token={i:08d} " + "".join(draw.choices(letters, k=40)) for i in range(30_000))
    usual, short = np.full((256, 256), -2.0), text[:20_000]
    known = credentials.known_secrets(short)
    expected = [m.span() for m in credentials.CANDIDATE.finditer(short) if not any(a < m.end() and m.start() < b for a, _, b in known)]
    assert expected and [(a, b) for a, b, _ in credentials.candidates(short, known, 0, usual)] == expected
    start = time.perf_counter()
    credentials.candidates(text, credentials.known_secrets(text), 2, usual)
    assert time.perf_counter() - start < 20


def test_leaks_of_items_without_an_id(spark):
    words = " ".join(f"w{i}" for i in range(30))
    items = spark.createDataFrame([(None, words), ("a", words[:60]), (None, None)], "item_id string, text string")
    docs = spark.createDataFrame([(1, f"x {words} y"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, items).collect()}
    assert (found[1].n_hit, found[1].n_items, found[1].items_sha256) == (30, 2, hashlib.sha256(b"a").hexdigest())
    assert found[2].n_words == 0


def test_names_around_the_article():
    text = "The article is long enough to count as the text of this page, and it has no other part."
    other = "A part that is as long as the article itself, but which is not what readers come for."
    for name in ("single has-sidebar", "no-comments", "nav-open", "sidebar"):
        assert html_text.main_text(f'<html class="{name}"><body class="{name}"><p>{text}</p></body></html>') == text
        assert html_text.main_text(f'<body><div id="{name}"><article><p>{text}</p></article></div></body>') == text
    for name in ("has-sidebar", "no-comments", "nav-open"):
        assert html_text.main_text(f'<div class="{name}"><p>{text}</p></div>') == text
    assert html_text.main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{text}</p>") == text
    assert html_text.main_text(f"<head><title>T</title><p>{text}</p>") == text
    for name in ("ad", "x comments", "sidebar", "site-footer", "related-posts"):
        assert html_text.main_text(f'<p>{text}</p><div class="{name}"><p>{other}</p></div>') == text
        assert html_text.main_text(f'<main><p>{text}</p><div class="{name}"><article>{other}</article></div></main>') == text


def test_urls(spark):
    rules = [("allow", "org", "/"), ("block", "a.org", "/x/"), ("block", "com", "/de/")]
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://b.org/x/1": ("b.org", "/x/1", "org/", "allow"),
        "https://WWW.a.org/x/1?q": ("www.a.org", "/x/1", "a.org/x/", "block"), "http://ba.org": ("ba.org", "", None, "allow"),
        "http://c.net/bad/?utm_source=x#top": ("c.net", "/bad/", None, "block"), "http://c.net/bad?id=2": ("c.net", "/bad", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.c.net/bad",), ("https://www.c.net/bad",), (None,), ("junk",)], "url string")
    found = url_filter.judge_urls(pages, rules, listed).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in found] == list(cases.values())
    assert url_filter.judge_urls(pages, rules, listed.limit(0)).count() == len(cases)
