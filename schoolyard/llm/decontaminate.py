"""Find benchmark passages in training documents with a generalised suffix automaton.

The automaton holds every run of consecutive words of every test item. A document's
words are streamed through it; the state always stands for the longest run ending at
the current word that also occurs in some item. Once that run is a full window long,
its last words are a leaked window. A benchmark too large for one automaton is searched
for in parts, whose finds are united for each document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

#: A-Z lower-cased, 0-9, a-z and bytes of non-ASCII letters kept, all else a separator.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Most benchmark words in one automaton, about 150 MB in every Python worker. Larger benchmarks are dealt over several.
MAX_WORDS = 200_000
#: Begins the names that stand for items without an id.
UNNAMED = "\0"


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class Automaton:
    """Generalised suffix automaton over words; state 0 is the empty run."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self._mark(items)

    def _extend(self, last: int, word: bytes) -> int:
        found = self.next[last].get(word)
        if found is not None:
            return found if self.length[found] == self.length[last] + 1 else self._split(last, word, found)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            found = self.next[at][word]
            self.link[new] = found if self.length[found] == self.length[at] + 1 else self._split(at, word, found)
        return new

    def _state(self, after: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: bytes, old: int) -> int:
        """Give the shorter runs of ``old`` a state of their own."""
        new = self._state(dict(self.next[old]), self.length[at] + 1, self.link[old])
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _mark(self, items: list[tuple[str, list[bytes]]]) -> None:
        """``leaks[state]``: (run length, items) for each window or short item that its runs can end with."""
        own: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            state = 0
            for i, word in enumerate(item):
                state = self.next[state][word]
                if i + 1 >= self.window:
                    at = state
                    while self.length[self.link[at]] >= self.window:
                        at = self.link[at]
                    own.setdefault(at, {}).setdefault(self.window, set()).add(name)
            if 0 < len(item) < self.window:
                own.setdefault(state, {}).setdefault(len(item), set()).add(name)
        self.leaks: list[tuple[tuple[int, frozenset[str]], ...]] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            mine = tuple((size, frozenset(names)) for size, names in own.get(state, {}).items())
            above = self.leaks[self.link[state]]
            self.leaks[state] = mine + above if mine else above

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (end exclusive, in order, not touching) that leak, and the items they leak."""
        after, link, length, leaks = self.next, self.link, self.length, self.leaks
        state = size = 0
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        for i, word in enumerate(text):
            to = after[state].get(word)
            if to is None:
                while to is None and state:
                    state = link[state]
                    to = after[state].get(word)
                size = length[state]
                if to is None:
                    continue
            state, size = to, size + 1
            if leaks[state]:
                longest = 0
                for run, names in leaks[state]:
                    if run <= size:
                        items |= names
                        longest = max(longest, run)
                if longest:
                    start = i + 1 - longest
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, i + 1))
        return spans, items


def benchmark_pieces(benchmark: DataFrame, window: int, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item, words, n``: the items' words, long items in pieces that share no window but have them all."""
    longest = max(1, MAX_WORDS // 20)

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, body in zip(batch["item"], batch["_text"]):
                found = words(body)
                for at in range(0, max(len(found) - window + 1, min(len(found), 1)), longest):
                    piece = found[at : at + longest + window - 1]
                    rows.append((name, b" ".join(piece), len(piece)))
            yield pd.DataFrame(rows, columns=["item", "words", "n"])

    name = F.coalesce(F.col(item).cast("string"), F.concat(F.lit(UNNAMED), F.sha2(text, 256)))
    items = benchmark.where(F.col(text).isNotNull()).select(name.alias("item"), F.col(text).alias("_text"))
    return items.mapInPandas(split, "item string, words binary, n long").distinct()


def benchmark_automatons(benchmark: DataFrame, window: int) -> Iterator[tuple[Automaton, bool]]:
    """Build automatons on the driver, one at a time, that hold all items together; with each, is it the last?"""
    pieces = benchmark_pieces(benchmark, window).checkpoint()
    size = pieces.agg(F.sum("n")).first()[0] or 0
    # Dealt by hash, parts differ in size, so they are half full on average.
    parts = 1 if size <= MAX_WORDS else -(-2 * size // MAX_WORDS)
    for part in range(parts):
        rows = pieces.where(F.pmod(F.xxhash64("item", "words"), F.lit(parts)) == part).select("item", "words").collect()
        yield Automaton(sorted((name, bytes(body).split()) for name, body in rows), window), part == parts - 1


def _united(automaton: Automaton, found: list[bytes], spans: str | None, items: Iterable[str] | None) -> tuple[list[tuple[int, int]], set[str]]:
    """What the automaton finds, as from ``scan``, together with what others found before."""
    more, names = automaton.scan(found)
    if not spans:
        return more, names
    joined: list[tuple[int, int]] = []
    for a, b in sorted([*more, *(tuple(map(int, s.split(":"))) for s in spans.split(","))]):
        if joined and joined[-1][1] >= a:
            a, b = joined[-1][0], max(b, joined.pop()[1])
        joined.append((a, b))
    return joined, names.union(items)


def _listed(spans: list[tuple[int, int]]) -> str:
    return ",".join(f"{a}:{b}" for a, b in spans)


def _finder(shared: Broadcast) -> Callable[..., Column]:
    """Adds what an automaton finds in a text to the spans and items found before."""

    @F.pandas_udf("spans string, items array<string>")
    def find(texts: pd.Series, spans: pd.Series, items: pd.Series) -> pd.DataFrame:
        found = [_united(shared.value, words(t), s, i) for t, s, i in zip(texts, spans, items)]
        return pd.DataFrame({"spans": [_listed(s) for s, _ in found], "items": [sorted(i) for _, i in found]})

    return find


def _search(docs: DataFrame, benchmark: DataFrame, window: int, text: str) -> tuple[DataFrame, Broadcast]:
    """The last automaton, and ``docs`` with what all others find in ``_before``.

    Each pass is stored before the next one, so that a worker holds one automaton at a time.
    """
    docs = docs.withColumn("_before", F.lit(None).cast("struct<spans:string,items:array<string>>"))
    for automaton, last in benchmark_automatons(benchmark, window):
        shared = docs.sparkSession.sparkContext.broadcast(automaton)
        del automaton  # before the next one is built
        if last:
            return docs, shared
        docs = docs.withColumn("_before", _finder(shared)(text, "_before.spans", "_before.items")).checkpoint()
        shared.unpersist()
    raise AssertionError("a benchmark has one part at least")


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words, the words inside leaked windows, and the items concerned.

    A window is ``window`` consecutive words of an item; an item with fewer words is one
    window. ``spans`` lists the leaked runs as ``start:end`` in words, end exclusive. Null
    texts have no words; items without words leak nothing; repeated items count once. Items
    without an id count like others, but the list of ids leaves them out.
    """
    schema = schema_with(docs.select(key), "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, spans string")
    docs, shared = _search(docs.select(F.col(key), F.col(text).alias("_text")), benchmark, window, "_text")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value
        for batch in batches:
            rows = []
            for doc, body, *before in zip(batch[key], batch["_text"], batch["_spans"], batch["_items"]):
                found = words(body)
                spans, items = _united(automaton, found, *before)
                hit = sum(b - a for a, b in spans)
                names = hashlib.sha256(",".join(sorted(i for i in items if not i.startswith(UNNAMED))).encode()).hexdigest()
                rows.append((doc, len(found), hit, len(items), names, hit > 0, _listed(spans)))
            yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(key, "_text", F.col("_before.spans").alias("_spans"), F.col("_before.items").alias("_items")).mapInPandas(scan, schema)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5, text: str = "text") -> DataFrame:
    """Cut leaked runs out of the texts; drop documents of which they cover over ``max_share``.

    All columns of ``docs`` are kept. Documents without a leak keep their text unchanged.
    """
    schema, names = docs.schema, docs.columns
    docs, shared = _search(docs, benchmark, window, text)

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = shared.value
        for batch in batches:
            texts, keep = list(batch[text]), []
            for i, (body, *before) in enumerate(zip(texts, batch["_spans"], batch["_items"])):
                found = words(body)
                spans, _ = _united(automaton, found, *before)
                keep.append(sum(b - a for a, b in spans) <= max_share * len(found))
                if spans and keep[-1]:
                    texts[i] = cut_words(body, spans)
            batch[text] = texts
            yield batch.loc[keep, names]

    return docs.select(*names, F.col("_before.spans").alias("_spans"), F.col("_before.items").alias("_items")).mapInPandas(clean, schema)


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """Remove runs of words, with what stands between them, from a text."""
    raw = text.encode()
    plain = raw.translate(NORMAL)
    bounds, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        bounds.append((at, at + len(word)))
        at += len(word)
    kept, last = [], 0
    for a, b in spans:
        kept.append(raw[last : bounds[a][0]])
        last = bounds[b - 1][1]
    return b"".join([*kept, raw[last:]]).decode()
