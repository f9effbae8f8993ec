"""Find credentials in texts: known patterns, and strings that look randomly drawn.

A long run of key characters is a candidate. Its encoding is the smallest alphabet that
holds it. Three tests ask whether it could be drawn at random from that alphabet: even
use of the symbols (chi-squared), runs above and below the middle, and correlation of
neighbours. A candidate that passes is reported only if it is far more likely to be drawn
at random than to be made of the neighbouring characters that shorter words have, counted
over the whole corpus; the share of false reports among candidates of similar length is
held under a limit.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
#: Alphabets of common encodings, smallest first.
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", LOWER, UPPER, UPPER + "234567", DIGITS + LOWER, DIGITS + UPPER, UPPER + LOWER, UPPER + LOWER + DIGITS, UPPER + LOWER + DIGITS + "+/", UPPER + LOWER + DIGITS + "-_", UPPER + LOWER + DIGITS + "+/-_")
#: The frequency table has these from 1 on. All else is at 0: ``+/-_`` join words as a space parts them.
SYMBOLS, JOINTS = UPPER + LOWER + DIGITS, 4
CODES = np.array([SYMBOLS.find(chr(b)) + 1 for b in range(256)], np.uint8)
LONG_RUN = re.compile(CANDIDATE.pattern.encode())
#: Pairs counted at a time, and how many the frequencies of single characters stand for.
SLICE, PRIOR = 1 << 20, 10
#: Evidence is binned by tenths of a power of ten, up to 1e-20.
BINS = 200


def _tail(z: float) -> float:
    """Chance that a standard normal value exceeds ``z``."""
    return math.erfc(z / math.sqrt(2)) / 2


def neighbour_counts(text: str) -> np.ndarray:
    """``counts[a, b]``: how often character ``b`` follows ``a``, candidates left out."""
    raw = text.encode()
    codes = CODES[np.frombuffer(raw, np.uint8)]
    for m in LONG_RUN.finditer(raw):
        codes[m.start() : m.end()] = 0
    size = len(SYMBOLS) + 1
    counts = np.zeros(size * size, np.int64)
    for at in range(0, len(codes) - 1, SLICE):
        part = codes[at : at + SLICE + 1].astype(np.int64)
        counts += np.bincount(part[:-1] * size + part[1:], minlength=size * size)
    return counts.reshape(size, size)


def usual_neighbours(docs: DataFrame, text: str) -> np.ndarray:
    """``logs[a, b]``: log10 of the chance that ``b`` follows ``a``, if at 0 that a given joint does."""
    size = len(SYMBOLS) + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size), np.int64)
        for batch in batches:
            for body in batch["_text"]:
                total += neighbour_counts(body or "")
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total.ravel()[pairs]})

    rows = docs.select(F.col(text).alias("_text")).mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = np.zeros(size * size)
    for row in rows.collect():  # a row for each pair of characters at most
        counts[row.pair] = row.n
    counts = counts.reshape(size, size)
    single = (counts.sum(axis=0) + 1) / (counts.sum() + size)
    of = counts.sum(axis=1, keepdims=True)
    # A candidate is long, so that its words going on is no evidence: letters are compared with letters only.
    of = np.where(np.arange(size) > 0, of - counts[:, :1], of)
    chances = (counts + PRIOR * single) / (of + PRIOR)
    chances[:, 0] /= JOINTS
    return np.log10(chances)


def battery(token: str) -> tuple[float, int]:
    """The least p-value of the three tests under even random drawing, and the size of the alphabet."""
    alphabet = next(a for a in ALPHABETS if not set(token) - set(a))
    n, k = len(token), len(alphabet)
    at = np.array([alphabet.index(c) for c in token], float)
    pairs = sum(m * (m - 1) for m in Counter(token).values()) / (n * (n - 1))
    # Chi-squared as its pair form: the share of equal pairs is 1/k under even drawing.
    uneven = (pairs - 1 / k) * k / math.sqrt(2 * (k - 1) / (n * (n - 1)))
    high = at >= k / 2
    above = int(high.sum())
    below = n - above
    mean = 2 * above * below / n + 1
    sd = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs = 2 * _tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / sd) if above and below else 0.0
    moved = at - at.mean()
    serial = 2 * _tail(abs(float(moved[1:] @ moved[:-1]) / max(float(moved @ moved), 1e-9) + 1 / n) * math.sqrt(n))
    return min(_tail(uneven), runs, serial), k


def evidence(token: str, k: int, usual: np.ndarray) -> float:
    """log10 of how much likelier random drawing from ``k`` symbols makes the token than usual text does.

    Usual text reaches a value of ``x`` with a chance of at most ``10 ** -x``, as the choice
    among the alphabets is allowed for.
    """
    codes = CODES[np.frombuffer(token.encode(), np.uint8)]
    before = np.concatenate(([0], codes[:-1]))
    return -len(token) * math.log10(k) - math.log10(len(ALPHABETS)) - float(usual[before, codes].sum())


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, known: list[tuple[int, int, int]], alpha: float, usual: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, end, evidence bin)`` of random-looking runs outside the known spans."""
    found, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        # Both lists are in order, so the known spans that begin before this run's end are read on from the last.
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][2]), at + 1
        if reach > m.start():
            continue
        even, k = battery(m[0])
        if even >= alpha:
            found.append((m.start(), m.end(), max(0, min(int(10 * evidence(m[0], k, usual)), BINS))))
    return found


def band(length: int) -> int:
    """Candidates are compared with those of similar length: within a factor of 1.4."""
    return int(2 * math.log2(length))


def evidence_limits(found: DataFrame, max_false: float) -> dict[int, int]:
    """Per length band, the least evidence bin that keeps the expected share of false reports low."""
    rows = found.groupBy("band", "bin").agg(F.count("*").alias("n"))
    counts: dict[int, np.ndarray] = {}
    for row in rows.collect():  # a few bands of at most BINS + 1 bins
        counts.setdefault(row.band, np.zeros(BINS + 1))[row.bin] += row.n
    limits = {}
    for of, n in counts.items():
        reported = np.cumsum(n[::-1])[::-1]
        false = n.sum() * 10 ** (-np.arange(BINS + 1) / 10)
        good = np.flatnonzero((false <= max_false * reported) & (reported > 0))
        if len(good):
            limits[of] = int(good[0])
    return limits


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", alpha: float = 0.001, max_false: float = 0.01) -> DataFrame:
    """Per document the number of secrets of each kind and where all of them are.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive, by start and then in
    the order assign, access, hex, random; ``base_sha256`` is the SHA-256 of that list
    without the random ones. Null texts are empty. Rows are judged one by one, but the
    evidence that a random-looking string needs depends on the whole table.
    """
    usual = usual_neighbours(docs, text)
    schema = schema_with(docs.select(key), "_known array<struct<start:int,kind:int,end:int>>, _found array<struct<start:int,end:int,bin:int,band:int>>")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known = [known_secrets(t or "") for t in batch["_text"]]
            found = [[(a, b, e, band(b - a)) for a, b, e in candidates(t or "", k, alpha, usual)] for t, k in zip(batch["_text"], known)]
            yield pd.DataFrame({
                key: batch[key],
                "_known": [[dict(zip(("start", "kind", "end"), x)) for x in k] for k in known],
                "_found": [[dict(zip(("start", "end", "bin", "band"), x)) for x in f] for f in found],
            })

    scanned = docs.select(F.col(key), F.col(text).alias("_text")).mapInPandas(scan, schema).checkpoint()
    limits = evidence_limits(scanned.select(F.inline("_found")), max_false)
    needed = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None).cast("map<int,int>")
    passed = F.filter("_found", lambda f: F.coalesce(f["bin"] >= needed[f["band"]], F.lit(False)))
    added = F.transform(passed, lambda f: F.struct(f["start"].alias("start"), F.lit(3).alias("kind"), f["end"].alias("end")))
    kind = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kind[s["kind"]], s["start"], s["end"])), ",")

    def number(k: int):
        return F.size(F.filter("_known", lambda s: s["kind"] == k)).cast("long")

    return scanned.select(
        key, number(0).alias("n_assign"), number(1).alias("n_access"), number(2).alias("n_hex"),
        F.sha2(listed(F.col("_known")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("_known", added))).alias("spans"),
    )


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]", alpha: float = 0.001, max_false: float = 0.01) -> DataFrame:
    """Replace every secret by ``mask``; all other text, all columns and all rows stay.

    Overlapping secrets are replaced together. Texts are read once for the evidence that a
    random-looking string needs, and then masked where they are.
    """
    usual = usual_neighbours(docs, text)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [t for t in batch["_text"] if t and CANDIDATE.search(t)]
            found = [(band(b - a), e) for t in texts for a, b, e in candidates(t, known_secrets(t), alpha, usual)]
            yield pd.DataFrame(found, columns=["band", "bin"])

    limits = evidence_limits(docs.select(F.col(text).alias("_text")).mapInPandas(judge, "band int, bin int"), max_false)

    def masked(body: str | None) -> str | None:
        if not body:
            return body
        known = known_secrets(body)
        spans = [(a, b) for a, _, b in known]
        spans += [(a, b) for a, b, e in candidates(body, known, alpha, usual) if e >= limits.get(band(b - a), BINS + 1)]
        return _masked(body, sorted(spans), mask)

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn(text, redact(text))


def _masked(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    parts, last = [], 0
    for start, end in spans:
        if start >= last:
            parts += [text[last:start], mask]
        last = max(last, end)
    return "".join([*parts, text[last:]])
