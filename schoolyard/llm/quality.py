"""Quality rules: count-based limits and divergence from a language's usual make-up.

Two histograms describe a text: its characters by class, and its most common function
words. The references are the same histograms summed over the documents of each language
that pass the count-based limits. A text is dropped if it is far from every reference in
either histogram, by Jensen-Shannon distance. Short texts stray by chance, so the limit
is wider for them, and the word histogram counts only from a minimum length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Frequent function words of English, French, German and Spanish.
COMMON = """
the of and to in a is that for it as was with be by on not he his are this at from
le la les de des du et en un une que qui dans pour par sur pas au avec
der die das und den von zu mit ist im dem nicht ein eine auf für als auch es
el los las del y se con una su no por lo como más
""".split()
WORDS = {word.encode(): i for i, word in enumerate(dict.fromkeys(COMMON))}


def _classes() -> np.ndarray:
    """Class of each byte: lower case, upper case, digit, blank, line end, sentence mark, other ASCII, non-ASCII."""
    kind = np.full(256, 6)
    for number, members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()")):
        kind[list(members.encode())] = number
    kind[128:] = 7
    return kind


CLASS_OF = np.eye(8, dtype=np.int64)[_classes()]


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur twice or more, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total = end = 0
    for i, window in enumerate(windows):
        if often[window] > 1:
            total += i + 3 - max(i, end)
            end = i + 3
    return total


def measure(text: str | None) -> tuple:
    """The counts of one text, its character classes and its common words."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            repeats += line in seen
            seen.add(line)
    common = np.zeros(len(WORDS) + 1, np.int64)
    for word, n in Counter(raw.lower().split()).items():
        common[WORDS.get(word, -1)] += n
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), repeats, repeated_words(words),
        np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ CLASS_OF, common,
    )


def distance(seen: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``seen`` from one histogram."""
    p = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    mid = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / mid), 0) + np.where(q > 0, q * np.log2(q / mid), 0)
    return np.sqrt(np.clip(bits.sum(axis=1) / 2, 0, 1))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", min_words: int = 50,
                  max_chars: float = 0.2, max_words: float = 0.22, slack: float = 1.0, min_judged: int = 50) -> DataFrame:
    """Per document its counts, whether it fails the count-based limits, and whether it is kept.

    ``base_failed``: under ``min_words`` words, or over half of them inside repeated 3-word
    windows. ``char_distance`` and ``word_distance`` are the distances from the nearest
    language; each may reach its maximum plus ``slack / sqrt(words)``. The word distance
    counts from ``min_judged`` words on. Null texts are empty and fail. Rows without a
    language are judged but teach nothing; if no reference can be learned, only the
    count-based limits hold.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = schema_with(docs.select(key), ", ".join(f"{name} long" for name in names) + ", _lang string, chars array<int>, common array<int>")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *m[:5], known, *m[5:]) for doc, known, m in zip(batch[key], batch["_lang"], map(measure, batch["_text"]))]
            yield pd.DataFrame(rows, columns=schema.names)

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = (
        docs.select(F.col(key), F.col(lang).cast("string").alias("_lang"), F.col(text).alias("_text"))
        .mapInPandas(count, schema)
        .withColumn("base_failed", failed)
        .checkpoint()  # read twice, and far smaller than the texts
    )
    sums = [F.sum(F.col(name)[i]).alias(f"{name}{i}") for name, n in (("chars", 8), ("common", len(WORDS) + 1)) for i in range(n)]
    usual = measured.where(~F.col("base_failed") & F.col("_lang").isNotNull()).groupBy("_lang").agg(*sums).collect()  # a row a language
    references = [(np.array(row[1:9], float), np.array(row[9:], float)) for row in usual]

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chars, common = (np.stack(batch.pop(name)) if len(batch) else np.zeros((0, 1)) for name in ("chars", "common"))
            near = np.zeros((2, len(batch)))
            if references and len(batch):
                near = np.array([[distance(chars, a), distance(common, b)] for a, b in references]).min(axis=0)
            wider = slack / np.sqrt(np.maximum(batch["n_words"].to_numpy(), 1))
            odd = (near[0] > max_chars + wider) | (near[1] > max_words + wider) & (batch["n_words"].to_numpy() >= min_judged)
            batch["kept"] = ~batch["base_failed"].to_numpy(bool) & ~odd
            batch["char_distance"], batch["word_distance"] = near
            yield batch

    out = schema_with(measured.select(key, *names, "base_failed"), "kept boolean, char_distance double, word_distance double")
    return measured.select(key, *names, "base_failed", "chars", "common").mapInPandas(judge, out)
