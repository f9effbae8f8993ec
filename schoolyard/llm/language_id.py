"""Language identification: naive Bayes over hashed character n-grams.

A model is a matrix of log probabilities, one row per language and one column per
n-gram bucket. It has a fixed number of columns, so it is broadcast whatever the size
of the corpus. Batches of texts are scored together: each n-gram occurrence looks its
bucket up, and the looked-up values are summed per text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

BUCKET_BITS = 15
ORDERS = (1, 2, 3)
#: Characters scored at once; bounds the arrays that a batch of long texts needs.
BLOCK_CHARS = 1 << 20
UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    """``log_prob[language, bucket]`` and the log prior of each language."""

    languages: tuple[str, ...]
    log_prior: np.ndarray
    log_prob: np.ndarray


def _buckets(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram order, the bucket of the n-gram starting at each character."""
    rolled = np.zeros(len(codes), np.uint32)
    for order in range(1, max(ORDERS) + 1):
        rolled = rolled[: len(codes) - order + 1] * np.uint32(0x01000193) + codes[order - 1 :]
        if order in ORDERS:
            mixed = (rolled ^ np.uint32(order)) * np.uint32(0x9E3779B1)
            yield order, mixed >> np.uint32(32 - BUCKET_BITS)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _pieces(text: str) -> Iterator[str]:
    """Cut a long text so that every n-gram of the highest order lies in one piece."""
    step = BLOCK_CHARS - max(ORDERS) + 1
    return (text[at : at + BLOCK_CHARS] for at in range(0, max(len(text) - max(ORDERS) + 1, 1), step))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    docs: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
            docs[lang] = docs.get(lang, 0) + 1
            for piece in _pieces(text.lower()):
                for _, buckets in _buckets(_codes(piece)):
                    np.add.at(total, buckets, 1)
    if counts:
        yield pd.DataFrame({"lang": list(counts), "docs": list(docs.values()), "counts": [c.tobytes() for c in counts.values()]})


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
        max_rows: int = 20_000, tasks: int = 8) -> LanguageModel:
    """Fit on about ``max_rows`` of the rows that have a text and a language.

    The rows are those whose hashed key falls under a threshold, so a refit on the same
    table gives the same model. Rows without a text or a language teach nothing. A table
    without usable rows gives a model without languages, which answers `und`.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    scale = 1 << 30
    share = min(1.0, max_rows / max(rows.count(), 1))
    sample = rows.where(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(scale)) < F.lit(int(share * scale)))
    counted = (
        sample.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
        .repartition(tasks)
        .mapInPandas(_count, "lang string, docs long, counts binary")
        .collect()  # one fixed-size row per language and task
    )
    languages = tuple(sorted({row.lang for row in counted}))
    totals = np.ones((len(languages), 1 << BUCKET_BITS))
    docs = np.zeros(len(languages))
    for row in counted:
        totals[languages.index(row.lang)] += np.frombuffer(row.counts, np.int64)
        docs[languages.index(row.lang)] += row.docs
    log_prob = np.log(totals / totals.sum(axis=1, keepdims=True)).astype(np.float32)
    return LanguageModel(languages, np.log(docs / max(docs.sum(), 1)), log_prob)


def score(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Log likelihood of each text under each language."""
    scores = np.tile(model.log_prior, (len(texts), 1))
    block: list[tuple[int, np.ndarray]] = []
    size = 0

    def flush() -> None:
        codes = np.concatenate([c for _, c in block])
        owner = np.array([i for i, _ in block])
        ends = np.cumsum([len(c) for _, c in block])
        starts = np.concatenate(([0], ends[:-1]))
        for order, buckets in _buckets(codes):
            crossing = (ends[:-1, None] - np.arange(1, order)).ravel()
            crossing = crossing[(crossing >= 0) & (crossing < len(buckets))]
            reached = starts < len(buckets)
            for k, row in enumerate(model.log_prob):
                found = row[buckets]
                found[crossing] = 0  # these n-grams would span two texts
                np.add.at(scores[:, k], owner[reached], np.add.reduceat(found, starts[reached], dtype=np.float64))

    for i, text in enumerate(texts):
        for piece in _pieces(text.lower()):
            if piece:
                block.append((i, _codes(piece)))
                size += len(piece)
            if size >= BLOCK_CHARS:
                flush()
                block, size = [], 0
    if block:
        flush()
    return scores


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text",
             keep: tuple[str | Column, ...] = ()) -> DataFrame:
    """Predict each text's language: ``key``, ``lang_pred``, ``score``, then ``keep``.

    ``score`` is the posterior probability of the prediction. A text that is null or has
    no letter gets `und` with score 0. Rows are judged one by one: repeated rows and
    repeated keys get the same answer each time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            texts = batch.pop("_text")
            judged = [i for i, t in enumerate(texts) if known.languages and t is not None and LETTER.search(t)]
            names, sure = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if judged:
                scores = score([texts.iloc[i] for i in judged], known)
                best = scores.argmax(axis=1)
                names[judged] = np.array(known.languages, object)[best]
                sure[judged] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
            batch["lang_pred"], batch["score"] = names, sure
            yield batch

    kept = docs.select(F.col(key), *keep)
    schema = schema_with(kept, "lang_pred string, score double")
    found = docs.select(F.col(key), *keep, F.col(text).alias("_text")).mapInPandas(predict, schema)
    return found.select(key, "lang_pred", "score", *kept.columns[1:])


def keep_known(docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5) -> DataFrame:
    """The rows, with all their columns, whose language is recognised with at least ``min_score``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sure = np.zeros(len(batch), bool)
            judged = [i for i, t in enumerate(batch[text]) if shared.value.languages and t is not None and LETTER.search(t)]
            if judged:
                scores = score([batch[text].iloc[i] for i in judged], shared.value)
                sure[judged] = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1) >= min_score
            yield batch[sure]

    return docs.mapInPandas(keep, docs.schema)
