"""Remove lines and sentences that an earlier document already has.

A unit starts at every line and sentence and runs over as many of them as it takes to
reach a minimum number of words, so that short phrases that everyone writes are no units
of their own, and a passage is found wherever it was pasted. Units are compared by the
digest of their normalised words. Of equal units the earliest, by document and position,
stays; the others are removed where they stand in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

#: A line, or a part of it up to the end of a sentence.
SENTENCE = re.compile(r"[^\n.!?]*(?:[.!?]+(?=\s|$)|[.!?]+|\n|$)")
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def units(text: str, min_words: int) -> Iterator[tuple[int, int, int]]:
    """``(digest, start, end)`` of the unit that starts at each sentence, in characters."""
    parts = []
    for m in SENTENCE.finditer(text):
        found = m[0].encode().translate(PLAIN).split()
        if found:
            parts.append((m.start() + len(m[0]) - len(m[0].lstrip()), m.end(), len(found), b" ".join(found)))
    last = size = 0
    for i, (start, _, n, _) in enumerate(parts):
        while size < min_words and last < len(parts):
            size += parts[last][2]
            last += 1
        if size < min_words and i:
            return  # what is left belongs to the units before it
        words = b" ".join(p[3] for p in parts[i:last])
        yield xxhash.xxh3_64_intdigest(words) - (1 << 63), start, parts[last - 1][1]
        size -= n


def repeated_spans(docs: DataFrame, min_words: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the sorted ``spans`` to remove, for documents that repeat something.

    Documents rank by ``key``, which must be unique. A text with fewer than ``min_words``
    words is one unit; null texts and texts without words have none.
    """
    schema = schema_with(docs.select(key), "digest long, start int, end int")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc, *unit) for doc, body in zip(batch[key], batch["_text"]) if body for unit in units(body, min_words)]
            yield pd.DataFrame(rows, columns=schema.names)

    found = docs.select(F.col(key), F.col(text).alias("_text")).mapInPandas(split, schema)
    place = F.struct(key, "start")
    # Stored, so that the join can split the rows of a unit that very many documents have.
    repeated = found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    extra = found.join(repeated, "digest").where(place > F.col("first"))
    return extra.groupBy(key).agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))  # as long as the document


def merged(spans) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for span in spans if spans is not None else ():
        start, end = span["start"], span["end"]
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame, min_words: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its remaining ``text`` and what was removed.

    ``removed`` lists ``start:end`` in characters of the original text, end exclusive, and
    ``n_removed`` counts those characters. A null text stays null.
    """
    schema = schema_with(docs.select(key), "text string, n_removed long, removed string")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, body, spans in zip(batch[key], batch["_text"], batch["spans"]):
                gone = merged(spans)
                kept = [body[a:b] for a, b in zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), None])] if gone else [body]
                rows.append((doc, "".join(kept) if gone else body, sum(b - a for a, b in gone), ",".join(f"{a}:{b}" for a, b in gone)))
            yield pd.DataFrame(rows, columns=schema.names)

    texts = docs.select(F.col(key), F.col(text).alias("_text"))
    return texts.join(repeated_spans(docs, min_words, key, text), key, "left").mapInPandas(cut, schema)
