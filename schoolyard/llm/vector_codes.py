"""Compress vectors to short codes: one byte for each part, the number of its codebook entry.

Codebooks are fitted by rounds of assigning every part to its nearest entry and moving the
entries. All of it is whole-number arithmetic, so neither the order nor the partitioning of
the rows changes a code.

The distinct parts of a batch form a trie with one component to a level. Its leaves are read
in order, a stretch at a time. Each node extends its parent's vector of distances to the
entries by one component, so that parts with a common start share the work for it. A leaf
takes the smallest distance and counts as often as its part occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

#: Leaves of the trie that are read at once.
STRETCH = 4096
#: Components are whole numbers within these bounds, so that sums of squares fit 64 bits.
LARGEST = 1 << 27


def usable(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """Rows whose vector has only finite components and can be cut into equal parts."""
    unfit = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0) & ~unfit)


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(values.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def _parts_of(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """``[part, row, component]`` of a batch of vectors of one length."""
    rows = _whole(column.flatten().to_numpy(zero_copy_only=False), scale).reshape(len(column), parts, -1)
    return rows.transpose(1, 0, 2)


def _leaves(part: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in order, how often each occurs, and which of them each row is."""
    order = np.lexsort(part.T[::-1])
    ordered = part[order]
    new = np.ones(len(part), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    which = np.empty(len(part), np.int64)
    which[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return ordered[first], np.diff(np.append(first, len(part))), which


def _nearest(leaves: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each leaf, the first of several, and the squared distance to it."""
    entry, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves), np.int64)
    for at in range(0, len(leaves), STRETCH):
        rows = leaves[at : at + STRETCH]
        new, node = np.zeros(len(rows), bool), np.zeros(len(rows), np.int64)
        new[0] = True
        shared = np.zeros((1, len(book)), np.int64)
        for level in range(rows.shape[1]):
            new[1:] |= rows[1:, level] != rows[:-1, level]
            first = np.flatnonzero(new)
            shared = shared[node[first]] + (rows[first, level, None] - book[:, level]) ** 2
            node = np.cumsum(new) - 1
        entry[at : at + STRETCH] = shared.argmin(axis=1)
        distance[at : at + STRETCH] = shared.min(axis=1)
    return entry, distance


def distinct_parts(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """``part, leaves, counts``: each batch's distinct parts in order, as 32-bit whole numbers."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [_leaves(part)[:2] for part in _parts_of(batch.column(0), parts, scale)]
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(range(parts), pa.int32()),
                "leaves": [leaves.astype(np.int32).tobytes() for leaves, _ in found],
                "counts": [counts.astype(np.int32).tobytes() for _, counts in found]})

    return vectors.select(vector).mapInArrow(gather, "part int, leaves binary, counts binary")


def _moved(groups: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, width = books.shape

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The last column counts the parts, the others add up their components.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for part, leaves, counts in zip(batch["part"], batch["leaves"], batch["counts"]):
                rows, n = np.frombuffer(leaves, np.int32).reshape(-1, width).astype(np.int64), np.frombuffer(counts, np.int32)
                entry, _ = _nearest(rows, books[part])
                weighted = np.column_stack((rows * n[:, None], n))
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                sums[part, used] += np.add.reduceat(weighted[order], first, axis=0)
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"place": at, "total": sums.reshape(-1)[at]})

    found = groups.mapInPandas(gather, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toPandas()  # as many rows as the codebooks have numbers
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[found["place"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64)
    sums = sums.reshape(parts, entries, width + 1)
    n = sums[:, :, width:]
    return np.where(n > 0, sums[:, :, :width] // np.maximum(n, 1), books)


def fit(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
        key: str = "vec_id", vector: str = "embedding") -> np.ndarray:
    """Codebooks ``[part, entry, component]`` of all vectors, starting from those with the smallest keys.

    Vectors that are null or empty, have a null or non-finite component, don't split into
    equal parts, or aren't as long as the first one have no say. With fewer vectors than
    ``entries``, there are as many entries as vectors; with none, the codebooks are empty.
    """
    fit_for = usable(vectors, vector, parts)
    first = [row[0] for row in fit_for.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).collect()]
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    start = np.array([v for v in first if len(v) == len(first[0])])
    books = _whole(start, scale).reshape(len(start), parts, -1).transpose(1, 0, 2)
    groups = distinct_parts(fit_for.where(F.size(vector) == len(first[0])), vector, parts, scale).checkpoint()
    for _ in range(rounds):
        books = _moved(groups, books)
    return books


def encode(vectors: DataFrame, books: np.ndarray, scale: int = 4096, vector: str = "embedding") -> DataFrame:
    """The other columns with ``code`` (a byte for each part) and ``error`` (the squared distance).

    Vectors that ``fit`` passes over are left out. Repeated rows stay.
    """
    parts, _, width = books.shape
    others = vectors.drop(vector, "code", "error")
    schema = schema_with(others, "code binary, error long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            codes, error = np.empty((len(batch), parts), np.uint8), np.zeros(len(batch), np.int64)
            for k, part in enumerate(_parts_of(batch.column(batch.num_columns - 1), parts, scale)):
                leaves, _, which = _leaves(part)
                entry, distance = _nearest(leaves, books[k])
                codes[:, k] = entry[which]
                error += distance[which]
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code, pa.array(error)], names=schema.names)

    fit_for = usable(vectors, vector, parts).where(F.size(vector) == parts * width)
    return fit_for.select(*others.columns, vector).mapInArrow(assign, schema)


def fingerprint(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()


def group_errors(coded: DataFrame, group: str) -> DataFrame:
    """Add ``<group>_error``: the error of all rows that are equal in a column, nulls together."""
    coded = coded.checkpoint()
    totals = coded.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias(f"{group}_error")).checkpoint()
    # A few groups travel to the rows; many meet them in a shuffle.
    side = F.broadcast(totals) if totals.count() <= 100_000 else totals
    return coded.join(side, F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
