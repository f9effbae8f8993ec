"""Keyed row selection: the latest or first row per key, upsert and insert-if-absent.

Picking one row per key is written as a ``min``/``max`` over a struct whose leading
fields are the ordering and whose last field is the row. It is an ordinary grouped
aggregate, so Spark combines rows map-side before the shuffle: a key that holds a
third of all rows (a placeholder student, a re-sent file) is reduced to one row per
map task instead of landing whole in one reducer. Struct ordering treats null as
the lowest value; callers that want another null order put an ``isNull`` flag in
front of the column. Rows are sorted and shuffled with these structs, so a column that
the order names is held once, in the ordering, and not again in the row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ordered_row(order: Sequence[str | Column], payload: Sequence[str]) -> Column:
    ranks = [(F.col(o) if isinstance(o, str) else o).alias(f"_o{i}") for i, o in enumerate(order)]
    return F.struct(*ranks, *([F.struct(*payload).alias("_row")] if payload else []))


def pick_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: Sequence[str | Column],
    latest: bool,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per key: the greatest (``latest``) or least row under ``order``.

    ``order`` must end in a column unique within a key (such as a line number) for
    the choice to be deterministic; plain columns are best given by name. ``extra`` adds
    further aggregates over the same groups (computed in the same pass).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    places = {o: f"_pick._o{i}" for i, o in enumerate(order) if isinstance(o, str)}
    others = [c for c in df.columns if c not in keys]
    payload = [c for c in others if c not in places]
    agg = F.max if latest else F.min
    picked = df.groupBy(*keys).agg(agg(_ordered_row(order, payload)).alias("_pick"), *extra)
    extra_names = [c for c in picked.columns if c not in (*keys, "_pick")]
    return picked.select(*keys, *[F.col(places.get(c, f"_pick._row.{c}")).alias(c) for c in others], *extra_names)


def latest_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the row with the greatest ``order`` for each key."""
    return pick_per_key(df, keys, order, latest=True)


def first_per_key(df: DataFrame, keys: str | Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the row with the least ``order`` for each key."""
    return pick_per_key(df, keys, order, latest=False)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key is not stored in ``target`` (only the key is read)."""
    return batch.join(target.select(key), key, "left_anti")


def upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``target`` with every key of ``batch`` replaced by the batch row.

    Stored keys missing from the batch stay. The batch must hold one row per key.
    """
    cols = target.columns
    kept = target.join(batch.select(key), key, "left_anti").select(*cols)
    return kept.unionByName(batch.select(*cols))
