"""Remove long byte strings that occur more than once in a corpus.

Every string of ``width`` bytes is assigned to the least hash among the short grams it
contains. Neighbouring strings mostly share it, so a document falls into runs of strings,
and equal strings always have the same gram. Equal runs are counted without their text.
Only where different runs share a gram is text compared: all of a gram's runs go to one
shard, whose suffix array and common prefixes show which strings repeat. A gram with more
runs than a shard should hold is dealt over several; their strings without a partner meet
again by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.frames import compressed_texts, schema_with, unpacked
from schoolyard.llm.hashing import SubstringHasher
from schoolyard.llm.line_dedup import merged
from schoolyard.llm.suffix_array import repeated

GRAM = 64
#: Text in one suffix array, in bytes.
SHARD_BYTES = 2 << 20


def _extreme(values: np.ndarray, span: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``span`` consecutive values."""
    done = 1
    while 2 * done <= span:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (span - done)], values[span - done :])


def runs(raw: np.ndarray, width: int, hasher: SubstringHasher) -> tuple[np.ndarray, ...]:
    """``gram, content, start, strings, inner`` of each run.

    ``content`` is the hash of the run's bytes, ``strings`` how many strings start in it, and
    ``inner`` tells that the gram occurs twice in the document, so that a run may repeat itself.
    """
    hasher.read(raw)
    grams = hasher.all_of(GRAM)
    span = width - GRAM + 1
    least = _extreme(grams, span, np.minimum)
    start = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
    strings = np.diff(np.append(start, len(least)))
    parts = -(-strings // span)  # a periodic text gives long runs
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, strings = np.repeat(start, parts) + nth * span, np.minimum(np.repeat(strings, parts) - nth * span, span)
    edge = np.zeros(span - 1, np.uint64)
    chosen = grams[grams == _extreme(np.concatenate((edge, least, edge)), span, np.maximum)]
    value, often = np.unique(chosen, return_counts=True)
    gram = least[start]
    return gram, hasher.between(start, start + strings - 1 + width), start, strings, np.isin(gram, value[often > 1])


def _runs_of(docs: DataFrame, width: int, key: str, text: str) -> DataFrame:
    schema = schema_with(docs.select(key), "gram long, content long, start int, strings int, inner boolean")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = SubstringHasher()
        for batch in batches:
            parts = []
            for doc, body in zip(batch[key], batch["_text"]):
                raw = np.frombuffer((body or "").encode(), np.uint8)
                if len(raw) >= width:
                    gram, content, start, strings, inner = runs(raw, width, hasher)
                    parts.append(pd.DataFrame({key: doc, "gram": gram.view(np.int64), "content": content.view(np.int64), "start": start, "strings": strings, "inner": inner}))
            if parts:
                yield pd.concat(parts)

    return docs.select(F.col(key), F.col(text).alias("_text")).mapInPandas(split, schema)


def _compare(width: int, key: str, schema):
    """Finds, shard by shard, the repeated strings of runs that arrive ordered by gram and salt."""

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        hasher, out = SubstringHasher(), []
        for row, again in zip(rows.itertuples(index=False), repeated(list(rows["bytes"]), width)):
            doc = getattr(row, key)
            if row.single:
                edges = np.flatnonzero(np.diff(np.concatenate(([0], again.astype(np.int8), [0]))))
                out += [(doc, row.start + a, row.start + b - 1 + width, None, None) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
            if row.dealt:  # other shards have runs of this gram
                hasher.read(np.frombuffer(row.bytes, np.uint8))
                out += [(doc, row.start + i, row.start + i + width, h, bool(row.single)) for i, h in enumerate(hasher.all_of(width).view(np.int64).tolist())]
        return pd.DataFrame(out, columns=schema.names)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            size = rows["bytes"].str.len().cumsum().to_numpy()
            group = rows["shard"].to_numpy()
            ends = np.flatnonzero(group[1:] != group[:-1]) + 1 if len(group) else np.zeros(0, int)
            begin = 0
            while True:  # whole groups, as many as fit
                base = size[begin - 1] if begin else 0
                later = ends[ends > begin]
                full = later[size[later - 1] - base >= SHARD_BYTES]
                if not len(full):
                    break
                yield shard(rows.iloc[begin : full[0]])
                begin = full[0]
            rest = rows.iloc[begin:]
        if rest is not None and len(rest):
            yield shard(rest)

    return compare


def repeated_strings(docs: DataFrame, width: int = 400, key: str = "doc_id", text: str = "text", max_runs: int = 5000) -> DataFrame:
    """``key`` and the ``spans`` of bytes covered by repeated strings, for documents that have any."""
    found = _runs_of(docs, width, key, text).checkpoint()
    same = found.groupBy("gram", "content").agg(
        F.count("*").alias("n"), F.min(F.struct(key, "start", "strings")).alias("run"), F.max("inner").alias("inner"))
    per_gram = same.groupBy("gram").agg(F.count("*").alias("runs"), F.min("n").alias("fewest"), F.max("inner").alias("any_inner"))
    whole = (
        found.join(same.where("n > 1").select("gram", "content"), ["gram", "content"])
        .select(key, "start", (F.col("start") + F.col("strings") - 1 + width).alias("end"))
    )
    # Text is needed where a run without an equal may still share strings with others.
    open_grams = per_gram.where("fewest = 1 and (runs > 1 or any_inner)").select("gram", F.ceil(F.col("runs") / max_runs).alias("salts"))
    salt = F.pmod("content", "salts")
    needed = (
        same.join(open_grams, "gram")
        .select(f"run.{key}", F.struct(F.xxhash64("gram", salt).alias("shard"), "run.start", "run.strings", (F.col("n") == 1).alias("single"), (F.col("salts") > 1).alias("dealt")).alias("run"))
        .groupBy(key).agg(F.collect_list("run").alias("runs"))  # as many as the document has
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, raw, wanted in zip(batch[key], unpacked(batch["_packed"]), batch["runs"]):
                rows += [(doc, r["shard"], r["start"], r["single"], r["dealt"], raw[r["start"] : r["start"] + r["strings"] - 1 + width]) for r in wanted]
            yield pd.DataFrame(rows, columns=[key, "shard", "start", "single", "dealt", "bytes"])

    texts = compressed_texts(docs, key, text)
    pieces = texts.join(needed, key).mapInPandas(cut, schema_with(docs.select(key), "shard long, start int, single boolean, dealt boolean, bytes binary"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = schema_with(docs.select(key), "start int, end int, string long, single boolean")
    compared = pieces.repartition(parts, "shard").sortWithinPartitions("shard").mapInPandas(_compare(width, key, schema), schema).checkpoint()
    dealt = compared.where("string is not null")
    met = dealt.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    spans = whole.unionByName(compared.where("string is null").select(key, "start", "end")).unionByName(
        dealt.where("single").join(met, "string").select(key, "start", "end"))
    return spans.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def remove_repeated_strings(docs: DataFrame, width: int = 400, key: str = "doc_id", text: str = "text", max_runs: int = 5000) -> DataFrame:
    """Per document how many bytes repeated strings cover, in how many runs, and what is left.

    A byte is removed if a ``width``-byte string over it also starts anywhere else, in any
    document; all copies go. ``kept_sha256`` is the SHA-256 of the remaining bytes, and
    ``removed`` lists the runs as ``start:end``. Null texts are empty. ``key`` must be unique.
    """
    schema = schema_with(docs.select(key), "n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed string")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, raw, spans in zip(batch[key], unpacked(batch["_packed"]), batch["spans"]):
                gone = merged(spans)
                kept, last = hashlib.sha256(), 0
                for a, b in gone:
                    kept.update(raw[last:a])
                    last = b
                kept.update(raw[last:])
                rows.append((doc, len(raw), sum(b - a for a, b in gone), len(gone), kept.hexdigest(), ",".join(f"{a}:{b}" for a, b in gone)))
            yield pd.DataFrame(rows, columns=schema.names)

    texts = compressed_texts(docs, key, text)
    return texts.join(repeated_strings(docs, width, key, text, max_runs), key, "left").mapInPandas(remove, schema)
