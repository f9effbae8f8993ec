"""Group documents whose sets of word shingles are similar (Jaccard).

Two sets of similarity ``t`` share one of their first ``(1 - t) n + 1`` shingles in any
common order, so only those are indexed. Relations between sets save most of the work:

* Equal sets are one set, known by its digest.
* An index list is kept by set size. From a set's position on, only the block of sizes
  that can reach ``t`` is read; the rest of the list is skipped.
* A pair that an earlier list has already yielded is skipped.
* In a long list the sets are mostly near copies of a few of them. Each is compared with
  the leading sets of its block and with its neighbours, and belongs to whatever those
  belong to. Only sets of a list that this leaves in different groups are compared anew.
* A sketch of each set, about a tenth of its size, rules out most of the other pairs.
* Shingles that are frequent in the corpus come last in the order, the most frequent at the
  end, so that a passage pasted into many documents makes no candidates. What counts as
  frequent is a number of sets, not a share of them, so lists stay short in a larger corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolyard.llm.bloom import may_contain, passes, shared_filter, value_hashes
from schoolyard.llm.components import components
from schoolyard.llm.frames import schema_with
from schoolyard.llm.hashing import SubstringHasher, mix

#: Lists up to this length are compared pair by pair.
SHORT_LIST = 24
LEADERS = 4
#: One set in so many is searched for frequent shingles; they are in at least so many of those sets.
SEARCHED, OFTEN = 16, 2
#: Shingles put last in the order: 24 MB to broadcast, whatever the corpus.
FREQUENT = 1 << 21
#: Sets of one leader that meet on either side of a comparison, and about how many bytes of sketches.
MEETING, MEETING_BYTES = 2048, 1 << 24
#: Sets whose index entries are sent on together.
PORTION = 1000


class Shingler:
    """Sorted 64-bit hashes of a text's distinct shingles."""

    def __init__(self, size: int):
        self.size, self.hasher = size, SubstringHasher()

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        raw = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        self.hasher.read(raw)
        ends = np.flatnonzero(raw == 32) + 1
        starts = np.concatenate(([0], ends[:-1]))
        k = min(self.size, len(words))
        return np.unique(self.hasher.between(starts[: len(words) - k + 1], ends[k - 1 :]))


def _digest(shingles: np.ndarray) -> int:
    """Identifies a set; sets are equal if their digests are."""
    return int(mix(np.array([mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))]))[0].view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """A bit for each hash bucket, four to eight times as many as shingles: is their number in it odd?

    Sets differ in at least as many shingles as their sketches differ in bits. With so many
    buckets it is seldom fewer, so sets just under the limit are told apart too.
    """
    bits = 4 << len(shingles).bit_length()
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """In how many shingles the sets of two sketches differ at least."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    while len(y) > len(x):
        y = y[: len(y) // 2] ^ y[len(y) // 2 :]
    return int.from_bytes((x ^ y).tobytes()).bit_count()


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key), F.col(text).alias("_text"))


def _folded(sketch: bytes) -> bytes:
    """The sketch with a quarter of its buckets."""
    bits = np.frombuffer(sketch, np.uint8)
    return np.bitwise_xor.reduce(bits.reshape(4, -1)).tobytes() if len(bits) >= 4 else sketch


def document_sets(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``key, n, set, sketch`` and, for one set in :data:`SEARCHED`, the shingles that may come into its prefix."""
    schema = schema_with(docs.select(key), "n long, set long, sketch binary, early array<long>")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(size), set()
        for batch in batches:
            rows = []
            for body in batch["_text"]:
                shingles = shingler(body)
                name, early = _digest(shingles), None
                if name % SEARCHED == 0 and name not in seen:
                    seen.add(name)
                    early = shingles[: len(shingles) // 3 + 1].view(np.int64)
                rows.append((len(shingles), name, _sketch(shingles), early))
            yield pd.DataFrame({key: batch[key], "n": [r[0] for r in rows], "set": [r[1] for r in rows], "sketch": [r[2] for r in rows], "early": [r[3] for r in rows]})

    return _texts(docs, key, text).mapInPandas(digest, schema)


def frequent_shingles(known: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The frequent shingles, sorted, and in how many of the searched sets each is."""
    counts = known.select(F.explode("early").alias("shingle")).groupBy("shingle").agg(F.count("*").cast("int").alias("n"))
    found = counts.where(F.col("n") >= OFTEN).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    shingles = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy(np.int32)[order]


def index_entries(docs: DataFrame, size: int, percent: int, frequent: tuple[np.ndarray, np.ndarray], key: str, text: str) -> DataFrame:
    """``shingle, set, n, head`` for each set's prefix; ``head`` holds its first two shingles, shortened."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def frame(parts: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        token, name, n, head = map(np.concatenate, zip(*parts))
        return pd.DataFrame({"shingle": token.view(np.int64), "set": name, "n": n, "head": head.view(np.int64)})

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, (last, often), seen = Shingler(size), shared.value, set()
        for batch in batches:
            parts = []
            for body in batch["_text"]:
                shingles = shingler(body)
                name, n = _digest(shingles), len(shingles)
                if not n or name in seen:
                    continue
                seen.add(name)
                need = n - -(-percent * n // 100) + 1
                at = np.searchsorted(last, shingles)
                common = last[np.minimum(at, len(last) - 1)] == shingles if len(last) else np.zeros(n, bool)
                prefix = shingles[~common][:need]
                if len(prefix) < need:
                    rarest = np.argsort(often[at[common]], kind="stable")
                    prefix = np.concatenate((prefix, shingles[common][rarest]))[:need]
                head = (prefix[0] >> np.uint64(32) << np.uint64(32)) | (prefix[min(1, need - 1)] >> np.uint64(32))
                parts.append((prefix, np.full(need, name), np.full(need, n), np.full(need, head)))
                if len(parts) == PORTION:
                    yield frame(parts)
                    parts = []
            if parts:
                yield frame(parts)

    return _texts(docs, key, text).select("_text").mapInPandas(entries, "shingle long, set long, n int, head long")


def _pairs_of(lists: pd.DataFrame, percent: int) -> np.ndarray:
    """Candidate pairs of whole index lists that are sorted by shingle, n and set.

    The third column is 1 for a long list's leader with a set that it leads.
    """
    token, name, n = (lists[c].to_numpy(np.int64) for c in ("shingle", "set", "n"))  # sizes are multiplied below
    new = np.ones(len(lists), bool)
    new[1:] = (token[1:] != token[:-1]) | (name[1:] != name[:-1])
    token, name, n, head = token[new], name[new], n[new], lists["head"].to_numpy()[new].view(np.uint64)
    bounds = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    length = np.diff(np.append(bounds, len(token)))
    start, size = np.repeat(bounds, length), np.repeat(length, length)
    low, high = head & np.uint64(0xFFFFFFFF), head >> np.uint64(32)
    at = np.arange(len(token))
    found = []

    def add(a: np.ndarray, b: np.ndarray, star: bool = False) -> None:
        fits = star | (100 * n[a] >= percent * n[b])
        found.append(np.stack((name[a[fits]], name[b[fits]], np.full(int(fits.sum()), int(star))), axis=1))

    for step in range(1, min(SHORT_LIST, int(length.max(initial=1)))):
        b = at[(at - step >= start) & ((size <= SHORT_LIST) | (step == 1))]
        a = b - step
        # Skip a pair whose common first shingle has a list of its own before this one.
        own = token[b].view(np.uint64) >> np.uint64(32)
        done = (size[b] <= SHORT_LIST) & (high[a] == high[b]) & (own != high[b])
        done |= (size[b] <= SHORT_LIST) & (low[a] == low[b]) & (own != low[b]) & (own != high[a]) & (own != high[b])
        add(a[~done], b[~done])
    for begin, many in zip(bounds[length > SHORT_LIST], length[length > SHORT_LIST]):
        while many > 1:
            block = int(np.searchsorted(n[begin : begin + many], n[begin] * 100 // percent, side="right"))
            # The first leader also names all that may be similar to a set of its block.
            reach = int(np.searchsorted(n[begin : begin + many], n[begin] * 10000 // percent**2, side="right"))
            add(np.full(reach - 1, begin), np.arange(begin + 1, begin + reach), star=True)
            for leader in range(1, min(LEADERS, block)):
                rest = np.arange(begin + leader + 1, begin + block)
                add(np.full(len(rest), begin + leader), rest)
            begin, many = begin + block, many - block
    return np.unique(np.concatenate([*found, np.zeros((0, 3), np.int64)]), axis=0)


def candidate_pairs(entries: DataFrame, percent: int) -> DataFrame:
    """``a, b, star``: sets that may be similar, from index lists read in order."""
    columns = ["a", "b", "star"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat((rest, batch), ignore_index=True)
            last = int(np.searchsorted(rows["shingle"].to_numpy(), rows["shingle"].iloc[-1])) if len(rows) else 0
            rest = rows.iloc[last:]
            if last:
                yield pd.DataFrame(_pairs_of(rows.iloc[:last], percent), columns=columns)
        if rest is not None and len(rest):
            yield pd.DataFrame(_pairs_of(rest, percent), columns=columns)

    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = entries.repartition(parts, "shingle").sortWithinPartitions("shingle", "n", "set")
    return lists.mapInPandas(read, "a long, b long, star long").distinct()


def sets_of(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """``set, n, sketch`` of every set with a candidate, once.

    A Bloom filter drops most others where they are, so that few sketches are shuffled.
    """
    wanted = candidates.select(F.explode(F.array("a", "b")).alias("set")).distinct().checkpoint()
    some = known.where("n > 0").where(may_contain(wanted, "set")(F.col("set")))
    return some.groupBy("set").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch")).checkpoint()


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and sketches don't rule similarity out.

    Most are ruled out by folded sketches, so that few are shuffled with a whole one.
    """
    @F.pandas_udf("binary")
    def folded(sketches: pd.Series) -> pd.Series:
        return sketches.map(_folded)

    some = _not_ruled_out(pairs, sets.withColumn("sketch", folded("sketch")), percent).checkpoint()
    return _not_ruled_out(some, sets_of(some, sets), percent)


def _not_ruled_out(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    @F.pandas_udf("boolean")
    def possible(n: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        # Sets of n shingles together, of which d are not shared, have (n - d) / (n + d) in common.
        most = n * (100 - percent) / (100 + percent)
        return pd.Series([_least_difference(x, y) <= limit for x, y, limit in zip(a, b, most)], dtype=bool)

    left, right = (sets.select(F.col("set").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"of_{side}")) for side in "ab")
    fits = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    joined = pairs.join(left, "a").join(right, "b").where(fits)
    return joined.where(possible(F.col("n_a") + F.col("n_b"), "of_a", "of_b")).select("a", "b")


def _pairs_across(cell: pd.DataFrame, percent: int, nearest: bool) -> pd.DataFrame:
    """``a, seeker, partner, apart, inside``: sets in different groups that may be similar.

    Sets that seek are compared with the targets. ``inside`` tells partners in the leader's
    largest group. With ``nearest``, a set gets only the partner that looks most like it, and
    the one inside that does.
    """
    n, group, name, inside = (cell[c].to_numpy() for c in ("n", "group", "set", "inside"))
    sketches = [np.frombuffer(s, np.uint8) for s in cell["sketch"]]
    size = min(map(len, sketches))
    folded = np.stack([np.bitwise_xor.reduce(s.reshape(-1, size)) for s in sketches]).view(np.uint64 if size % 8 == 0 else np.uint8)
    target = cell["target"].to_numpy(bool)
    found = []
    for i in np.flatnonzero(cell["seeks"].to_numpy(bool)):
        fits = target & (group != group[i]) & (100 * np.minimum(n, n[i]) >= percent * np.maximum(n, n[i]))
        if not nearest:
            fits &= inside | (name > name[i])  # two sets outside seek each other
        others = np.flatnonzero(fits)
        apart = np.bitwise_count(folded[others] ^ folded[i]).sum(axis=1, dtype=np.int64)
        close = apart * (100 + percent) <= (n[others] + n[i]) * (100 - percent)
        others, apart = others[close], apart[close]
        if nearest and len(others):
            within = np.flatnonzero(inside[others])
            best = np.unique([apart.argmin(), *within[apart[within].argsort()[:1]]])
            others, apart = others[best], apart[best]
        found.append(np.stack((np.full(len(others), name[i]), name[others], apart, inside[others]), axis=1))
    pairs = pd.DataFrame(np.concatenate([*found, np.zeros((0, 4), np.int64)]), columns=["seeker", "partner", "apart", "inside"])
    return pairs.assign(a=cell["a"].iloc[0], inside=pairs["inside"].astype(bool))[["a", "seeker", "partner", "apart", "inside"]]


def _meetings(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, block, chunk, set, inside, target, seeks, group``: which sets of a leader are compared where.

    The sets outside a leader's largest group are dealt into blocks, and all its sets into
    chunks. Each block meets each chunk, so that every pair is compared but no task has more
    than one of each. Leaders with all their sets in one group, as those of near copies mostly
    are, have none.
    """
    sizes = placed.groupBy("a", "group").agg(F.count("*").alias("n"))
    leaders = sizes.groupBy("a").agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all")).where(F.col("all") > F.col("top.n"))
    # A leader is the smallest of its sets, and the others' sketches are at most twice as long.
    room = F.greatest(F.lit(1), F.least(F.lit(MEETING), F.floor(F.lit(MEETING_BYTES) / F.col("bytes"))))
    split = leaders.join(sets.select(F.col("set").alias("a"), F.length("sketch").alias("bytes")), "a").select(
        "a", F.col("top.group").alias("largest"), F.ceil(F.col("all") / room).alias("chunks"), F.ceil((F.col("all") - F.col("top.n")) / room).alias("blocks"))
    dealt = placed.join(split, "a").select(
        "*", (F.col("group") == F.col("largest")).alias("inside"),
        F.pmod(F.xxhash64("set"), "chunks").alias("own_chunk"), F.pmod(F.xxhash64(F.lit("block"), "set"), "blocks").alias("own_block"))

    def cell(block, chunk, target, seeks):
        return F.struct(block.alias("block"), chunk.alias("chunk"), target.alias("target"), seeks.alias("seeks"))

    block, chunk, outside = F.col("own_block"), F.col("own_chunk"), ~F.col("inside")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    as_target = F.transform(F.sequence(zero, F.col("blocks") - one), lambda b: cell(b, chunk, F.lit(True), outside & (b == block)))
    elsewhere = F.filter(F.sequence(zero, F.col("chunks") - one), lambda c: outside & (c != chunk))
    as_seeker = F.transform(elsewhere, lambda c: cell(block, c, F.lit(False), F.lit(True)))
    return dealt.select("a", "set", "group", "inside", F.explode(F.concat(as_target, as_seeker)).alias("cell")).select("a", "set", "group", "inside", "cell.*")


def pairs_across_groups(stars: DataFrame, linked: DataFrame, sets: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """``a, b``: sets under one leader that may be similar but were left in different groups."""
    everyone = stars.select("a", F.col("b").alias("set")).unionByName(stars.select("a", F.col("a").alias("set"))).distinct()
    group = F.coalesce("component", "set").alias("group")
    placed = everyone.join(linked.withColumnRenamed("node", "set"), "set", "left").select("a", "set", group)
    place = ["a", "block", "chunk"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        last = None
        for batch in batches:
            for at, cell in batch.groupby(place, sort=False):
                if waiting and at != last:
                    yield _pairs_across(pd.concat(waiting), percent, nearest)
                    waiting = []
                last = at
                waiting.append(cell)
        if waiting:
            yield _pairs_across(pd.concat(waiting), percent, nearest)

    parts = int(stars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = _meetings(placed, sets).join(sets, "set").repartition(parts, *place).sortWithinPartitions(*place)
    found = rows.select(*place, "set", "group", "inside", "target", "seeks", "n", "sketch").mapInPandas(compare, "a long, seeker long, partner long, apart long, inside boolean")
    if nearest:
        partner = F.struct("apart", "partner")
        best = found.groupBy("a", "seeker").agg(F.min(partner).alias("any"), F.min(F.when(F.col("inside"), partner)).alias("within"))
        found = best.select("seeker", F.explode(F.array("any.partner", "within.partner")).alias("partner")).where("partner IS NOT NULL")
    return found.select(F.least("seeker", "partner").alias("a"), F.greatest("seeker", "partner").alias("b")).distinct()


def similar_pairs(docs: DataFrame, pairs: DataFrame, known: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """The pairs of which the shingles in common are at least ``percent`` % of all.

    Each set is read from one document that has it. Sets travel as 32-bit hashes. Two shingles
    of a pair rarely agree in theirs, and then the share moves by one shingle.
    """
    def content(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, seen = Shingler(size), set()
        for batch in batches:
            rows = []
            for body in batch["_text"][passes(shared.value, batch["_where"], batch["_bits"])]:
                shingles = shingler(body)
                name = _digest(shingles)
                if len(shingles) and name not in seen:
                    seen.add(name)
                    rows.append((name, np.unique((shingles >> np.uint64(32)).astype(np.uint32)).tobytes()))
            yield pd.DataFrame(rows, columns=["set", "shingles"])

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint32), np.frombuffer(y, np.uint32)
            both = np.sort(np.concatenate((x, y)), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pd.Series(out, dtype=bool)

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    sources = known.where("n > 0").join(wanted, "set").groupBy("set").agg(F.min(key).alias(key)).select(key).checkpoint()
    shared = shared_filter(sources, key)
    where, bits = value_hashes(F.col(key))
    texts = _texts(docs, key, text).select("_text", where.alias("_where"), bits.alias("_bits"))
    sets = texts.mapInPandas(content, "set long, shingles binary").groupBy("set").agg(F.any_value("shingles").alias("shingles"))
    left, right = (sets.select(F.col("set").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("of_a", "of_b")).select("a", "b")


def _placed(docs: DataFrame, size: int, percent: int, key: str, text: str) -> DataFrame:
    """``key, n, _group`` of every row; rows with an empty set have no group."""
    known = document_sets(docs, size, key, text).checkpoint()
    candidates = candidate_pairs(index_entries(docs, size, percent, frequent_shingles(known), key, text), percent).checkpoint()
    sets = sets_of(candidates, known)
    pairs = possible_pairs(candidates.select("a", "b").distinct(), sets, percent).checkpoint()
    linked = components(similar_pairs(docs, pairs, known, size, percent, key, text))
    # Linking each set to its nearest first leaves few pairs between groups for the whole comparison.
    for nearest in (True, False):
        across = pairs_across_groups(candidates.where("star = 1"), linked, sets, percent, nearest).checkpoint()
        more = similar_pairs(docs, across, known, size, percent, key, text)
        linked = components(more.unionByName(linked.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    members = known.select(key, "n", F.when(F.col("n") > 0, F.col("set")).alias("set"))
    return members.join(linked.withColumnRenamed("node", "set"), "set", "left").select(key, "n", F.coalesce("component", "set").alias("_group"))


def group_similar(docs: DataFrame, size: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the size of its shingle set and the smallest key reachable by similarity.

    A text of fewer than ``size`` words is one shingle; an empty or null one has an empty
    set and stands alone. ``key`` must be unique and not null.
    """
    named = _placed(docs, size, percent, key, text)
    first = named.where("n > 0").groupBy("_group").agg(F.min(key).alias("component_id"))
    return (
        named.where("n > 0").join(first, "_group").select(key, F.col("n").alias("n_shingles"), "component_id")
        .unionByName(named.where("n = 0").select(key, F.col("n").alias("n_shingles"), F.col(key).alias("component_id")))
    )


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row, with all its columns, of each group: one that has the smallest key.

    Keys may be repeated or null; null comes last. Rows are known by a hash of key and text,
    and of rows that agree in both any one stays. Rows with an empty set all stay.
    A Bloom filter of the rows to drop lets most others pass where they are; the rest are
    checked by a join.
    """
    rows = docs.withColumn("_row", F.xxhash64(F.col(key).isNull(), key, text))
    placed = _placed(rows, size, percent, "_row", text).where("n > 0").groupBy("_row").agg(F.min("_group").alias("_group"), F.count("*").alias("copies")).checkpoint()
    order = F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col("_row").alias("row"))
    kept = placed.join(rows.select(key, "_row"), "_row").groupBy("_group").agg(F.min(order).alias("first")).select(F.col("first.row").alias("_row"))
    judged = placed.join(kept.withColumn("_kept", F.lit(True)), "_row", "left").where("_kept IS NULL OR copies > 1").select("_row", F.col("_kept").isNotNull().alias("_kept")).checkpoint()
    marked = rows.withColumn("_maybe", may_contain(judged, "_row")(F.col("_row")))
    found = marked.where(~F.col("_maybe")).unionByName(marked.where("_maybe").join(judged, "_row", "left_anti"))
    repeated = judged.where("_kept")
    if not repeated.isEmpty():
        found = found.unionByName(marked.where("_maybe").join(repeated.select("_row"), "_row", "left_semi").dropDuplicates(["_row"]))
    return found.select(*docs.columns)
