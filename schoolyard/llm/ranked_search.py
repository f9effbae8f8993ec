"""Rank documents for search texts by a whole-number form of BM25.

The terms of the search texts and the documents span a grid whose points are what a term adds
to a document's score. A K2-treap stores it: a quadtree without its empty cells, in which
every cell knows the largest value below it. A search follows its terms' rows down the tree
over common ranges of documents. The sum of the cells' largest values bounds the score of a
whole range, so the most promising ranges are opened first, and the search ends when none
can beat the documents found.

Each task builds the trees of its own documents and searches them for all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lower-cases A-Z and makes a blank of every other byte below 128 that is no digit or letter.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Points of a tree, ranges that a search opens at once, and points that a task reads at least.
TREE_POINTS, OPENED, TASK_POINTS = 1 << 21, 256, 1 << 23
#: Bytes of search texts that travel to the tasks at once. Longer lists take several turns.
SEARCH_BYTES = 1 << 25
NO_KEY = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


class Searches:
    """Search texts as rows of the grid, with how often each has its terms."""

    def __init__(self, texts: list[str | None]):
        self.rows: dict[bytes, int] = {}
        self.of: list[tuple[np.ndarray, np.ndarray]] = []
        for text in texts:
            found = [self.rows.setdefault(term, len(self.rows)) for term in terms(text)]
            self.of.append(np.unique(np.array(found, np.int64), return_counts=True))


def term_counts(docs: DataFrame, rows: dict[bytes, int], key: str, text: str) -> DataFrame:
    """A row for each batch of documents: how many have terms, how many terms they have, and their points.

    Points are the document's place, the term's row and how often the document has the term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row_of, width = shared.value.get, max(len(shared.value), 1)
        for batch in batches:
            lengths, points = np.zeros(len(batch), np.int64), [np.zeros(0, np.int64)]
            for at, body in enumerate(batch["_text"]):
                words = terms(body)
                lengths[at] = len(words)
                found = np.fromiter(map(row_of, words, repeat(-1)), np.int64, len(words))
                points.append(found[found >= 0] + at * width)
            point, times = np.unique(np.concatenate(points), return_counts=True)
            keys = batch["_key"].fillna(NO_KEY).to_numpy(np.int64) if len(batch) else lengths
            columns = (keys, lengths, (point // width).astype(np.int32), (point % width).astype(np.int32), times.astype(np.int32))
            yield pd.DataFrame([(int((lengths > 0).sum()), int(lengths.sum()), len(point), *(c.tobytes() for c in columns))],
                               columns=["docs", "total", "points", "keys", "lengths", "doc", "row", "times"])

    # Missing keys would turn whole numbers into fractions on their way to pandas.
    known = docs.select(F.coalesce(F.col(key).cast("long"), F.lit(int(NO_KEY))).alias("_key"), F.col(text).alias("_text"))
    return known.mapInPandas(count, "docs long, total long, points long, keys binary, lengths binary, doc binary, row binary, times binary")


def documents_with(counts: DataFrame, width: int) -> np.ndarray:
    """For each row of the grid the number of documents that have its term."""

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(width, np.int64)
        for batch in batches:
            for row in batch["row"]:
                n += np.bincount(np.frombuffer(row, np.int32), minlength=width)
        yield pd.DataFrame({"row": np.flatnonzero(n), "n": n[n > 0]})

    found = counts.select("row").mapInPandas(gather, "row long, n long").groupBy("row").agg(F.sum("n").alias("n")).toPandas()  # at most `width` rows
    out = np.zeros(width, np.int64)
    out[found["row"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero between the bits of numbers below 2**31."""
    x = x.astype(np.int64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << shift)) & mask
    return x


class Treap:
    """A K2-treap over points ``(row, column, value)``; cells of all levels lie in one list, the points first.

    A cell has four places for cells of half its side, of which only the used ones are stored.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray):
        self.height = int(max(row.max(initial=0), column.max(initial=0))).bit_length()
        code = 2 * _spread(row) + _spread(column)
        order = np.argsort(code)
        code, most = code[order], value[order]
        self.most, self.first, self.used = [most], [np.zeros(len(code), np.int64)], [np.zeros(len(code), np.int64)]
        begin = 0
        for _ in range(self.height):
            start = np.flatnonzero(np.concatenate(([True], code[1:] // 4 != code[:-1] // 4)))
            self.first.append(begin + start)
            self.used.append(np.bitwise_or.reduceat(1 << (code % 4), start))
            begin, most = begin + len(code), np.maximum.reduceat(most, start)
            self.most.append(most)
            code = code[start] // 4
        # The last place of the list stands for every empty cell.
        self.most, self.first, self.used = (np.concatenate((*x, [0])) for x in (self.most, self.first, self.used))
        self.root, self.empty = len(self.most) - 2, len(self.most) - 1

    def below(self, cells: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The cell at one of the four places in each cell."""
        used = self.used[cells]
        there = (used >> place) & 1
        return np.where(there == 1, self.first[cells] + np.bitwise_count(used & ((1 << place) - 1)), self.empty)


def _best(score: np.ndarray, key: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((key, -score))[:top]
    return score[order], key[order]


def search(tree: Treap, keys: np.ndarray, rows: np.ndarray, times: np.ndarray, found: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` scores and keys among those found before and the tree's documents.

    ``keys`` belong to the columns and ascend, so that of equal scores the first column's wins.
    """
    cells = np.where(rows >> tree.height == 0, tree.root, tree.empty)[None]  # the tree ends at its last row with a point
    level, column = np.array([tree.height]), np.zeros(1, np.int64)
    bound = tree.most[cells] @ times
    while len(bound):
        if len(found[0]) == top:
            least, last = found[0][-1], found[1][-1]
            open_ = (bound > least) | ((bound == least) & (keys[column] < last))
            cells, level, column, bound = cells[open_], level[open_], column[open_], bound[open_]
        if len(bound) > OPENED:
            order = np.argpartition(-bound, OPENED)
            now, later = order[:OPENED], order[OPENED:]
        else:
            now, later = np.arange(len(bound)), np.zeros(0, np.int64)
        done = now[level[now] == 0]
        if len(done):
            found = _best(np.append(found[0], bound[done]), np.append(found[1], keys[column[done]]), top)
        now = now[level[now] > 0]
        down = level[now] - 1
        place = 2 * ((rows >> down[:, None]) & 1)
        halves = np.concatenate((tree.below(cells[now], place), tree.below(cells[now], place + 1)))
        start = np.concatenate((column[now], column[now] + (1 << down)))
        reach = tree.most[halves] @ times
        some = reach > 0
        cells = np.concatenate((cells[later], halves[some]))
        level, column = np.concatenate((level[later], np.tile(down, 2)[some])), np.concatenate((column[later], start[some]))
        bound = np.concatenate((bound[later], reach[some]))
    return found


def _impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, docs: int, total: int) -> np.ndarray:
    """What terms add to the scores of documents that have them ``times`` times."""
    measure = 75 + 25 * length * docs // total
    return weight * (1_000_000_000 * times // (1000 * times + 12 * measure))


def best_documents(counts: DataFrame, searches: Searches, top: int) -> DataFrame:
    """``search, key, score``: of each task's documents the best for each search text."""
    docs, total, points = (n or 0 for n in counts.agg(F.sum("docs"), F.sum("total"), F.sum("points")).first())
    have = documents_with(counts, len(searches.rows))
    weight = np.floor(1000 * np.log((2 * docs + 2) / (2 * have + 1))).astype(np.int64)
    # Neighbouring rows share cells, so terms of like weight are put together.
    place = np.empty(len(weight), np.int64)
    place[np.argsort(weight, kind="stable")] = np.arange(len(weight))
    shared = counts.sparkSession.sparkContext.broadcast((weight, place, [(place[rows], times) for rows, times in searches.of]))

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weight, place, wanted = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(wanted)
        waiting: list[tuple[np.ndarray, ...]] = []

        def read() -> None:
            shift = np.cumsum([0, *(len(w[0]) for w in waiting)])
            keys, length, doc, row, times = (np.concatenate(x) for x in zip(*waiting))
            doc = doc + np.repeat(shift[:-1], [len(w[2]) for w in waiting])
            waiting.clear()
            if not len(doc):
                return
            order = np.argsort(keys, kind="stable")
            column = np.empty(len(keys), np.int64)
            column[order] = np.arange(len(keys))
            tree = Treap(place[row], column[doc], _impacts(weight[row], times.astype(np.int64), length[doc], docs, total))
            # Ranges may begin after the last document's column.
            keys = np.append(keys[order], np.full((1 << tree.height) - len(keys), NO_KEY)) if len(keys) < 1 << tree.height else keys[order]
            for k, (rows, often) in enumerate(wanted):
                if len(rows):
                    best[k] = search(tree, keys, rows, often, best[k], top)

        for batch in batches:
            for row in batch.itertuples(index=False):
                kinds = (np.int64, np.int64, np.int32, np.int32, np.int32)
                waiting.append(tuple(np.frombuffer(x, kind) for x, kind in zip((row.keys, row.lengths, row.doc, row.row, row.times), kinds)))
                if sum(len(w[2]) for w in waiting) >= TREE_POINTS:
                    read()
        if waiting:
            read()
        yield pd.DataFrame({"search": np.repeat(np.arange(len(best)), [len(s) for s, _ in best]),
                            "key": np.concatenate([np.zeros(0, np.int64), *(k for _, k in best)]),
                            "score": np.concatenate([np.zeros(0, np.int64), *(s for s, _ in best)])})

    tasks = max(counts.sparkSession.sparkContext.defaultParallelism, points // TASK_POINTS)
    columns = counts.select("keys", "lengths", "doc", "row", "times").coalesce(tasks)
    return columns.mapInPandas(look, "search long, key long, score long")


def rank_documents(docs: DataFrame, searches: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text",
                   search_key: str = "item_id", search_text: str = "text") -> DataFrame:
    """``search_key, rank, key, score``: the ``top`` documents for each row of ``searches``.

    Scores fall, and documents of equal score come by ascending key. Only scores above 0
    count, so texts without a term find nothing and are not found. Each repeated row of either
    table stands for itself. Keys of documents are whole numbers; a null key comes last.
    """
    wanted = searches.select(F.col(search_key).alias("_name"), F.col(search_text).alias("_text")).checkpoint()
    turns = 1 + (wanted.agg(F.sum(F.octet_length("_text"))).first()[0] or 0) // SEARCH_BYTES
    results = []
    for turn in range(turns):
        rows = wanted.where(F.pmod(F.xxhash64("_name", "_text"), F.lit(turns)) == turn).collect()  # about SEARCH_BYTES
        read = Searches([row["_text"] for row in rows])
        counts = term_counts(docs, read.rows, key, text).checkpoint()
        best = best_documents(counts, read, top)
        order = Window.partitionBy("search").orderBy(F.desc("score"), "key")
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = docs.sparkSession.createDataFrame([(k, row["_name"]) for k, row in enumerate(rows)], f"search long, _name {wanted.schema['_name'].dataType.simpleString()}")
        found_key = F.nullif(F.col("key"), F.lit(int(NO_KEY))).alias(key)
        results.append(ranked.join(names, "search").select(F.col("_name").alias(search_key), "rank", found_key, "score"))
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out
