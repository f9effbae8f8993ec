"""Pack tokenised documents into training sequences of a fixed length.

Best-fit decreasing over the whole corpus: pieces are placed longest first, each into
the open sequence with the least room that still takes it. Only lengths matter for
that, and there are at most ``capacity`` of them, so the plan is made from a histogram
of lengths. Equal pieces are placed in runs and equal sequences are kept as one entry,
which makes the plan's size depend on ``capacity`` and not on the corpus. The tasks
then look up where the r-th piece of each length goes.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolyard.llm.frames import schema_with

END_OF_DOCUMENT = 0
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
LATIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+")
#: Distinct words whose ids a worker remembers, about 40 MB.
CACHE_WORDS = 200_000
#: Unicode white space; str.split() would also split at the separators U+001C to U+001F.
WORD = re.compile(r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


class Room:
    """Segment tree over remaining capacities; a leaf counts the open entries with that room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at //= 2

    def tightest(self, need: int) -> int | None:
        """The smallest room of at least ``need`` that is open, in logarithmic time."""
        at = need + self.leaves
        if self.count[at]:
            return need
        while at > 1:
            if at % 2 == 0 and self.count[at + 1]:
                at += 1
                while at < self.leaves:
                    at = 2 * at if self.count[2 * at] else 2 * at + 1
                return at - self.leaves
            at //= 2
        return None


def plan(lengths: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over ``{length: pieces}``.

    A row says that ``n`` pieces of ``length``, counted from ``rank``, go to the sequences
    from ``sequence`` on, ``per`` to each, the first of them at ``offset``.
    """
    room, rows, opened = Room(capacity), [], 0
    groups: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room -> runs (first sequence, sequences)

    def put_back(left: int, first: int, n: int) -> None:
        if left and n:
            groups[left].append((first, n))
            room.add(left, 1)

    for length in sorted(lengths, reverse=True):
        rank, todo = 0, lengths[length]
        while todo:
            free = room.tightest(length)
            if free is None:
                free, first, n = capacity, opened, -(-todo // (capacity // length))
                opened += n
            else:
                first, n = groups[free].pop()
                room.add(free, -1)
            per = free // length
            full = min(n, todo // per)
            if full:
                rows.append((length, rank, full * per, first, per, capacity - free))
                put_back(free - per * length, first, full)
                rank, todo = rank + full * per, todo - full * per
            if full < n:
                if todo:
                    rows.append((length, rank, todo, first + full, todo, capacity - free))
                    put_back(free - todo * length, first + full, 1)
                    full, todo = full + 1, 0
                put_back(free, first + full, n - full)
    return pd.DataFrame(rows, columns=["length", "rank", "n", "sequence", "per", "offset"])


class WordTokenizer:
    """Turns a text into the little-endian 32-bit ids of its tokens, word by word.

    For tokenizers with word ends whose pre-tokens never span white space: a word's ids then
    don't depend on its neighbours, and each word is tokenised once. New words that are Latin
    letters and closing marks are tokenised together and told apart by the word ends.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_end[[at for token, at in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _learn(self, words: set[str]) -> None:
        split = [(word, stem, stem.lower()) for word in words if LATIN.fullmatch(stem := word.rstrip(MARKS))]
        new = list({low for _, _, low in split}.difference(self.stems))
        for at in range(0, len(new), 10_000):
            ids = self._ids(" ".join(new[at : at + 10_000]))
            ends = (4 * np.flatnonzero(self.is_end[ids]) + 4).tolist()
            raw = ids.tobytes()
            self.stems.update(zip(new[at : at + 10_000], map(raw.__getitem__, map(slice, [0, *ends], ends))))
        for word, stem, low in split:
            mark = word[len(stem) :]
            if mark not in self.marks:
                self.marks[mark] = self._ids(mark).tobytes()
            self.known[word] = self.stems[low] + self.marks[mark]
        for word in words.difference(self.known):
            self.known[word] = self._ids(word).tobytes()

    def __call__(self, text: str) -> bytes:
        words = WORD.findall(text)
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHE_WORDS:
                self._forget()
                new = set(words)
            self._learn(new)
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def tokenizer_of(tokenizer_file: str) -> WordTokenizer:
    """A worker process keeps its words from one task to the next."""
    return WordTokenizer(tokenizer_file)


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise each text, end it with id 0 and cut it into pieces of at most ``capacity`` ids.

    ``part`` and ``nth`` number the pieces of one length within a task.
    """
    schema = schema_with(docs.select(key), "piece int, start long, length long, ids_crc32 long, part int, nth long")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, seen, part = tokenizer_of(tokenizer_file), defaultdict(int), TaskContext.get().partitionId()
        end, width = np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows = []
            for doc, body in zip(batch[key], batch["_text"]):
                ids = encode(body or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    piece = ids[at : at + width]
                    n = len(piece) // 4
                    rows.append((doc, k, at // 4, n, zlib.crc32(piece), part, seen[n]))
                    seen[n] += 1
            yield pd.DataFrame(rows, columns=schema.names)

    return docs.select(F.col(key), F.col(text).alias("_text")).mapInPandas(cut, schema)


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every piece of every document: one row per piece with its sequence and offset.

    A null or empty text is the single id 0. Repeated rows are packed as often as they
    occur. An empty table gives no rows. ``tokenizer_file`` defaults to the word-level BPE
    file in the folder that TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Ranks count on each task's order of rows, so they are written once and reread.
    cut = pieces(docs, tokenizer_file, capacity, key, text).checkpoint()
    per_part = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    lengths = {row.length: row.n for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    placed = {length: rows.drop(columns="length").to_numpy() for length, rows in plan(lengths, capacity).groupby("length")}
    shared = spark.sparkContext.broadcast(placed)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequence, offset = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            rank = (batch.pop("first") + batch.pop("nth")).to_numpy()
            for length, at in batch.groupby("length").indices.items():
                rows = shared.value[length]
                run = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1]
                nth, per = rank[at] - run[:, 0], run[:, 3]
                sequence[at], offset[at] = run[:, 2] + nth // per, run[:, 4] + nth % per * length
            batch["sequence_id"], batch["offset"] = sequence, offset
            yield batch

    schema = schema_with(cut.drop("part", "nth"), "sequence_id long, offset long")
    # At most `capacity` rows for each task of the first step.
    return cut.join(first, ["length", "part"]).select(*schema.names[:-2], "first", "nth").mapInPandas(place, schema)
