"""Find benchmark items inside documents with SimHash windows and an exact check."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored
from lexicard.llm.words import shingles, text_blocks, words
from lexicard.sources.tables import read_table

BITS = 64
#: Windows and items compared at once; more windows are taken in turns.
PAIRS = 1 << 21


def simhash(hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the spans [start, end) of weighted shingles: the signs of 64 sums."""
    out = np.zeros(len(starts), np.uint64)
    for bit in range(BITS):
        sign = np.where((hashes >> np.uint64(bit)) & np.uint64(1), weights, -weights)
        sums = np.concatenate([[0.0], np.cumsum(sign)])
        out |= (sums[ends] - sums[starts] > 1e-9).astype(np.uint64) << np.uint64(bit)
    return out


class HammingIndex:
    """Finds every item whose fingerprint lies within a radius.

    The bits are cut into radius + 1 blocks. Two fingerprints that differ in at
    most ``radius`` bits agree on one block at least, so the items that share a
    block value hold all answers; their full distance decides.
    """

    def __init__(self, prints: np.ndarray, radius: int):
        self.prints, self.radius = prints, radius
        edges = np.linspace(0, BITS, radius + 2).astype(int)
        self.blocks = []
        for a, b in zip(edges, edges[1:]):
            value = self._block(prints, a, b)
            order = np.argsort(value, kind="stable")
            self.blocks.append((a, b, order, np.searchsorted(value[order], np.arange((1 << (b - a)) + 1))))

    @staticmethod
    def _block(prints: np.ndarray, a: int, b: int) -> np.ndarray:
        return ((prints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)).astype(np.int64)

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``prints``, item) within the radius."""
        turn = PAIRS // len(self.prints) + 1
        pairs = np.concatenate([np.zeros(0, np.int64), *(
            self._near(prints[start:start + turn]) + start * len(self.prints) for start in range(0, len(prints), turn))])
        return pairs // len(self.prints), pairs % len(self.prints)

    def _near(self, prints: np.ndarray) -> np.ndarray:
        found = []
        for a, b, order, bounds in self.blocks:
            value = self._block(prints, a, b)
            sizes = bounds[value + 1] - bounds[value]
            query = np.repeat(np.arange(len(prints)), sizes)
            at = np.arange(sizes.sum()) + np.repeat(bounds[value] - (np.cumsum(sizes) - sizes), sizes)
            item = order[at]
            close = np.bitwise_count(prints[query] ^ self.prints[item]) <= self.radius
            found.append(query[close] * len(self.prints) + item[close])
        return np.unique(np.concatenate(found))


def _plain(hashes: np.ndarray) -> np.ndarray:
    """The same weight for every shingle."""
    return np.ones(len(hashes))


class ItemSet:
    """Benchmark items with shingle weights, and an index of fingerprints for each length of item."""

    def __init__(self, ids: list, items: list[np.ndarray], shared: np.ndarray, counts: np.ndarray,
                 n: int, similarity: float, radius: int, common: int):
        self.ids, self.items, self.n, self.similarity = ids, items, n, similarity
        self.known, at = np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(s) for s in self.items)]),
                                   return_inverse=True)
        # A shingle that many items share says little about any of them.
        order = np.argsort(shared)
        self.shared, self.weight = shared[order], 1 / np.sqrt(counts[order])
        self.common = shared[counts >= common]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[self.known & np.uint64((1 << 22) - 1)] = True
        self.lengths = np.array([len(s) for s in self.items], np.int64)
        owner = np.repeat(np.arange(len(self.items)), [len(np.unique(s)) for s in self.items])
        pairs = np.unique(at * (int(self.lengths.max(initial=0)) + 1) + self.lengths[owner])
        self.sizes_of, self.size = np.divmod(pairs, int(self.lengths.max(initial=0)) + 1)
        # Without shared shingles, plain and weighted fingerprints are the same.
        self.weighings = [_plain, self.weigh] if len(shared) else [_plain]
        # A window only meets items of its own length.
        self.of_length = {int(n): np.flatnonzero(self.lengths == n) for n in np.unique(self.lengths)}
        self.indexes = {length: self._indexes(own, length, radius) for length, own in self.of_length.items()}

    def _indexes(self, own: np.ndarray, length: int, radius: int) -> list[HammingIndex]:
        flat, ends = np.concatenate([self.items[i] for i in own]), np.arange(1, len(own) + 1) * length
        return [HammingIndex(simhash(flat, weigh(flat), ends - length, ends), radius) for weigh in self.weighings]

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Weights of shingles; one that no two items share counts in full."""
        at = np.minimum(np.searchsorted(self.shared, hashes), len(self.shared) - 1)
        return np.where(self.shared[at] == hashes, self.weight[at], 1.0)

    def _similarity(self, window: np.ndarray, item: np.ndarray) -> float:
        """Jaccard similarity of two bags of shingles, plain or weighted, whichever is larger.

        It is 0 if the window holds nothing of the item but text common to many items.
        """
        a, na = np.unique(window, return_counts=True)
        b, nb = np.unique(item, return_counts=True)
        _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
        if len(self.common):
            special = ~np.isin(b, self.common)
            if special.any() and not special[j].any():
                return 0.0
        found = []
        for weigh in self.weighings:
            wa, wb = weigh(a), weigh(b)
            both = (np.minimum(na[i], nb[j]) * wa[i]).sum()
            found.append(both / ((na * wa).sum() + (nb * wb).sum() - both))
        return max(found)

    def search(self, hashes: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Best match of every item in one text's shingles: item, first and last word, similarity."""
        hit = np.flatnonzero(self.filter[hashes & np.uint64((1 << 22) - 1)])
        at = np.minimum(np.searchsorted(self.known, hashes[hit]), len(self.known) - 1)
        same = self.known[at] == hashes[hit]
        hit, at = hit[same], at[same]
        if not len(hit):
            return []
        # A window can only reach the similarity if it shares a shingle with an
        # item of its size; so windows start where such a shingle is inside.
        a, b = np.searchsorted(self.sizes_of, at), np.searchsorted(self.sizes_of, at, "right")
        place = np.repeat(hit, b - a)
        size = self.size[np.arange((b - a).sum()) + np.repeat(a - (np.cumsum(b - a) - (b - a)), b - a)]
        best: dict[int, tuple[float, int, int]] = {}
        weights = [weigh(hashes) for weigh in self.weighings]
        for length in np.unique(size):
            own = place[size == length]
            cover = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(cover, np.maximum(own - length + 1, 0), 1)
            np.add.at(cover, own + 1, -1)
            start = np.flatnonzero(np.cumsum(cover)[:-1])
            end = np.minimum(start + length, len(hashes))
            # Shingles of any item in the window bound what the similarity can be.
            common = np.zeros(len(hashes) + 1)
            np.add.at(common, hit + 1, 1.0)
            common = np.cumsum(common)
            enough = common[end] - common[start] >= self.similarity / 2 * length
            start, end = start[enough], end[enough]
            if not len(start):
                continue
            own = self.of_length[int(length)]
            near = [index.near(simhash(hashes, weight, start, end))
                    for index, weight in zip(self.indexes[int(length)], weights)]
            query, item = np.divmod(np.unique(np.concatenate([q * len(own) + i for q, i in near])), len(own))
            for q, i in zip(query, own[item]):
                s = self._similarity(hashes[start[q]:end[q]], self.items[i])
                if s >= self.similarity and s > best.get(i, (0,))[0]:
                    best[i] = (s, int(start[q]), int(end[q]) + self.n - 1)
        return [(i, a, b, s) for i, (s, a, b) in sorted(best.items())]


def item_matches(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text", shingle: int = 5,
                 similarity: float = 0.8, radius: int = 20, common: int = 10, block_bytes: int = 32_000_000) -> DataFrame:
    """All passages of documents that resemble a benchmark item.

    A passage is a window of as many words as the item has. Fingerprints within
    ``radius`` bits lead to candidates, and a similarity of word shingles of
    ``similarity`` or more confirms them. It is taken twice, plain and with less
    weight on shingles that many items share, and the larger one counts: so
    neither a change in a common prompt nor one around an item's own words hides
    a copy. A shingle of ``common`` or more items is taken as such a prompt: a passage
    that shares nothing else with an item is no copy of it, unless the item has
    nothing else. The items are the query set: they are taken in blocks of about
    ``block_bytes`` of text, and every block reads all documents. The weights are
    counted over all items, so each block is sent with all shared shingles.

    Items and documents of fewer than ``shingle`` words, or NULL, match nothing.
    Repeated items are reported once, under one of their ids. Other columns are
    ignored; rows that repeat a document id are searched one by one. Returns doc_id, item_id, first_word, last_word (exclusive),
    similarity: the best match of each item in each document.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(item_id_col).cast("long").alias("item_id"),
                        F.col(item_text_col).cast("string").alias("text")).where("text IS NOT NULL")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(total // block_bytes) + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, first_word int, last_word int, similarity double"
    # Equal items are one item, whatever their case and white space.
    distinct = stored(rows.mapInArrow(_item_shingles(shingle), "item_id long, shingles array<long>")
                      .groupBy("shingles").agg(F.min("item_id").alias("item_id")), "benchmark-items")
    shared = (distinct.select(F.explode(F.array_distinct("shingles")).alias("shingle"))
              .groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").toArrow())
    hashes, counts = shared.column(0).to_numpy().view(np.uint64), shared.column(1).to_numpy()
    found = None
    for block in range(blocks):
        part = distinct.where(F.pmod(F.xxhash64("shingles"), F.lit(blocks)) == block).toArrow().sort_by("item_id")
        own = [s.values.to_numpy().view(np.uint64) for s in part.column("shingles")]
        known = ItemSet(part.column("item_id").to_pylist(), own, hashes, counts, shingle, similarity, radius, common)
        matches = (texts.mapInArrow(_searcher(spark.sparkContext.broadcast(known)), schema)
                   if known.items else spark.createDataFrame([], schema))
        found = matches if found is None else found.unionByName(matches)
    return found


def _item_shingles(n: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_blocks(batch.column(1)):
                hashes, _, _, ranges = words(data, bounds)
                flat, edges = shingles(hashes, ranges, n)
                whole = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(flat.view(np.int64)))
                long = pa.array(np.diff(ranges) >= n)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(whole)).filter(long), whole.filter(long)],
                                                 names=["item_id", "shingles"])
    return cut


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for row, data, bounds in text_blocks(batch.column(1)):
                hashes, _, _, ranges = words(data, bounds)
                flat, edges = shingles(hashes, ranges, known.n)
                some = known.filter[flat & np.uint64((1 << 22) - 1)]
                hits = np.concatenate([[0], np.cumsum(some)])
                out = [(ids[row + i], known.ids[item], a, b, s)
                       for i in np.flatnonzero(hits[edges[1:]] > hits[edges[:-1]])
                       if ranges[i + 1] - ranges[i] >= known.n
                       for item, a, b, s in known.search(flat[edges[i]:edges[i + 1]])]
                if out:
                    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), types)],
                        names=["doc_id", "item_id", "first_word", "last_word", "similarity"])
    return search


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return item_matches(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
