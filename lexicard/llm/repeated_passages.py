"""Remove every byte that lies in a long passage which also occurs elsewhere.

Suffixes are indexed by the fingerprint of their first 200 bytes, in a family of
sorted arrays whose sizes grow geometrically. A new batch of documents gets its own
array, is merged against the existing ones to find long matches, and arrays of equal
rank are then merged into one of the next rank.

Most suffixes never enter an array. Each 200-byte string has an anchor, its
100-byte substring with the smallest hash, and neighbouring suffixes mostly share
theirs. They form a run, which is kept as one row: there is about one for 50 bytes
of text. Equal strings have equal anchors. So a run whose anchor occurs once is
not repeated, and runs that are equal as a whole are compared as a whole. Only
where an anchor lies in different runs, as at the ends of a shared passage, one run
of each kind is taken apart into its suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, join_few, stored
from lexicard.llm.words import prefix_hash, span_hash, text_blocks

#: Bits of the filter of repeated anchors; its 32 MB go to every task. A fuller
#: filter lets more runs through but never changes the result.
FILTER_BITS = 1 << 28

#: What tells suffixes apart: the hash of the anchor and that of the first bytes.
SUFFIX = ["anchor", "print"]


def sliding_min(x: np.ndarray, w: int) -> np.ndarray:
    """Minimum of each run of ``w`` values, from running minima of blocks."""
    n = len(x)
    padded = np.full(-(-n // w) * w, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = x
    blocks = padded.reshape(-1, w)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - w + 1], left[w - 1:n])


def _runs(prefix: np.ndarray, start: int, end: int, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring suffixes of one text with the same anchor: its hash, the
    fingerprint of all bytes that the run covers, first suffix and number of suffixes."""
    half = length // 2
    at = np.arange(start, end - half + 1)
    hashes = span_hash(prefix, at, at + half)
    # The upper half of a hash ranks it; the place behind it settles ties and is read off.
    ranked = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(at), dtype=np.uint64)
    place = (sliding_min(ranked, length - half + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(place[1:] != place[:-1]) + 1)
    size = np.diff(np.append(first, len(place)))
    return hashes[place[first]], span_hash(prefix, start + first, start + first + size - 1 + length), first, size


def _repeated_anchors(texts: DataFrame, length: int) -> np.ndarray:
    """Bits of the anchors that occur at two places or more."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                prefix = prefix_hash(data)
                found = [_runs(prefix, a, b, length)[0] for a, b in zip(bounds, bounds[1:]) if b - a >= length]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["anchor"])

    cell = F.col("anchor").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    rows = (texts.select("text").mapInArrow(emit, "anchor long").groupBy("anchor").agg(F.count("*").alias("n"))
            .where("n > 1").select(cell.alias("cell"))
            .groupBy(F.bitmap_bucket_number("cell").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits")))
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for r in rows.toLocalIterator():
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return bits.ravel()


class SuffixFamily:
    """Sorted arrays of suffix fingerprints, at most one of each rank after an addition."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame, last: bool = False) -> DataFrame:
        """Index a batch; returns the suffixes found to occur again by it.

        The ``last`` batch is only looked up, as nothing will be compared with it.
        """
        own = suffixes.groupBy(*SUFFIX).agg(F.count("*").alias("n"))
        if not last or self.levels:
            own = stored(own.sortWithinPartitions(*SUFFIX), "suffixes")
        again = own.where("n > 1").select(*SUFFIX)
        for _, level in self.levels:
            again = again.unionByName(own.select(*SUFFIX).join(level.select(*SUFFIX), SUFFIX))
        again = stored(again.distinct() if self.levels else again, "matches")
        if last:
            return again
        rank = 0
        while self.levels and self.levels[-1][0] == rank:
            _, other = self.levels.pop()
            own = stored(own.unionByName(other).groupBy(*SUFFIX).agg(F.sum("n").alias("n"))
                         .sortWithinPartitions(*SUFFIX), "suffixes")
            rank += 1
        self.levels.append((rank, own))
        return again


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                   batch_suffixes: int = 1 << 26) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, matches stay within one document, and occurrences that
    overlap count. All strings are judged on the input, so every copy of a passage
    goes. A NULL text is empty. Rows that repeat an id are documents of their own,
    so their equal texts repeat each other. Other columns are ignored. About
    ``batch_suffixes`` suffixes enter the index together. Returns
    doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256, kept
    (the bytes that are left).
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_anchors(texts, length))

    def repeated_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for part in parts:
            rows = part.column(0).to_numpy()
            for row, data, bounds in text_blocks(part.column(1)):
                prefix, found = prefix_hash(data), []
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    if b - a >= length:
                        anchor, content, first, size = _runs(prefix, a, b, length)
                        cell = (anchor & np.uint64(FILTER_BITS - 1)).astype(np.int64)
                        on = np.flatnonzero(bits[cell >> 3] >> (cell & 7) & 1)
                        found.append((anchor[on].view(np.int64), content[on].view(np.int64), np.full(len(on), rows[row + i]),
                                      first[on].astype(np.int32), size[on].astype(np.int32)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     names=["anchor", "content", "row", "first", "size"])

    def suffixes(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for text, runs in zip(part.column(0), part.column(1)):
                prefix = prefix_hash(np.frombuffer(text.as_py().encode(), np.uint8))
                anchor, content, first, size, times = (runs.values.field(c).to_numpy() for c in range(5))
                # A long text is taken apart in steps, so that its suffixes never are in memory together.
                for low in range(0, len(first), 10_000):
                    n = size[low:low + 10_000]
                    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    at = np.repeat(first[low:low + 10_000], n) + offset
                    # What a repeated run covers goes anyway; its suffixes only have to be met.
                    offset[np.repeat(times[low:low + 10_000] > 1, n)] = -1
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(span_hash(prefix, at, at + length).view(np.int64)),
                         pa.array(np.repeat(anchor[low:low + 10_000], n)), pa.array(np.repeat(content[low:low + 10_000], n)),
                         pa.array(offset.astype(np.int32))], names=["print", "anchor", "content", "offset"])

    run = ["anchor", "content"]
    runs = stored(texts.select("row", "text").mapInArrow(
        repeated_runs, "anchor long, content long, row long, first int, size int"), "runs")
    kinds = stored(runs.groupBy(*run).agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "size")).alias("one")),
                   "run-kinds")
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    apart = (kinds.join(mixed, "anchor").groupBy(F.col("one.row").alias("row"))
             .agg(F.collect_list(F.struct("anchor", "content", "one.first", "one.size", "n")).alias("runs")))
    found = stored(texts.join(apart, "row").select("text", "runs")
                   .mapInArrow(suffixes, "print long, anchor long, content long, offset int"), "run-suffixes")
    family, again, batches = SuffixFamily(), None, found.count() // batch_suffixes + 1
    for batch in range(batches):
        new = family.add(found.where(F.pmod(F.xxhash64("content"), F.lit(batches)) == batch), batch == batches - 1)
        again = new if again is None else again.unionByName(new)
    # A run is shorter than a string, so what its repeated strings cover has no gap.
    again = again.distinct() if batches > 1 else again
    partly = (found.where("offset >= 0").join(again, SUFFIX).groupBy(*run)
              .agg(F.min("offset").alias("low"), F.max("offset").alias("high")))
    wholly = kinds.where("n > 1").select(*run, F.lit(0).alias("low"), (F.col("one.size") - 1).alias("high"))
    spans = stored(runs.join(wholly.unionByName(partly), run).groupBy("row").agg(F.collect_list(F.struct(
        (F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end")))
        .alias("spans")), "repeats")

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            out = []
            for doc, text, at in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if at.is_valid:
                    np.add.at(change, at.values.field(0).to_numpy(), 1)
                    np.add.at(change, at.values.field(1).to_numpy(), -1)
                gone = np.cumsum(change)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((doc, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            if out:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return (join_few(texts, spans, "row").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated passages, as counts and a digest."""
    return remove_repeats(documents(spark, data_dir)).drop("kept")
