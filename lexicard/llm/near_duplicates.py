"""Near duplicates: a Jaccard join of word shingles with adaptive multi-match prefixes.

The shingles of every document are put into one global order, rare ones first.
If two sets are similar enough, their prefixes must share a shingle; prefixes that
are k - 1 shingles longer must share k. Each document picks the k that its
candidates are estimated to cost least with.

Only groups of linked documents are wanted, so most pairs never arise. Equal sets
are one node. First every document is compared with one pivot for each prefix
shingle, the most typical document that has it, which joins families of copies in
linear work. Then only pairs that lie
in different groups so far are compared, which finds every link that still matters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored
from lexicard.llm.words import mix, shingles, text_blocks, words
from lexicard.operators.few import may_match
from lexicard.operators.graph import connected_components

#: Numbers of prefix matches to choose from.
MATCHES = np.array([1, 2, 3, 4, 6, 8])
#: What the comparison of one candidate costs, in prefix entries read.
COMPARE_COST = 30.0
#: Other documents expected to hold a shingle that isn't known as frequent.
RARE = 0.3
_SECOND = np.uint64(0xD6E8FEB86659FD93)
#: Numbers of 64 bits that sum up a set: each bit is the parity of the shingles that fall on it.
PARITY = ["parity0", "parity1", "parity2", "parity3"]


def _sets(texts: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Distinct shingles of each text of a block, by hash: first row, shingles, ranges."""
    for row, data, bounds in text_blocks(texts):
        hashes, _, _, ranges = words(data, bounds)
        flat, edges = shingles(hashes, ranges, n)
        owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        order = np.lexsort((flat, owner))
        flat, owner = flat[order], owner[order]
        new = np.ones(len(flat), bool)
        new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
        yield row, flat[new], np.searchsorted(owner[new], np.arange(len(edges)))


def frequent_shingles(docs: DataFrame, n: int, most: int = 1 << 17, least: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles with their approximate document counts, sorted by hash.

    Every task counts all its texts, in parts of a few million shingles, and
    passes on what it met ``least`` times. The list only sets the order of
    shingles: any order gives the same links, this one with fewer candidates.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One buffer, sorted in place: counting all kinds at once would take several times its memory.
        held, size = np.empty(1 << 22, np.uint64), 0

        def passed() -> pa.RecordBatch:
            met = held[:size]
            met.sort()
            last = met[least - 1:]
            found = np.unique(last[last == met[:len(last)]])
            times = np.searchsorted(met, found, "right") - np.searchsorted(met, found)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times.astype(np.int64))],
                                              names=["shingle", "docs"])

        for batch in batches:
            for _, flat, _ in _sets(batch.column(0), n):
                while len(flat):
                    if size == len(held):
                        yield passed()
                        size = 0
                    part, flat = flat[:len(held) - size], flat[len(held) - size:]
                    held[size:size + len(part)] = part
                    size += len(part)
        yield passed()

    rows = (docs.select("text").mapInArrow(count, "shingle long, docs long")
            .groupBy("shingle").agg(F.sum("docs").alias("docs"))
            .orderBy(F.desc("docs"), "shingle").limit(most).toArrow())
    found = rows.column(0).to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], rows.column(1).to_numpy()[order].astype(np.float64)


def _signatures(docs: DataFrame, n: int, percent: int, frequent) -> DataFrame:
    """Per document: set size, a 128-bit print of the set, matches needed, and the prefix.

    ``common`` says how frequent the prefix's shingles are. In a family of edited copies
    it is highest for the text that they all derive from.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = frequent.value
        maybe = np.zeros(1 << 22, bool)
        maybe[known & np.uint64(len(maybe) - 1)] = True
        for batch in batches:
            for row, flat, edges in _sets(batch.column(1), n):
                cost = np.full(len(flat), RARE)
                at = np.flatnonzero(maybe[flat & np.uint64(len(maybe) - 1)])
                if len(known) and len(at):
                    place = np.minimum(np.searchsorted(known, flat[at]), len(known) - 1)
                    cost[at] = np.where(known[place] == flat[at], times[place], RARE)
                sizes = np.diff(edges)
                order = np.lexsort((flat, cost, np.repeat(np.arange(len(sizes)), sizes)))
                one = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat))])
                two = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat ^ _SECOND))])
                parity = []
                for i in range(len(PARITY)):
                    bit = np.where(flat >> np.uint64(6) & np.uint64(3) == i, np.uint64(1) << (flat & np.uint64(63)), np.uint64(0))
                    so_far = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(bit)])
                    parity.append(pa.array((so_far[edges[1:]] ^ so_far[edges[:-1]]).view(np.int64)))
                flat, cost = flat[order], np.concatenate([[0.0], np.cumsum(cost[order])])
                # A similar set shares at least this many shingles with the whole set.
                shared = -(-percent * sizes // 100)
                needs, common, prefixes = np.ones(len(sizes), np.int32), np.zeros(len(sizes), np.float32), []
                for i, (a, size, least) in enumerate(zip(edges, sizes, shared)):
                    end = 0
                    if size:
                        matches = MATCHES[MATCHES <= least]
                        read = cost[a + size - least + matches] - cost[a]
                        pick = int(np.argmin(read + COMPARE_COST * read / matches ** 2))
                        needs[i], end, common[i] = matches[pick], size - least + matches[pick], read[pick]
                    prefixes.append(flat[a:a + end])
                offsets = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.uint64), *prefixes]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sizes)), pa.array(sizes.astype(np.int64)),
                     pa.array((one[edges[1:]] - one[edges[:-1]]).view(np.int64)),
                     pa.array((two[edges[1:]] - two[edges[:-1]]).view(np.int64)),
                     pa.array(needs), pa.array(common), *parity,
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))],
                    names=["doc_id", "size", "print1", "print2", "need", "common", *PARITY, "prefix"])

    return docs.mapInArrow(sign, "doc_id long, size long, print1 long, print2 long, need int, common float, "
                                 + "".join(f"{p} long, " for p in PARITY) + "prefix array<long>")


def _sets_of(docs: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """Shingle sets of the documents named in ``ids``.

    Texts of other documents neither move nor reach Python, but for the few that a
    bit filter of the ids lets through; a join then makes it exact.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, flat, edges in _sets(batch.column(1), n):
                values = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(flat.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(values)), values],
                                                 names=["id", "shingles"])

    named = may_match(docs.select(F.col("doc_id").alias("id"), "text"), ids, "id", "named").where("named")
    return named.select("id", "text").mapInArrow(make, "id long, shingles array<long>").join(ids.distinct(), "id", "left_semi")


def _links(docs: DataFrame, pairs: DataFrame, n: int, percent: int, name: str) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough, by their exact similarity."""
    pairs = stored(pairs.select("a", "b"), f"{name}-pairs")
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    sets = stored(_sets_of(docs, ids, n), f"{name}-sets")
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb")), "b"))
    common = F.size(F.array_intersect("sa", "sb"))
    return stored(both.select("a", "b", common.alias("common"),
                              (F.size("sa") + F.size("sb")).alias("total"))
                  .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
                  .select("a", "b").distinct(), f"{name}-links")


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    nodes = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return connected_components(nodes, edges)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    Two documents link when 100 * intersection >= ``percent`` * union of their
    sets of distinct ``shingle``-word shingles. A text of fewer words is one
    shingle; one that is NULL or has no words links with nothing.

    Rows that share an id share its group; a row with a NULL id takes the group
    of the documents with the same set, if there are any. Other columns are
    ignored. Returns doc_id, n_shingles, component_id: the smallest id of the group.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, shingle))
    signed = stored(_signatures(docs, shingle, percent, frequent), "near-signatures")
    same = ["size", "print1", "print2"]
    nodes = stored(signed.where("size > 0 AND doc_id IS NOT NULL").groupBy(*same)
                   .agg(F.min(F.struct("doc_id", "need", "common", *PARITY, "prefix")).alias("first"))
                   .select(*same, F.col("first.doc_id").alias("id"),
                           *[f"first.{c}" for c in ("need", "common", *PARITY, "prefix")]), "near-nodes")
    entries = nodes.select("id", "common", F.posexplode("prefix").alias("place", "token"))

    def counts(b: str) -> F.Column:
        """Whether a shared shingle can be among the first matches of two similar sets.

        Similar sets of these sizes share ``common`` shingles. So all but the first
        few must come behind a match, which leaves it little room in either set.
        """
        common = F.ceil((F.col("size") + F.col(f"size_{b}")) * percent / (100 + percent))
        room = F.least("need", f"need_{b}") - common
        return ((F.col("place") < F.col("size") + room) & (F.col(f"place_{b}") < F.col(f"size_{b}") + room))

    def alike(a: list[str], b: list[str]) -> F.Column:
        """Whether two sets can be similar: each bit that differs stands for a shingle that only one of them has."""
        differ = sum(F.bit_count(F.col(x).bitwiseXOR(F.col(y))) for x, y in zip(a, b))
        return differ * (100 + percent) <= (F.col("size") + F.col("size_b")) * (100 - percent)

    def candidates(matches: DataFrame) -> DataFrame:
        return (matches.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("enough").alias("enough"))
                .where("shared >= enough"))

    # Most shingles of the prefixes are in one document only and end here, so what they
    # carry is kept small: sizes come back afterwards.
    pivots = (entries.groupBy("token").agg(F.max(F.struct("common", "id")).alias("best"), F.count("*").alias("n"))
              .where("n > 1").select("token", F.col("best.id").alias("a")))
    shared = stored(entries.drop("common").join(pivots, "token").join(nodes.select("id", "size", "need"), "id"), "near-shared")
    pivot = shared.where("id = a").select("token", *[F.col(c).alias(f"{c}_a") for c in ("size", "need", "place")])
    to_pivot = (shared.where("id <> a").join(pivot, "token").where(counts("a"))
                .select("a", F.col("id").alias("b"), F.least("need", "need_a").alias("enough")))
    groups = stored(_components(_links(docs, candidates(to_pivot), shingle, percent, "pivot")), "near-groups")

    # What is left: shingles that documents of different groups share.
    columns = ["id", "size", "need", "place", "label", *PARITY]
    placed = (shared.join(groups, "id", "left").withColumn("label", F.coalesce("component", "id"))
              .select("token", "id", "size", "need", "place", "label"))
    mixed = (placed.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"))
             .where("low < high").select("token"))
    placed = stored(placed.join(mixed, "token").join(nodes.select("id", *PARITY), "id"), "near-mixed")
    larger = placed.select("token", *[F.col(c).alias(f"{c}_b") for c in columns])
    # The smaller set of a pair needs the shorter prefix: the one for sets of its own size.
    smaller = placed.where(F.col("place") < F.col("size") + F.col("need")
                           - F.ceil(F.col("size") * 2 * percent / (100 + percent)))
    across = (smaller.join(larger, "token")
              .where((F.struct("size", "id") < F.struct("size_b", "id_b")) & (F.col("label") != F.col("label_b"))
                     & counts("b") & alike(PARITY, [f"{p}_b" for p in PARITY]))
              .select(F.col("id").alias("a"), F.col("id_b").alias("b"), F.least("need", "need_b").alias("enough")))
    links = _links(docs, candidates(across), shingle, percent, "across")
    label = groups.select("id", F.col("component").alias("label"))
    between = (links.join(label.withColumnRenamed("id", "a").withColumnRenamed("label", "la"), "a", "left")
               .join(label.withColumnRenamed("id", "b").withColumnRenamed("label", "lb"), "b", "left")
               .select(F.coalesce("la", "a").alias("a"), F.coalesce("lb", "b").alias("b")))
    merged = _components(between).select(F.col("id").alias("label"), F.col("component").alias("merged"))
    final = (nodes.select(*same, "id").join(groups, "id", "left")
             .withColumn("label", F.coalesce("component", "id")).join(merged, "label", "left")
             .select(*same, F.coalesce("merged", "label").alias("component_id")))
    return (signed.select("doc_id", *same).join(final, same, "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by four-word shingles at 85 percent."""
    return near_duplicates(documents(spark, data_dir), shingle=4, percent=85)
