"""Audit of sources: how far each one's use of words differs from the others of its language."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored

#: Maps A-Z to a-z, keeps a-z and all bytes of non-ASCII characters, and blanks the rest.
TERM_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 400_000
#: Terms of one tree, a power of two.
LEAVES = 4096
#: Shares are whole numbers of this part of one.
UNIT = 10 ** 9
TALLY = "lang string, source string, term string, count long, docs long"
TALLY_ARROW = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()),
                         ("count", pa.int64()), ("docs", pa.int64())])


def _tally(batches):
    """Count each group's terms, and the documents that have them; a NULL term shows that the group occurs."""
    seen, uses, docs = set(), defaultdict(Counter), defaultdict(Counter)

    def counted():
        for (lang, source), terms in uses.items():
            yield pa.record_batch([[lang] * len(terms), [source] * len(terms),
                                   pa.array(list(terms), pa.binary()).cast(pa.string()), list(terms.values()),
                                   [docs[lang, source][t] for t in terms]], schema=TALLY_ARROW)
        uses.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = text.translate(TERM_BYTES).split()
            seen.add((lang, source))
            uses[lang, source].update(terms)
            docs[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from counted()
    yield from counted()
    for lang, source in seen:
        yield pa.record_batch([[lang], [source], [None], [0], [0]], schema=TALLY_ARROW)


def shares(counts, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of the counts in ``total``, in whole units; Python's integers keep them exact."""
    return np.array([1 + UNIT * (int(c) + 2) // (int(total) + 2 * int(terms)) for c in counts], np.int64)


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def hash_consed(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Segment trees over the columns of ``counts``, one for each row, in which equal subtrees are one node.

    Returns the root of each row and, from the roots' level down, the two children of
    every node. The nodes of the lowest level are the counts themselves.
    """
    nodes, levels = counts, []
    while nodes.shape[1] > 1:
        pairs, inverse = np.unique(nodes.reshape(-1, 2), axis=0, return_inverse=True)
        levels.append(pairs)
        nodes = inverse.reshape(len(nodes), -1)
    return nodes[:, 0], levels[::-1]


def price_trees(roots: tuple[int, int], levels: list[np.ndarray], leaf_price) -> int:
    """The sum of ``leaf_price`` over two trees walked side by side, each pair of nodes priced once.

    The walk goes down level by level and keeps every pair of nodes once; the prices
    of the lowest pairs are then added up along the same way.
    """
    pairs, ways = np.array([roots]), []
    for children in levels:
        below = children[pairs]  # pair, tree, side
        joint = np.concatenate([below[:, :, 0], below[:, :, 1]])
        code, width = joint[:, 0] * (joint.max() + 1) + joint[:, 1], joint.max() + 1
        code, way = np.unique(code, return_inverse=True)
        pairs = np.stack([code // width, code % width], axis=1)
        ways.append(way)
    prices = leaf_price(pairs[:, 0], pairs[:, 1])
    for way in reversed(ways):
        prices = prices[way].reshape(2, -1).sum(axis=0)
    return int(prices[0])


def _price_segment(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Prices of one segment of a language's terms between all its sources, and its terms' own."""
    groups = groups.sort_values("source", ignore_index=True)
    sources, kept = groups["source"].tolist(), int(groups["kept"].iat[0])
    if terms.empty:
        out = [(a, "pair", b, 0) for a in sources for b in sources if a != b]
        return pd.DataFrame(out, columns=["source", "part", "item", "value"]).assign(lang=key[0])
    # Rare terms lie side by side, where subtrees are alike most often.
    names = terms[["term", "lang_count"]].drop_duplicates("term").sort_values(["lang_count", "term"])
    counts = np.zeros((len(sources), 1 << (len(names) - 1).bit_length()), np.int64)
    column = pd.Series(range(len(names)), index=names["term"])
    counts[pd.Index(sources).get_indexer(terms["source"]), column[terms["term"]].to_numpy()] = terms["count"]
    values, leaves = np.unique(counts, return_inverse=True)
    leaves = leaves.reshape(counts.shape)
    padding = counts.shape[1] - len(names)  # leaves without a term hold 0 everywhere
    zero = int(np.searchsorted(values, 0))
    roots, levels = hash_consed(leaves)
    p = [shares(values, n, kept) for n in groups["total"]]
    out = []
    for a, source in enumerate(sources):
        for b, other in enumerate(sources):
            if a != b:
                price = price_trees((roots[a], roots[b]), levels, lambda i, j: gap(p[a][i], p[b][j]))
                out.append((source, "pair", other, price - padding * int(gap(p[a][zero], p[b][zero]))))
        q = shares(names["lang_count"], groups["lang_total"].iat[0], kept)
        mine = p[a][leaves[a, :len(names)]]
        above = np.flatnonzero((counts[a, :len(names)] > 0) & (mine > q))
        out += [(source, "term", term, int(value)) for term, value in
                zip(names["term"].to_numpy()[above], gap(mine[above], q[above]))]
    return pd.DataFrame(out, columns=["source", "part", "item", "value"]).assign(lang=key[0])


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare the word use of all sources of a language, and name each one's most typical terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; those in at
    least ``min_docs`` documents of a language are kept. The distance of two sources
    is the sum, over all kept terms, of the squared difference of their smoothed shares
    by their sum, in whole numbers throughout.

    Tasks count terms before they shuffle them. Each language's terms are cut into
    segments; in each, a source's counts form a segment tree, equal subtrees are shared
    within and between sources, and two trees are walked together so that a pair of
    equal nodes is priced once. A task holds one segment of one language.

    A NULL text, language or source counts as ''. A source without kept terms is
    compared like any other; a language without kept terms has distances of 0. Repeated
    rows count each time; an empty table gives no rows. Other columns are ignored.

    Returns lang, source, part, item, value, rank: part ``pair`` holds the distance to
    each other source, part ``term`` the ``top`` terms that the source uses more than
    its language, by their share of the difference.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in
                         [(lang_col, "lang"), (source_col, "source")]],
                       F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    tally = stored(rows.mapInArrow(_tally, TALLY).groupBy("lang", "source", "term")
                   .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")), "term-counts")
    common = (tally.where("term IS NOT NULL").groupBy("lang", "term")
              .agg(F.sum("docs").alias("docs"), F.sum("count").alias("lang_count"))
              .where(F.col("docs") >= min_docs).drop("docs"))
    kept = stored(tally.drop("docs").join(common, ["lang", "term"]), "common-terms")
    langs = (kept.groupBy("lang", "term").agg(F.sum("count").alias("count"))
             .groupBy("lang").agg(F.count("*").alias("kept"), F.sum("count").alias("lang_total")))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(tally.where("term IS NULL").select("lang", "source").join(totals, ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0)
                    .withColumn("segments", F.floor(F.col("kept") / LEAVES).cast("int") + 1), "source-totals")
    segments = groups.withColumn("segment", F.explode(F.sequence(F.lit(0), F.col("segments") - 1)))
    terms = (kept.join(groups.select("lang", F.col("segments").alias("pieces")).distinct(), "lang")
             .withColumn("segment", F.pmod(F.xxhash64("term"), F.col("pieces")).cast("int")).drop("pieces"))
    priced = (terms.groupBy("lang", "segment").cogroup(segments.groupBy("lang", "segment"))
              .applyInPandas(_price_segment, "lang string, source string, part string, item string, value long"))
    summed = priced.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (summed.withColumn("rank", F.row_number().over(order).cast("int"))
            .where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the documents table."""
    return source_divergence(documents(spark, data_dir))
