"""Sharding, hard negatives and the source audit on small rows that each test builds, against plain Python."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexicard.llm.divergence import source_divergence
from lexicard.llm.hard_negatives import exact_scores, hard_negatives
from lexicard.llm.sharding import balanced_shards

RNG = np.random.default_rng(11)
#: Extra columns have names that the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, link int, count string, shard string, term int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, i, "x", "y", 3) for i, (t, lang, source) in enumerate(rows)], SCHEMA)


def shard_rows(spark, texts):
    docs = frame(spark, [(t, "en", "s") for t in texts])
    rows = balanced_shards(docs, F.coalesce(F.col("text"), F.lit(""))).collect()
    counts = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert max(counts.values(), default=0) - min((counts[k] for k in range(8)), default=0) <= 1
    for k in range(8):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(counts[k]))
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    where = defaultdict(Counter)
    for r in rows:
        where[texts[r.doc_id] or ""][r.shard] += 1
    return where


# Without single documents, shards are full from the start and only swaps are left, which strand some pairs.
@pytest.mark.parametrize("copies, singles, whole", [([2] * 60 + [3] * 30 + [9] * 6, 300, 1), ([2] * 100, 0, 0.8),
                                                    ([400, 2, 2, 5, 30], 500, 1)])
def test_shards_keep_copies_together(spark, copies, singles, whole):
    texts = [f"group {g}" for g, n in enumerate(copies) for _ in range(n)] + [f"single {i}" for i in range(singles)]
    where = shard_rows(spark, [texts[i] for i in RNG.permutation(len(texts))])
    small = [w for text, w in where.items() if 1 < sum(w.values()) < len(texts) // 16]
    assert sum(len(w) == 1 for w in small) >= whole * len(small)
    for w in where.values():  # a group larger than a shard fills few of them
        assert len(w) <= sum(w.values()) // (len(texts) // 8) + 2


def test_shards_of_odd_rows(spark):
    shard_rows(spark, [None, "", "", "é́ 日本 😀", "a", "a", "x" * 300_000, "x" * 300_000])
    shard_rows(spark, ["a", None])
    shard_rows(spark, [])


def test_scores_are_exact():
    for high, dims in [(3, 1), (256, 64), (1000, 700), (2 ** 20, 5)]:
        a, b = RNG.integers(-high, high, (7, dims)), RNG.integers(-high, high, (9, dims))
        assert (exact_scores(a.astype(float), b.astype(float)) == a @ b.T).all()


def brute_negatives(rows):
    rows = [(i, np.floor(256 * np.array(v)), l) for i, v, l in rows
            if l is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    for i, v, l in rows:
        if i % 5:
            continue
        scored = sorted((-int(v @ w), j, m) for j, w, m in rows if j != i)
        for p, j, _ in [s for s in scored if s[2] == l][:5]:
            fit = [s for s in scored if s[2] != l and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            yield from ((i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(fit, 1))


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_hard_negatives(spark, block_rows):
    rows = [(i, [float(x) for x in np.round(RNG.normal(size=6), 1) + (i % 3)], i % 4) for i in range(150)]
    rows += [(i, [1.0] * 6, i % 2) for i in range(150, 190)]  # ties
    rows += [(200, None, 1), (205, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1), (210, [float("nan")] * 6, 0),
             (215, [float("inf")] * 6, 0), (220, [1.0] * 6, None), (225, [0.0] * 6, 9)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, label int, id int, anchor string")
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], l) for i, v, l in rows]
    got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 5 == 0, block_rows=block_rows).collect())
    assert got == sorted(brute_negatives(rows)) and got


def test_hard_negatives_in_many_tasks(spark):
    """Blocks meet whichever tasks the shuffle deals them to."""
    rows = [(i, [float(x) for x in RNG.integers(-9, 10, size=6)], i % 4) for i in range(200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = sorted(tuple(r) for r in hard_negatives(df, F.col("vec_id") % 5 == 0, block_rows=15).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == sorted(brute_negatives(rows)) and got


def test_hard_negatives_of_odd_rows(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(df, F.lit(True)).count() == 0
    df = spark.createDataFrame([(1, [1.0], 1), (1, [1.0], 1), (2, [1.0, 5.0], 1), (3, [0.9], 2), (4, [], 2)], df.schema)
    rows = hard_negatives(df, F.lit(True)).collect()
    assert {(r.anchor_id, r.positive_id, r.negative_id) for r in rows} >= {(1, 2, 3)}
    assert len(rows) == len(set(rows))


def brute_audit(docs):
    found, used, in_docs = [], defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang in in_docs.keys() | {k[0] for k in used}:
        kept = [t for t, n in in_docs[lang].items() if n >= 10]
        groups = {s: c for (l, s), c in used.items() if l == lang}
        whole = sum(groups.values(), Counter())
        share = lambda c, t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept))
        gap = lambda p, q: (p - q) ** 2 // (p + q)
        for s, c in groups.items():
            pairs = [(o, sum(gap(share(c, t), share(d, t)) for t in kept)) for o, d in groups.items() if o != s]
            terms = [(t, gap(share(c, t), share(whole, t))) for t in kept if c[t] and share(c, t) > share(whole, t)]
            for part, items, top in [("pair", pairs, None), ("term", terms, 10)]:
                ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:top]
                found += [(lang, s, part, i, v, rank) for rank, (i, v) in enumerate(ranked, 1)]
    return sorted(found)


def test_source_audit(spark):
    words = ["The", "the", "über", "ÜBER", "日本", "don't", "a1b", "x_y", "😀"] + [f"w{chr(97 + i)}" for i in range(26)]
    docs = [(" ".join(RNG.choice(words, 40)), ["en", "de", None][i % 3], ["s1", "s2", None, "s4"][i % 4]) for i in range(120)]
    docs += [(None, "en", "silent"), ("", "fr", "a"), ("rare words", "fr", "b"), ("the " * 100_000, "en", "s1")]
    got = sorted(tuple(r) for r in source_divergence(frame(spark, docs)).collect())
    assert got == brute_audit(docs)
    assert source_divergence(frame(spark, [])).count() == 0
