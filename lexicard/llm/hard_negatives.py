"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives."""

from __future__ import annotations

from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexicard.llm.corpus import stored

#: Components that one float32 product adds up.
SPAN = 256
#: Anchors scored at once, which bounds a task's memory.
STRIP = 256
NONE = np.iinfo(np.int64).min


def _moduli(terms: int, bound: int) -> list[int]:
    """Primes with a product over 2 * ``bound``, small enough for exact float32 sums of ``terms`` products."""
    found, product = [], 1
    for p in range(2 * isqrt((2 ** 24 - 1) // terms) + 1, 1, -1):
        if product > 2 * bound:
            break
        if all(p % q for q in range(2, isqrt(p) + 1)):
            found.append(p)
            product *= p
    return found


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of the rows of two matrices of whole numbers, exactly.

    The matrices are multiplied modulo several small primes in float32, where every
    sum stays below 2**24 and so is exact. The remainders then give the signed score.
    Components that one side lacks count as 0.
    """
    terms = min(a.shape[1], b.shape[1])
    a, b = a[:, :terms], b[:, :terms]
    bound = terms * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if bound >= 2 ** 53:
        raise ValueError(f"scores of up to {bound} can't be told apart exactly; scale the vectors down")
    total, product = np.zeros((len(a), len(b)), np.int64), 1
    for p in _moduli(min(terms, SPAN) or 1, bound):
        left, right = ((np.mod(m + p // 2, p) - p // 2).astype(np.float32) for m in (a, b))
        rest = sum((left[:, i:i + SPAN] @ right[:, i:i + SPAN].T).astype(np.int64) for i in range(0, terms, SPAN))
        total += product * ((rest - total) % p * pow(product, -1, p) % p)
        product *= p
    return np.where(total > product // 2, total - product, total)


def _best(scores: np.ndarray, wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's ``k`` highest wanted scores; ties go to the first column."""
    left, every = np.where(wanted, scores, NONE), np.arange(len(scores))
    rows, columns = [], []
    for _ in range(min(k, scores.shape[1])):
        at = left.argmax(axis=1)
        some = left[every, at] > NONE
        rows.append(every[some])
        columns.append(at[some])
        left[every, at] = NONE
    return np.concatenate([[], *rows]).astype(int), np.concatenate([[], *columns]).astype(int)


def _matrix(vectors: pd.Series, scale: int) -> np.ndarray:
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return np.floor(out * scale)


def _meet(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], score, schema: str) -> DataFrame:
    """Apply ``score`` to every block of anchors with every block of rows."""
    # Block numbers have one type on both sides: the shuffle deals equal values of different types to different tasks.
    near, far = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in blocks)
    a = anchors.withColumn("near", near).withColumn("far", F.explode(F.sequence(F.lit(0), F.lit(blocks[1] - 1))))
    b = rows.withColumn("far", far).withColumn("near", F.explode(F.sequence(F.lit(0), F.lit(blocks[0] - 1))))

    def pair(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return score(a, b) if len(a) and len(b) else pd.DataFrame()

    return a.groupBy("near", "far").cogroup(b.groupBy("near", "far")).applyInPandas(pair, schema)


def _first(df: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """The ``k`` highest scores of each key as ``rank`` 1, 2, ...; ties go to the smaller id."""
    by = Window.partitionBy(*keys).orderBy(F.desc(score), other)
    return df.withColumn("rank", F.row_number().over(by)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label", block_rows: int = 8192) -> DataFrame:
    """For each anchor and positive, the highest-scoring rows of other labels in a window below the positive.

    Anchors are the rows for which ``anchor`` holds. A score is the inner product of
    the components, each scaled and rounded down. Positives are the anchor's
    ``positives`` highest-scoring other rows of its label; negatives are the
    ``negatives`` highest with a score of ``window`` per cent of the positive's. Ties
    go to the smaller id.

    Blocks of anchors meet blocks of rows, twice: for the positives, where only
    products within a label are computed, then for the negatives. Each pair of blocks
    returns only what can still be among the first, so no label or common vector
    loads one task.

    Rows with a NULL id, label or vector, or with a NULL or non-finite component, take
    no part. Shorter vectors are filled up with 0. Of rows that repeat an id, the one
    with the smallest label, then vector, counts. An anchor without positives, or
    without negatives in the window, gives no row, nor does an empty table. Scores
    that may reach 2**53 raise an error.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    finite = ~F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = (vectors.withColumn("anchor", F.coalesce(anchor, F.lit(False)))
            .where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
            .groupBy(F.col(id_col).cast("long").alias("id"))
            .agg(F.min(F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), "anchor")).alias("row"))
            .select("id", "row.*"))
    rows = stored(rows, "vectors")
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")
    blocks = anchors.count() // block_rows + 1, rows.count() // block_rows + 1

    def score_label(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        b = b.sort_values("id")
        same = dict(list(b.groupby("label")))
        for label, some in a.groupby("label"):
            if label not in same:
                continue
            ids, matrix = same[label]["id"].to_numpy(), _matrix(same[label]["vector"], scale)
            for i in range(0, len(some), STRIP):
                strip = some.iloc[i:i + STRIP]
                own, scores = strip["id"].to_numpy(), exact_scores(_matrix(strip["vector"], scale), matrix)
                r, c = _best(scores, own[:, None] != ids, positives)
                found.append(pd.DataFrame({"anchor_id": own[r], "positive_id": ids[c], "positive_score": scores[r, c]}))
        return pd.concat(found)

    def score_window(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        found = [pd.DataFrame({name: [] for name in names}, dtype="int64")]
        b = b.sort_values("id")
        ids, labels, matrix = b["id"].to_numpy(), b["label"].to_numpy(), _matrix(b["vector"], scale)
        for i in range(0, len(a), STRIP):
            strip = a.iloc[i:i + STRIP]
            scores = exact_scores(_matrix(strip["vector"], scale), matrix)
            other = strip["label"].to_numpy()[:, None] != labels
            for k in range(strip["positives"].map(len).max()):
                has = np.flatnonzero(strip["positives"].map(len) > k)
                near = np.array([strip["positives"].iat[j][k] for j in has])
                level = np.array([strip["scores"].iat[j][k] for j in has])
                # Whole scores between the two shares of the positive's, rounded inwards.
                low, high = -(-window[0] * level // 100), window[1] * level // 100
                s = scores[has]
                r, c = _best(s, other[has] & (s >= low[:, None]) & (s <= high[:, None]), negatives)
                found.append(pd.DataFrame(dict(zip(names, [
                    strip["id"].to_numpy()[has][r], near[r], level[r], ids[c], s[r, c]]))))
        return pd.concat(found)

    close = _first(_meet(anchors, rows, blocks, score_label, "anchor_id long, positive_id long, positive_score long"),
                   ["anchor_id"], "positive_score", "positive_id", positives)
    close = close.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("close")).select(
        "id", F.col("close.positive_id").alias("positives"), F.col("close.positive_score").alias("scores"))
    close = stored(anchors.join(close, "id"), "positives")
    far = _meet(close, rows, blocks, score_window, "anchor_id long, positive_id long, positive_score long, "
                                                   "negative_id long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score",
        "negative_score")
