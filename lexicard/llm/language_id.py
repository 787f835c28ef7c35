"""Language identification: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents
from lexicard.llm.words import mix, text_blocks

#: Subword lengths in bytes; a word's edges count as white space.
SIZES = (2, 3, 4)
BUCKETS = 1 << 15
UNDETERMINED = "und"


def _subwords(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of a block of texts, and the text each belongs to."""
    lower = data.copy()
    lower[(data >= 65) & (data <= 90)] += 32
    lower[(data >= 9) & (data <= 13)] = 32
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    codes, owners = [], []
    for n in SIZES:
        if len(lower) < n:
            continue
        code = np.full(len(lower) - n + 1, n, np.uint64)
        for i in range(n):
            code = code * np.uint64(257) + lower[i:len(lower) - n + 1 + i]
        own = text[:len(code)]
        inside = own == text[n - 1:]
        codes.append((mix(code[inside]) % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(own[inside])
    if not codes:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(codes), np.concatenate(owners)


@dataclass
class LanguageModel:
    """Logit of each language for each subword bucket; a text takes their mean."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        buckets, text = _subwords(data, bounds)
        n = len(bounds) - 1
        count = np.maximum(np.bincount(text, minlength=n), 1)
        z = np.stack([np.bincount(text, self.logits[buckets, k], n) / count + self.bias[k]
                      for k in range(len(self.languages))], axis=1)
        return softmax(z / self.temperature)


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(samples: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 8, epochs: int = 5,
        rate: float = 0.5, seed: int = 7) -> LanguageModel | None:
    """Train by stochastic gradient descent; each sample is (language, buckets, weights).

    A tenth of the samples is set aside to calibrate: the temperature that makes
    probabilities fit them best, and the probability below which 99% of the
    right answers do not fall. Without samples there is no model.
    """
    if not samples:
        return None
    languages = sorted({s[0] for s in samples})
    index = {name: i for i, name in enumerate(languages)}
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, dimensions))
    weights = rng.normal(0, 0.1, (dimensions, len(languages)))
    bias = np.zeros(len(languages))
    order = rng.permutation(len(samples))
    aside = order[:len(order) // 10]
    train = order[len(order) // 10:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(train):
            name, buckets, share = samples[i]
            hidden = share @ vectors[buckets]
            error = softmax(hidden @ weights + bias)
            error[index[name]] -= 1
            back = weights @ error
            weights -= step * np.outer(hidden, error)
            bias -= step * 0.1 * error
            # Scaled by the number of subwords, as each has only a small share.
            vectors[buckets] -= step * np.minimum(share * 50, 1)[:, None] * back
    model = LanguageModel(languages, vectors @ weights, bias)
    if len(aside):
        z = np.stack([samples[i][2] @ model.logits[samples[i][1]] + bias for i in aside])
        truth = np.array([index[samples[i][0]] for i in aside])
        rows = np.arange(len(aside))
        loss = {t: -np.log(softmax(z / t)[rows, truth] + 1e-12).mean() for t in np.geomspace(0.25, 8, 26)}
        model.temperature = float(min(loss, key=loss.get))
        p = softmax(z / model.temperature)
        right = p.argmax(axis=1) == truth
        model.threshold = float(np.quantile(p.max(axis=1)[right], 0.01)) if right.any() else 0.0
    return model


def _features(labelled: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Subword shares of (label, text) rows, at most BUCKETS numbers for each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0)
            for row, data, bounds in text_blocks(batch.column(1)):
                buckets, text = _subwords(data, bounds)
                both, counts = np.unique(text * BUCKETS + buckets, return_counts=True)
                edges = np.searchsorted(both, np.arange(len(bounds)) * BUCKETS)
                for i, (a, b) in enumerate(zip(edges, edges[1:])):
                    found, n = both[a:b] % BUCKETS, counts[a:b]
                    if len(found):
                        yield pa.RecordBatch.from_arrays(
                            [labels.slice(row + i, 1), pa.array([found.astype(np.int32)]),
                             pa.array([(n / n.sum()).astype(np.float32)])], names=["label", "buckets", "shares"])

    rows = labelled.mapInArrow(count, "label string, buckets array<int>, shares array<float>").toArrow()
    found = [(a, np.array(b), np.array(c, float)) for a, b, c in
             zip(*(rows.column(i).to_pylist() for i in range(3)))]
    return sorted(found, key=lambda s: (s[0], len(s[1]), s[1].tobytes(), s[2].tobytes()))


def bounded_sample(rows: DataFrame, key: str, most: int, size: F.Column | None = None, most_bytes: int = 1 << 26) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of the key: the same ones in every run.

    With ``size``, a row's size in bytes, they also have about ``most_bytes`` bytes at most.
    """
    total, held = rows.agg(F.count("*"), F.lit(0) if size is None else F.sum(size)).first()
    share = min(1.0, most / max(total, 1), most_bytes / max(held or 0, 1))
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(share * 1_000_000))


def identify_languages(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "lang", most_labelled: int = 3000) -> DataFrame:
    """Predict every text's language from its subwords.

    The model learns from the rows where ``learn`` holds and the label is not
    NULL, on a sample of about ``most_labelled`` of them. ``rejected`` marks
    texts whose probability is below the calibrated threshold.

    A text that is NULL or has no letter gets ``und`` with score 1. If nothing
    could be learned, all texts get ``und`` with score 0. Other columns are
    ignored. Returns doc_id, lang_pred, score, rejected.
    """
    known = docs.where(learn & F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    model = fit(_features(bounded_sample(known, id_col, most_labelled)
                          .select(F.col(label_col).cast("string"), F.col(text_col))))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for row, data, bounds in text_blocks(texts):
                n = len(bounds) - 1
                lettered = np.array([t is not None and any(map(str.isalpha, t))
                                     for t in texts.slice(row, n).to_pylist()])
                if model is None:
                    names, score = [UNDETERMINED] * n, np.where(lettered, 0.0, 1.0)
                    unsure = lettered
                else:
                    p = model.probabilities(data, bounds)
                    names = [model.languages[k] if ok else UNDETERMINED
                             for k, ok in zip(p.argmax(axis=1), lettered)]
                    score = np.where(lettered, p.max(axis=1), 1.0)
                    unsure = lettered & (score < model.threshold)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, n), pa.array(names), pa.array(score), pa.array(unsure)],
                    names=["doc_id", "lang_pred", "score", "rejected"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean"))


def held_out(column: str, modulus: int, remainder: int) -> F.Column:
    """Whether a row belongs to the part that no model learns from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus == remainder, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a quarter of them is held out from learning."""
    docs = documents(spark, data_dir)
    found = identify_languages(docs, ~held_out("doc_id", 4, 2))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "rejected")
