"""Toxicity: a bidirectional gated recurrent network with attention pooling, in numpy.

A text is read in overlapping windows of words. Each word enters the network as
the sum of a word embedding and the mean embedding of its character n-grams, so
an inflected or compound insult is known by its parts. The most toxic window
decides about the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents
from lexicard.llm.language_id import bounded_sample, held_out
from lexicard.llm.words import mix
from lexicard.sources.tables import read_table

#: Words in a window and from one window's start to the next.
WINDOW, STRIDE = 32, 24
BUCKETS = 1 << 16
GRAMS = (3, 4, 5)


def _word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the words, of all their character n-grams, and each n-gram's word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8)
    owner = np.repeat(np.arange(len(words)), sizes)
    code = np.zeros(len(data), np.uint64)
    whole = np.zeros(len(words), np.uint64)
    powers = np.cumprod(np.full(int(sizes.max(initial=1)), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    np.add.at(whole, owner, powers[place] * (data.astype(np.uint64) + np.uint64(1)))
    grams, owners = [], []
    for i in range(max(GRAMS)):
        code = code[:len(data) - i] * np.uint64(257) + data[i:]
        if i + 1 in GRAMS and len(code):
            inside = owner[:len(code)] == owner[i:]
            grams.append((mix(code[inside] + np.uint64(i)) % np.uint64(BUCKETS)).astype(np.int64))
            owners.append(owner[:len(code)][inside])
    none = np.zeros(0, np.int64)
    return ((mix(whole) % np.uint64(BUCKETS)).astype(np.int64),
            np.concatenate([none, *grams]), np.concatenate([none, *owners]))


def text_windows(n_words: int) -> list[int]:
    """Starts of the overlapping windows that cover a text."""
    return [*range(0, max(n_words - WINDOW, 0) + STRIDE, STRIDE)] if n_words > WINDOW else [0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights: embeddings, one recurrent cell for each direction, attention and output."""

    words: np.ndarray
    grams: np.ndarray
    cells: list[dict[str, np.ndarray]]
    attention: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, size: int = 8, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        cells = [{"x": draw(size, 3 * size), "h": draw(size, 3 * size),
                  "b": np.zeros(3 * size, np.float32)} for _ in range(2)]
        return cls(np.zeros((BUCKETS, size), np.float32), np.zeros((BUCKETS, size), np.float32),
                   cells, draw(2 * size), draw(2 * size), np.zeros(1, np.float32))

    def embed(self, features: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        whole, grams, owner = features
        n = np.maximum(np.bincount(owner, minlength=len(whole)), 1)
        parts = np.stack([np.bincount(owner, self.grams[grams, k], len(whole)) / n
                          for k in range(self.grams.shape[1])], axis=1)
        return (self.words[whole] + 4 * parts).astype(np.float32)

    def forward(self, inputs: list[np.ndarray], there: np.ndarray, keep: bool = False):
        """Logits of windows. inputs: for each direction the projected words, time first."""
        steps, n, size = len(there), there.shape[1], len(self.out) // 2
        states = np.zeros((2, steps, n, size), np.float32)
        kept: list[list] = [[], []]
        for d, cell in enumerate(self.cells):
            h = np.zeros((n, size), np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x, u = inputs[d][t], h @ cell["h"]
                gates = _sigmoid(x[:, :2 * size] + u[:, :2 * size])
                z, r = gates[:, :size], gates[:, size:]
                c = np.tanh(x[:, 2 * size:] + r * u[:, 2 * size:])
                new = np.where(there[t][:, None], z * h + (1 - z) * c, h)
                if keep:
                    kept[d].append((t, h, u, z, r, c))
                states[d, t] = h = new
        both = np.concatenate([states[0], states[1]], axis=2)
        weight = np.where(there, both @ self.attention, -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight *= there
        weight /= np.maximum(weight.sum(axis=0), 1e-9)
        pooled = np.einsum("tn,tnk->nk", weight, both)
        logits = pooled @ self.out + self.bias[0]
        return (logits, both, weight, pooled, kept) if keep else logits


class Trainer:
    """Adam over the network's weights, with gradients through time."""

    def __init__(self, net: Network, known: dict[str, np.ndarray], rate: float = 0.01):
        self.net, self.known, self.rate, self.t = net, known, rate, 0
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def _update(self, name: str, weight: np.ndarray, gradient: np.ndarray, rows=slice(None)) -> None:
        m, v = self.moments.setdefault(name, (np.zeros_like(weight), np.zeros_like(weight)))
        m[rows] = 0.9 * m[rows] + 0.1 * gradient
        v[rows] = 0.99 * v[rows] + 0.01 * gradient ** 2
        weight[rows] -= self.rate * (m[rows] / (1 - 0.9 ** self.t)) / (
            np.sqrt(v[rows] / (1 - 0.99 ** self.t)) + 1e-6)

    def step(self, vocabulary: tuple, ids: np.ndarray, there: np.ndarray, truth: np.ndarray,
             importance: np.ndarray) -> None:
        """One batch: ids (time, window) of words in the vocabulary of features."""
        self.t += 1
        net, size = self.net, len(self.net.out) // 2
        used, local = np.unique(ids, return_inverse=True)
        local = local.reshape(ids.shape)
        features = _select(vocabulary, used)
        vectors = net.embed(features)
        x = vectors[local]
        inputs = [x @ cell["x"] + cell["b"] for cell in net.cells]
        logits, both, weight, pooled, kept = net.forward(inputs, there, keep=True)
        error = ((_sigmoid(logits) - truth) * importance / importance.sum()).astype(np.float32)
        d_pooled = error[:, None] * net.out
        d_out, d_bias = pooled.T @ error, np.array([error.sum()])
        d_weight = np.einsum("tnk,nk->tn", both, d_pooled)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        d_both = weight[:, :, None] * d_pooled + d_score[:, :, None] * net.attention
        d_attention = np.einsum("tn,tnk->k", d_score, both)
        d_x = np.zeros_like(x)
        changes = []
        for d, cell in enumerate(net.cells):
            g = {k: np.zeros_like(v) for k, v in cell.items()}
            dh = np.zeros((x.shape[1], size), np.float32)
            for t, h, u, z, r, c in reversed(kept[d]):
                dh = dh + d_both[t, :, d * size:(d + 1) * size]
                on = there[t][:, None]
                dc = dh * (1 - z) * (1 - c ** 2) * on
                dz = dh * (h - c) * z * (1 - z) * on
                dr = dc * u[:, 2 * size:] * r * (1 - r)
                d_in = np.concatenate([dz, dr, dc], axis=1)
                d_u = np.concatenate([dz, dr, dc * r], axis=1)
                g["x"] += x[t].T @ d_in
                g["h"] += h.T @ d_u
                g["b"] += d_in.sum(axis=0)
                d_x[t] += d_in @ cell["x"].T
                dh = np.where(on, dh * z, dh) + d_u @ cell["h"].T
            changes.append(g)
        for d, g in enumerate(changes):
            for k, v in g.items():
                self._update(f"{k}{d}", net.cells[d][k], v)
        self._update("attention", net.attention, d_attention)
        self._update("out", net.out, d_out)
        self._update("bias", net.bias, d_bias)
        d_vectors = np.zeros((len(used), size), np.float32)
        np.add.at(d_vectors, local[there], d_x[there])
        whole, grams, owner = features
        self._sparse("words", net.words, whole, d_vectors)
        n = np.maximum(np.bincount(owner, minlength=len(whole)), 1)
        self._sparse("grams", net.grams, grams, (4 * d_vectors / n[:, None])[owner])

    def _sparse(self, name: str, table: np.ndarray, rows: np.ndarray, gradient: np.ndarray) -> None:
        kept = self.known[name][rows]
        found, at = np.unique(rows[kept], return_inverse=True)
        total = np.zeros((len(found), table.shape[1]), np.float32)
        np.add.at(total, at, gradient[kept])
        self._update(name, table, total, found)


def _select(vocabulary: tuple, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of some words of a vocabulary whose n-grams are sorted by word."""
    whole, grams, edges = vocabulary
    sizes = edges[words + 1] - edges[words]
    at = np.arange(sizes.sum()) + np.repeat(edges[words] - (np.cumsum(sizes) - sizes), sizes)
    return whole[words], grams[at], np.repeat(np.arange(len(words)), sizes)


def _vocabulary(words: list[bytes], block: int = 1 << 14) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words, n-grams sorted by word and the place where each word's begin."""
    wholes, sorted_grams, sizes = [], [], []
    for at in range(0, len(words), block):
        whole, grams, owner = _word_features(words[at:at + block])
        wholes.append(whole.astype(np.int32))
        sorted_grams.append(grams[np.argsort(owner, kind="stable")].astype(np.int32))
        sizes.append(np.bincount(owner, minlength=len(whole)))
    return np.concatenate(wholes), np.concatenate(sorted_grams), np.concatenate([[0], *sizes]).cumsum()


def _project(net: Network, vocabulary: tuple, block: int = 1 << 14) -> list[np.ndarray]:
    """What each word of the vocabulary feeds into the cells of both directions."""
    n = len(vocabulary[0])
    out = [np.empty((n, c["x"].shape[1]), np.float32) for c in net.cells]
    for at in range(0, n, block):
        vectors = net.embed(_select(vocabulary, np.arange(at, min(at + block, n))))
        for projected, cell in zip(out, net.cells):
            projected[at:at + block] = vectors @ cell["x"] + cell["b"]
    return out


def _lay_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of texts given as word numbers: (time, window) numbers, which are there, their text."""
    counts = np.array([len(t) for t in texts], np.int64)
    starts = [text_windows(n) for n in counts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
    first = np.concatenate([np.array(s, np.int64) for s in starts]) if starts else np.zeros(0, np.int64)
    flat = np.concatenate([*texts, np.zeros(1, np.int32)]).astype(np.int32)
    begin, size = (np.cumsum(counts) - counts)[owner], counts[owner]
    ids, there = np.empty((WINDOW, len(owner)), np.int32), np.empty((WINDOW, len(owner)), bool)
    for t in range(WINDOW):
        there[t] = first + t < size
        ids[t] = flat[np.where(there[t], begin + first + t, len(flat) - 1)]
    return ids, there, owner


def _common(vocabulary: tuple, texts: list[np.ndarray], least: int) -> dict[str, np.ndarray]:
    """Buckets met in at least ``least`` texts; only those get embeddings.

    What one text alone holds would be learned by heart instead of understood.
    """
    whole, grams, edges = vocabulary
    used = np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=len(whole))
    met = np.zeros(BUCKETS)
    for at in range(0, len(whole), 1 << 14):
        some = edges[at:at + (1 << 14) + 1]
        met += np.bincount(grams[some[0]:some[-1]], np.repeat(used[at:at + len(some) - 1], np.diff(some)), BUCKETS)
    return {"words": np.bincount(whole, used, BUCKETS) >= least, "grams": met >= least}


def train(samples: list[tuple[int, bytes]], epochs: int = 6, batch: int = 128, steps: int = 250,
          least: int = 4, seed: int = 3) -> Network | None:
    """Learn from labelled texts of which only some windows may be toxic.

    Every epoch takes from each text the window that looks most toxic so far (a
    chance one at first), since that window decides about the text. Clean texts
    have twice the weight of toxic ones in total. There are at least ``epochs``
    epochs and about ``steps`` steps. Without both labels there is no network.
    """
    if len({y for y, _ in samples}) < 2:
        return None
    number: dict[bytes, int] = {}
    texts = [np.array([number.setdefault(w, len(number)) for w in t.lower().split()], np.int32)
             for _, t in samples]
    truth = np.array([y for y, _ in samples], np.float32)
    vocabulary = _vocabulary(list(number) or [b""])
    ids, there, owner = _lay_out(texts)
    rng, net = np.random.default_rng(seed), Network.start()
    known = _common(vocabulary, texts, least)
    for name, table in (("words", net.words), ("grams", net.grams)):
        table[known[name]] = rng.normal(0, 0.05, (known[name].sum(), table.shape[1]))
    trainer = Trainer(net, known)
    share = np.where(truth == 1, 1 / truth.mean(), 2 / (1 - truth.mean()))
    for epoch in range(max(epochs, int(steps * batch / (2 * len(texts))))):
        if epoch:
            score = _score_windows(net, _project(net, vocabulary), ids, there)
        else:
            score = rng.random(len(owner))
        order = np.lexsort((-score, owner))
        top = order[np.unique(owner[order], return_index=True)[1]]
        # Clean texts are clean everywhere: a further window of theirs, drawn at random.
        other = rng.permutation(np.flatnonzero(truth[owner] == 0))[:len(top)]
        chosen = rng.permutation(np.concatenate([top, other]))
        for at in range(0, len(chosen), batch):
            w = chosen[at:at + batch]
            trainer.step(vocabulary, ids[:, w], there[:, w], truth[owner[w]], share[owner[w]])
    return net


def _score_windows(net: Network, projected: list[np.ndarray], ids: np.ndarray, there: np.ndarray,
                   block: int = 2048) -> np.ndarray:
    out = np.empty(ids.shape[1], np.float32)
    for at in range(0, ids.shape[1], block):
        part = ids[:, at:at + block]
        out[at:at + block] = net.forward([p[part] for p in projected], there[:, at:at + block])
    return out


class Scorer:
    """Scores texts; keeps the projected inputs of up to ``remembered`` words."""

    def __init__(self, net: Network | None, remembered: int = 300_000):
        self.net, self.remembered = net, remembered
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        width = 3 * len(self.net.out) // 2 if self.net else 0
        self.projected = [np.zeros((1024, width), np.float32) for _ in range(2)]

    def _learn(self, words: list[bytes]) -> None:
        first = len(self.number)
        self.number.update(zip(words, range(first, first + len(words))))
        end = len(self.number)
        vectors = self.net.embed(_word_features(words))
        for d, cell in enumerate(self.net.cells):
            if end > len(self.projected[d]):
                more = np.zeros((end, self.projected[d].shape[1]), np.float32)
                self.projected[d] = np.concatenate([self.projected[d], more])
            self.projected[d][first:end] = vectors @ cell["x"] + cell["b"]

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the most toxic window of each text."""
        if self.net is None:
            return np.zeros(len(texts))
        split = [t.lower().split() for t in texts]
        if len(self.number) > self.remembered:
            self._forget()
        new = list(set().union(*split).difference(self.number))
        if new:
            self._learn(new)
        find = self.number.__getitem__
        ids, there, owner = _lay_out([np.fromiter(map(find, s), np.int64, len(s)) for s in split])
        logits = _score_windows(self.net, self.projected, ids, there)
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, owner, logits)
        return _sigmoid(top)


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", most_labelled: int = 5000, size_col: str | None = None) -> DataFrame:
    """Score every whole text for toxicity.

    The network learns from ``labelled`` (an id, a text and a 0/1 label), on a
    sample of about ``most_labelled`` rows that have all three, with 64 MB of text at most. A NULL or empty
    text is scored as one empty window. Without examples of both labels every
    score is 0. Rows that repeat an id are scored one by one; other columns are
    ignored. If ``size_col`` of ``labelled`` holds the texts' bytes, the sample is measured
    without the texts. Returns doc_id, score, predicted.
    """
    known = labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull())
    size = F.col(size_col) if size_col else F.octet_length(text_col)
    rows = (bounded_sample(known, id_col, most_labelled, size)
            .select(F.col(label_col).cast("int").alias("y"), F.encode(text_col, "UTF-8").alias("t")).toArrow())
    net = train(sorted(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(net)
        for batch in batches:
            ids = batch.column(0)
            for at in range(0, len(ids), 128):
                texts = batch.column(1).slice(at, 128).cast(pa.binary()).fill_null(b"").to_pylist()
                score = scorer.scores(texts).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(at, 128), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
            .mapInArrow(predict, "doc_id long, score double, predicted int"))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their ``size`` in bytes and toxicity label, but for the fifth that is held out."""
    known = labels.where(~held_out("doc_id", 5, 0)).select("doc_id", "toxic")
    return docs.select("doc_id", "text", F.octet_length("text").alias("size")).join(known, "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels table."""
    docs = documents(spark, data_dir)
    found = score_toxicity(docs, labelled_texts(docs, read_table(spark, data_dir, "labels")), size_col="size")
    return found.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", "predicted")
