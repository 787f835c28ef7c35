"""Score texts with a hierarchical Pitman-Yor language model.

The model is a tree of Chinese restaurants. The root serves words to everybody;
below it, each word has a restaurant for what follows it, and below that, each
pair of words has one. New tables of a restaurant are customers of its parent.

All tokens that follow one word go to one task, packed into small numbers and
compressed. So a word's restaurant and all restaurants below it are seated where
their tokens are scored, with totals that are always those of the seating.
A frequent word has several restaurants, by classes of the word before it, and no
task gets all that follows it. What tasks find out about a text goes back packed by
groups of texts, since a text has tokens in most tasks. Only the root is shared: it is seated first, and
its customers are the different pairs of words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored
from lexicard.llm.language_id import held_out
from lexicard.llm.words import mix, text_blocks, words

#: Stands for the end of a text, which is scored like a word.
END = np.uint64(0x5EED0E0D)
DISCOUNT, STRENGTH = 0.7, 10.0
#: Numbers from here on stand for words outside the shared vocabulary; 0 stands for no word.
RARE = 1 << 21
#: Tokens that a task packs together, and that are seated together.
PART, SEATED = 1 << 21, 1 << 20
#: Dishes with more customers get the mean number of tables instead of a draw.
DRAWN = 128
#: Takes the place of a NULL id while rows are grouped.
NO_ID = -(1 << 63)

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes of each block of texts, with an end token after each text: first row, tokens, tokens by text."""
    for row, data, bounds in text_blocks(texts):
        hashes, _, _, ranges = words(data, bounds)
        yield row, np.insert(hashes, ranges[1:], END), np.diff(ranges) + 1


def _before(x: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The value before each one in its text, 0 at its start."""
    out = np.zeros_like(x)
    out[1:] = x[:-1]
    out[starts] = 0
    return out


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, a place of each, and the number of every key; faster than ``np.unique`` for many keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    number = np.empty(len(keys), np.int64)
    number[order] = np.cumsum(new) - 1
    return ordered[new], order[new], number


class _Vocabulary:
    """Numbers of the most frequent words, which all tasks share; frequent words have small ones."""

    def __init__(self, top: pa.Table):
        ranked = top.column("word").to_numpy().view(np.uint64)
        self.times = top.column("times").to_numpy()
        self.hash = np.concatenate([np.zeros(1, np.uint64), ranked])
        self.rank = np.argsort(ranked)
        self.sorted = ranked[self.rank]

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of words, and the hashes of those that have none of their own."""
        kinds, _, number = _groups(hashes)
        out = np.zeros(len(kinds), np.int64)
        if len(self.sorted):
            at = np.minimum(np.searchsorted(self.sorted, kinds), len(self.sorted) - 1)
            out = np.where(self.sorted[at] == kinds, self.rank[at] + 1, 0)
        other = out == 0
        out[other] = RARE + np.arange(other.sum())
        return out[number], kinds[other]

    def hashes(self, numbers: np.ndarray, rare: np.ndarray) -> np.ndarray:
        return np.concatenate([self.hash, rare])[np.where(numbers < RARE, numbers, numbers - RARE + len(self.hash))]

    def restaurants(self, one: np.ndarray, before: np.ndarray, rare: np.ndarray) -> np.ndarray:
        """Restaurant of each word, by the class of the word before it if the word is frequent."""
        classes = np.concatenate([[1], 1 + self.times // (PART // 4)]).astype(np.uint64)
        classes = np.where(one < RARE, classes[np.where(one < RARE, one, 0)], np.uint64(1))
        return mix(self.hashes(one, rare) * _SPREAD + mix(self.hashes(before, rare)) % classes)


def _packed(bucket: np.ndarray, columns: list[np.ndarray], rare: np.ndarray, ids: np.ndarray,
            learn: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One compressed row for each bucket; the last column points into ``ids`` unless those are empty."""
    # Sorted numbers compress well, byte by byte.
    order = np.argsort((columns[0] << 40) | (columns[1] << 17) | (columns[2] >> 6 if len(columns) > 2 else 0))
    kind = np.uint16 if bucket.max() < 1 << 16 else np.int64
    order = order[np.argsort(bucket[order].astype(kind), kind="stable")]
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket))
    rows = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        own = np.stack([c[start:end] for c in columns])
        docs = np.zeros(0, np.int64)
        if len(ids):
            docs, own[-1] = np.unique(own[-1], return_inverse=True)
        names = own[:-1] if len(ids) else own
        other = names >= RARE
        used, which = np.unique(names[other], return_inverse=True)
        names[other] = RARE + which
        planes = own.astype(np.uint32).reshape(-1).view(np.uint8).reshape(-1, 4).T
        data = b"".join([planes.tobytes(), rare[used - RARE].tobytes(),
                         np.diff(ids[docs], prepend=0).tobytes(), learn[docs].tobytes()])
        rows.append((int(bucket[start]), len(columns), int(end - start), len(used), len(docs), len(data),
                     pa.compress(data, "zstd", asbytes=True)))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] * 6 + [pa.binary()])],
                                     names=["bucket", "width", "n", "n_rare", "n_docs", "size", "data"])


PACKED = "bucket int, width int, n int, n_rare int, n_docs int, size int, data binary"


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """Unpack the rows of one bucket after another: columns, rare hashes, ids, and whether to learn from them."""

    def opened(held: list[tuple]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        parts, hashes, ids, learn = [], [], [], []
        n_rare = n_docs = 0
        for _, width, n, rare, docs, size, data in held:
            raw = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)
            at = 4 * width * n
            own = np.ascontiguousarray(raw[:at].reshape(4, -1).T).view(np.uint32).reshape(width, n).astype(np.int64)
            names = own[:-1] if docs else own
            names[names >= RARE] += n_rare
            if docs:
                own[-1] += n_docs
            parts.append(own)
            hashes.append(raw[at:at + 8 * rare].copy().view(np.uint64))
            ids.append(np.cumsum(raw[at + 8 * rare:at + 8 * (rare + docs)].copy().view(np.int64)))
            learn.append(raw[at + 8 * (rare + docs):].astype(bool))
            n_rare, n_docs = n_rare + rare, n_docs + docs
        own = np.concatenate(parts, axis=1)
        rare, which = np.unique(np.concatenate(hashes), return_inverse=True)
        names = own[:-1] if n_docs else own
        other = names >= RARE
        names[other] = RARE + which[names[other] - RARE]
        return list(own), rare, np.concatenate(ids), np.concatenate(learn)

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held and held[0][0] != row[0]:
                yield opened(held)
                held = []
            held.append(row)
    if held:
        yield opened(held)


#: What a task found out about texts of one group: log probabilities, and tokens whose word others must look up.
FOUND = "bucket int, n int, n_rare int, size int, data binary"


def _sent(ids: np.ndarray, sums: np.ndarray, rare: list[np.ndarray], groups: int) -> pa.RecordBatch:
    """One compressed row for each group of texts that ``ids`` meet; ``rare`` are ids, words, a and b."""
    ids, _, number = _groups(ids)
    sums = np.bincount(number, sums, len(ids))
    group, of_rare = ((mix(x.view(np.uint64)) % np.uint64(groups)).astype(np.int64) for x in (ids, rare[0]))
    order, order_rare = np.argsort(group, kind="stable"), np.lexsort((rare[0], of_rare))
    ids, sums, rare = ids[order], sums[order], [x[order_rare] for x in rare]
    present = np.unique(group)
    first, last = (np.searchsorted(group[order], present, side) for side in ("left", "right"))
    first_rare, last_rare = (np.searchsorted(of_rare[order_rare], present, side) for side in ("left", "right"))
    rows = []
    for bucket, a, b, c, d in zip(present.tolist(), first, last, first_rare, last_rare):
        # Sorted ids have small differences, which compress well.
        data = b"".join([np.diff(ids[a:b], prepend=0).tobytes(), sums[a:b].tobytes(),
                         np.diff(rare[0][c:d], prepend=0).tobytes(), *[x[c:d].tobytes() for x in rare[1:]]])
        rows.append((bucket, int(b - a), int(d - c), len(data), pa.compress(data, "zstd", asbytes=True)))
    columns = zip(*rows) if rows else [[]] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32()] * 4 + [pa.binary()])],
                                      names=["bucket", "n", "n_rare", "size", "data"])


def _received(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up what tasks sent about each text: one row for a text, unless its group is very large."""
    held: list[tuple[np.ndarray, ...]] = []
    size = 0

    def added() -> pa.RecordBatch:
        ids, sums, owner, word, a, b = (np.concatenate(c) for c in zip(*held))
        held.clear()
        ids, _, number = _groups(ids)
        order = np.argsort(owner, kind="stable")
        edges = pa.array(np.append(np.searchsorted(owner[order], ids), len(owner)).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(np.bincount(number, sums, len(ids)).astype(float)),
             *[pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in (word, a, b)]],
            names=["doc_id", "score", "word", "a", "b"])

    for batch in batches:
        for n, rare, length, data in zip(*(c.to_pylist() for c in batch.columns[1:])):
            raw = np.frombuffer(pa.decompress(data, length, "zstd", asbytes=True), np.int64)
            ids, sums, owner, word, a, b = np.split(raw, np.cumsum([n, n, rare, rare, rare]))
            held.append((np.cumsum(ids), sums.view(float), np.cumsum(owner), word, a.view(float), b.view(float)))
            size += n + rare
            if size > PART:
                yield added()
                size = 0
    if held:
        yield added()


def _arrangements(size: int, discount: float) -> np.ndarray:
    """Logarithms of the weight of all seatings of n customers at t tables (generalized Stirling numbers)."""
    out = np.full((size + 1, size + 1), -np.inf)
    out[0, 0] = 0
    t = np.arange(size + 1)
    for n in range(size):
        with np.errstate(divide="ignore", invalid="ignore"):
            stay = out[n] + np.log(np.maximum(n - discount * t, 0))
        out[n + 1] = np.logaddexp(np.where(np.isnan(stay), -np.inf, stay), np.concatenate([[-np.inf], out[n, :-1]]))
    return out


_ARRANGEMENTS = _arrangements(DRAWN, DISCOUNT)


def seat(n: np.ndarray, others: np.ndarray, parent: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Gibbs step: tables of dishes with ``n`` customers, given everything else.

    ``others`` are the restaurant's tables with other dishes, ``parent`` the parent's
    probability of the dish, ``chance`` a uniform number for each dish. All seatings
    of a dish's customers are summed up, so the step draws from the exact
    distribution of their tables. Dishes with over ``DRAWN`` customers get its mean,
    taken from the Poisson process whose clusters the tables are.
    """
    tables = np.minimum(n, 1).astype(np.int64)
    order = np.argsort(n, kind="stable")
    kinds, first = np.unique(n[order], return_index=True)
    for k, at in zip(kinds, np.split(order, first[1:])):
        if 1 < k <= DRAWN:
            opened = np.log(STRENGTH + DISCOUNT * (others[at, None] + np.arange(k))) + np.log(parent[at, None])
            weight = np.cumsum(opened, axis=1) + _ARRANGEMENTS[k, 1:k + 1]
            share = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
            tables[at] = 1 + (share[:, :-1] < chance[at, None] * share[:, -1:]).sum(axis=1)
    many = np.flatnonzero(n > DRAWN)
    if len(many):
        customers, rest = n[many].astype(float), others[many]
        mean = np.ones(len(many))
        for _ in range(8):  # the weight of a new table grows with the dish's own tables
            new = (STRENGTH + DISCOUNT * (rest + mean / 2)) * parent[many]
            low, high = np.zeros(len(many)), np.ones(len(many))
            for _ in range(50):
                middle = (low + high) / 2
                more = new * (1 - middle) > customers * middle ** (1 - DISCOUNT)
                low, high = np.where(more, middle, low), np.where(more, high, middle)
            mean = 1 + new / DISCOUNT * (1 - low ** DISCOUNT)
        tables[many] = np.minimum(np.floor(mean + chance[many]), n[many]).astype(np.int64)
    return tables


def _chance(keys: np.ndarray, sweep: int) -> np.ndarray:
    """A uniform number for each key and sweep, whatever else is seated with it."""
    return (mix(keys + np.full(1, sweep + 1, np.uint64) * _SPREAD) >> np.uint64(11)) * 2.0 ** -53


def predict(place: np.ndarray, pair: np.ndarray, word: np.ndarray, key: np.ndarray, learn: np.ndarray,
            root: np.ndarray, sweeps: int, burn_in: int) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each token as ``a + b * root``, averaged over the sweeps after ``burn_in``.

    ``place`` and ``pair`` number the restaurants of the last word and of the last two,
    ``word`` the dish, ``key`` hashes dish and pair, and ``root`` is the root's
    probability of the dish. Only tokens in ``learn`` are customers. Words or
    restaurants without customers need no case of their own.
    """
    _, first, cell = _groups((pair << 32) | word)
    n = np.bincount(cell, learn).astype(np.int64)
    pair, key = pair[first], key[first]
    _, upper, above = _groups((place[first] << 32) | word[first])
    place, base, upper_key = place[first][upper], root[first][upper], mix(key[upper])
    customers = np.bincount(pair, n)
    tables = np.minimum(n, 1)
    # A single customer sits at one table, whatever else changes.
    many = np.flatnonzero(n > 1)
    below = np.bincount(above, tables).astype(np.int64)
    top = np.minimum(below, 1)
    a = b = 0.0
    for sweep in range(sweeps):
        opened, seated = np.bincount(place, top), np.bincount(place, below)
        one = (below - DISCOUNT * top + (STRENGTH + DISCOUNT * opened[place]) * base) / (STRENGTH + seated[place])
        tables[many] = seat(n[many], np.bincount(pair, tables)[pair[many]] - tables[many], one[above[many]],
                            _chance(key[many], 2 * sweep))
        below = np.bincount(above, tables).astype(np.int64)
        some = np.flatnonzero(below > 1)
        drawn = seat(below[some], opened[place[some]] - top[some], base[some], _chance(upper_key[some], 2 * sweep + 1))
        top = np.minimum(below, 1)
        top[some] = drawn
        if sweep >= burn_in:
            opened, seated = np.bincount(place, top)[place], np.bincount(place, below)[place]
            own, passed = (below - DISCOUNT * top) / (STRENGTH + seated), (STRENGTH + DISCOUNT * opened) / (STRENGTH + seated)
            share = ((STRENGTH + DISCOUNT * np.bincount(pair, tables)) / (STRENGTH + customers))[pair]
            a = a + (n - DISCOUNT * tables) / (STRENGTH + customers[pair]) + share * own[above]
            b = b + share * passed[above]
    return (a / (sweeps - burn_in))[cell], (b / (sweeps - burn_in))[cell]


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs, combined in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "times"])

        for batch in batches:
            for _, tokens, _ in _tokens(batch.column(0)):
                held.append(tokens)
                size += len(tokens)
                if size > 2 * PART:
                    yield passed()
                    held, size = [], 0
        yield passed()

    return texts.mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _seated_root(known: DataFrame, kinds: int, sweeps: int = 3) -> tuple[DataFrame, float]:
    """The root's probability of every known word, and of an unknown one."""

    def tables(total: float, sweep: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n = batch.column("below").to_numpy()
                drawn = seat(n, np.full(len(n), total - 1), np.full(len(n), 1 / (kinds + 1)),
                             _chance(batch.column("word").to_numpy().view(np.uint64), sweep))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn)], names=[*batch.schema.names, "tables"])
        return known.mapInArrow(run, "word long, times long, below long, tables long")

    opened = kinds
    for sweep in range(sweeps - 1):
        opened = tables(opened, sweep).agg(F.sum("tables")).first()[0] or 0
    seated = stored(tables(opened, sweeps), "root")
    opened, customers = (x or 0 for x in seated.agg(F.sum("tables"), F.sum("below")).first())
    unseen = (STRENGTH + DISCOUNT * opened) / (kinds + 1) / (STRENGTH + customers)
    return seated.select("word", "times", ((F.col("below") - DISCOUNT * F.col("tables")) / (STRENGTH + customers)
                                           + unseen).alias("root")), unseen


def score_texts(docs: DataFrame, learn: F.Column, id_col: str = "doc_id", text_col: str = "text",
                sweeps: int = 6, burn_in: int = 3, common: int = 1 << 20) -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``learn`` holds.

    Words are lower-cased (A-Z) and split at ASCII white space; each text ends
    with an end token. ``base_score`` is an additive unigram model with 0.1 per
    word kind; ``score`` is the hierarchical model, whose predictive probabilities
    are averaged over the sweeps after ``burn_in``. After any two words, the
    probabilities of all known words and of one unknown word sum to 1. Perplexity is
    10 ** (-score / n_tokens).

    The ``common`` most frequent words (at most 2**20) are known to all tasks; the others
    meet their counts in a join. A NULL text is empty: its end token alone is
    scored. Without anything to learn from, every token has probability
    1 / (kinds + 1). Rows that repeat an id, or have none, are scored as one row
    with the sums of their texts. Other columns are ignored. Returns doc_id,
    n_tokens, n_known, train_tokens, base_score, score.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc_id"),
                        F.coalesce(learn, F.lit(False)).alias("learn"), F.col(text_col).cast("string").alias("text"))
    counts = stored(_word_counts(texts.where("learn").select("text")), "words")
    kinds, total = counts.agg(F.count("*"), F.coalesce(F.sum("times"), F.lit(0))).first()
    frequent = lambda rows: rows.orderBy(F.desc("times"), "word").limit(min(common, RARE >> 1)).toArrow()
    vocabulary = spark.sparkContext.broadcast(_Vocabulary(frequent(counts)))
    buckets = 1 + total // SEATED
    tasks = 1 + buckets // 3

    def dealt(batches: Iterator[pa.RecordBatch], pairs: bool) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        held: list[tuple[np.ndarray, ...]] = []

        def passed() -> Iterator[pa.RecordBatch]:
            tokens, sizes, ids, taught = (np.concatenate(c) for c in zip(*held))
            held.clear()
            starts = np.cumsum(sizes) - sizes
            word, rare = known.numbers(tokens)
            one = _before(word, starts)
            if pairs:
                both = np.unique((word << 32) | one)
                word, one = both >> 32, both & 0xFFFFFFFF
                place = known.restaurants(word, one, rare)
                columns, ids, taught = [word, one], ids[:0], taught[:0]
            else:
                before = _before(one, starts)
                place = known.restaurants(one, before, rare)
                columns = [one, before, word, np.repeat(np.arange(len(sizes)), sizes)]
            yield from _packed((place % np.uint64(buckets)).astype(np.int64), columns, rare, ids, taught)

        for batch in batches:
            ids, taught = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            for row, tokens, sizes in _tokens(batch.column(2)):
                held.append((tokens, sizes, ids[row:row + len(sizes)], taught[row:row + len(sizes)]))
                if sum(len(h[0]) for h in held) > PART:
                    yield from passed()
        if held:
            yield from passed()

    def together(rows: DataFrame, pairs: bool) -> DataFrame:
        return (rows.mapInArrow(lambda batches: dealt(batches, pairs), PACKED)
                .repartitionById(tasks, F.col("bucket") % tasks).sortWithinPartitions("bucket"))

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (word, one), rare, _, _ in _buckets(batches):
            found, n = np.unique(np.unique((word << 32) | one) >> 32, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(vocabulary.value.hashes(found, rare).view(np.int64)), pa.array(n)],
                                             names=["word", "below"])

    below = (together(texts.where("learn"), True).mapInArrow(followed, "word long, below long")
             .groupBy("word").agg(F.sum("below").alias("below")))
    roots, unseen = _seated_root(stored(counts.join(below, "word").select("word", "times", "below"), "followed"), kinds)
    top = frequent(roots)
    shared = top.column("root").to_numpy()
    # Seating takes rare words at their mean; their scores take their own probability.
    mean = max(1 - float(shared.sum()), unseen) / (kinds - len(shared) + 1)
    root_of = spark.sparkContext.broadcast(np.concatenate([[mean], shared]))
    floor = total + 0.1 * (kinds + 1)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        held: list[tuple[np.ndarray, ...]] = []

        def passed() -> pa.RecordBatch:
            ids, sums, *far = (np.concatenate(c) for c in zip(*held))
            held.clear()
            return _sent(ids, sums, far, tasks)

        for (one, before, word, doc), rare, ids, taught in _buckets(batches):
            _, first, pair = _groups((one << 32) | before)
            places = known.restaurants(one[first], before[first], rare)
            place = np.unique(places, return_inverse=True)[1][pair]
            hashes = known.hashes(word, rare)
            after = mix(places + _SPREAD * known.hashes(before[first], rare))[pair]
            root = root_of.value[np.where(word < RARE, word, 0)]
            a, b = predict(place, pair, word, mix(after * _SPREAD + hashes), taught[doc], root, sweeps, burn_in)
            near = word < RARE
            far = ~near
            # Texts meet several groups of a task; their sums leave it together.
            held.append((ids, np.bincount(doc[near], np.log10(a + b * root)[near], len(ids)).astype(float),
                         ids[doc[far]], hashes[far].view(np.int64), a[far], b[far]))
            if sum(len(h[0]) + len(h[2]) for h in held) > PART:
                yield passed()
        if held:
            yield passed()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        times = np.log10((np.concatenate([[0], known.times]) + 0.1) / floor)
        for batch in batches:
            for row, tokens, sizes in _tokens(batch.column(1)):
                word, _ = known.numbers(tokens)
                near, owner = word < RARE, np.repeat(np.arange(len(sizes)), sizes)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sizes)), pa.array(sizes),
                                                  pa.array(np.bincount(owner[near], minlength=len(sizes))),
                                                  pa.array(np.bincount(owner[near], times[word[near]], len(sizes)).astype(float))],
                                                 names=["doc_id", "n_tokens", "n_known", "base_score"])

    parts = stored(together(texts, False).mapInArrow(scored, FOUND).repartitionById(tasks, "bucket")
                   .mapInArrow(_received, "doc_id long, score double, word array<long>, a array<double>, b array<double>"), "scores")
    plain = texts.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_tokens long, n_known long, base_score double")
    rare = (parts.select("doc_id", F.inline(F.arrays_zip("word", "a", "b"))).join(roots, "word", "left")
            .select("doc_id", F.col("times").isNotNull().cast("long").alias("n_known"),
                    F.log10((F.coalesce("times", F.lit(0)) + 0.1) / floor).alias("base_score"),
                    F.log10(F.col("a") + F.col("b") * F.coalesce("root", F.lit(float(unseen)))).alias("score")))
    return (plain.unionByName(parts.select("doc_id", "score"), allowMissingColumns=True)
            .unionByName(rare, allowMissingColumns=True).groupBy("doc_id")
            .agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
            .select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "n_tokens", "n_known",
                    F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def perplexity(score: float, n_tokens: int) -> float:
    """Perplexity per token of a text with this log10 probability."""
    return math.pow(10, -score / max(n_tokens, 1))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents; a tenth of them is held out from learning."""
    docs = documents(spark, data_dir)
    out = held_out("doc_id", 10, 0)
    found = score_texts(docs, ~out)
    return found.select("doc_id", out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
