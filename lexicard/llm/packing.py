"""Pack tokenized documents into training sequences with a vector best-fit."""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: A space before a visible character always begins a new token, so words can be
#: encoded one by one wherever each space is such a one.
_WORD_GAP = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")


#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Tokens as bytes; the file writes each byte as one printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte[c] for c in token): rank for token, rank in vocabulary.items()}


class WordEncoder:
    """Ids of a byte-level BPE ``tokenizer.json``, with a memory for words seen before.

    ``encode`` returns the ids as little-endian unsigned 32-bit integers, the
    same ones as the tokenizers library gives. The memory holds about
    ``remembered`` words and starts afresh beyond that.
    """

    _open: dict[str, WordEncoder] = {}

    def __init__(self, path: str, remembered: int = 1_000_000):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = _byte_ranks({t: i for t, i in content["model"]["vocab"].items() if t not in special})
        self.bpe = tiktoken.Encoding(os.path.basename(path), pat_str=_SPLIT, mergeable_ranks=ranks,
                                     special_tokens=special)
        self.sizes = np.zeros(self.bpe.max_token_value + 1, np.int64)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.sizes[i] = len(token)
        self.remembered, self.seen = remembered, {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """The encoder of this worker, kept from task to task."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _ids(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and cut the ids where the words begin."""
        ids = self._ids(" " + " ".join(words))
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        cuts = [0, *(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1).tolist()]
        raw = ids.tobytes()
        for word, a, b in zip(words, cuts, cuts[1:]):
            self.seen[word] = raw[4 * a:4 * b]

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [_WORD_GAP.split(t) if _OTHER_SPACE.search(t) else t.split(" ") for t in texts]
        if len(self.seen) > self.remembered:
            self.seen = {}
        new = list({w for s in split for w in s[1:]}.difference(self.seen))
        if new:
            self._learn(new)
        return [self._ids(s[0]).tobytes() + b"".join(map(self.seen.__getitem__, s[1:])) for s in split]


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every document, end it with ``end_id`` and cut only what exceeds the capacity.

    All pieces but the first have exactly ``capacity`` ids. A NULL text is empty
    and so holds the end id alone. The ids' CRC-32 identifies a piece's content.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tail = WordEncoder.of(tokenizer_path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc, texts = batch.column(0), batch.column(1).fill_null("")
            for at in range(0, len(texts), 256):
                rows = []
                part = texts.slice(at, 256).to_pylist()
                for d, ids in zip(doc.slice(at, 256).to_pylist(), encoder.encode(part)):
                    ids += tail
                    n = len(ids) // 4
                    first = n % capacity or capacity
                    edges = [0, *range(first, n + 1, capacity)]
                    rows += [(d, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                             for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(),
                                                              pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("string").alias("text")).mapInArrow(cut, PIECES))


def best_fit(lengths: np.ndarray, capacity: int, most_documents: int, most_attention: int,
             weights: tuple[float, float, float] = (1.0, 0.01, 0.1)) -> np.ndarray:
    """Bin of each item; every bin keeps within tokens, document count and attention cost.

    Longest items go first. Among the open bins that can take an item under all
    three limits, the one with the smallest weighted residual norm after taking
    it wins, and a new bin opens only where none can. Residuals are shares of
    their limits. An item that alone breaks the attention limit has its own bin.
    """
    limits = np.array([capacity, most_documents, most_attention], float)
    scale = np.array(weights) / limits ** 2
    bins = np.full(len(lengths), -1, np.int64)
    order = np.argsort(-lengths, kind="stable")
    shortest = int(lengths.min()) if len(lengths) else 0
    room = np.empty((3, 1024))
    label = np.empty(1024, np.int64)
    n_open = opened = 0
    for i in order:
        need = np.array([lengths[i], 1, float(lengths[i]) ** 2])
        left = room[:, :n_open] - need[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            at = fits[np.argmin(scale @ left[:, fits] ** 2)]
            room[:, at] -= need
        else:
            if n_open == room.shape[1]:
                room = np.concatenate([room, np.empty_like(room)], axis=1)
                label = np.concatenate([label, np.empty_like(label)])
            at, n_open = n_open, n_open + 1
            room[:, at], label[at] = limits - need, opened
            opened += 1
        bins[i] = label[at]
        if room[0, at] < shortest or room[1, at] < 1 or room[2, at] < shortest ** 2:
            n_open -= 1  # nothing fits any more: the last open bin takes its place
            room[:, at], label[at] = room[:, n_open], label[n_open]
    return bins


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   most_documents: int | None = None, most_attention: int | None = None,
                   block: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Pieces are dealt by hash into blocks of about ``block`` pieces, and each
    block is packed by ``best_fit`` in one task; so the work is linear in the
    corpus, and a block wastes at most its last few sequences. Without further
    limits, documents per sequence and attention cost (the sum of squared piece
    lengths) are bounded by the capacity alone.

    NULL texts are empty documents. Rows that repeat an id are packed one by one.
    An empty table gives no rows. Returns doc_id, piece, start, length,
    ids_crc32, sequence_id, offset; a piece lies at ``offset`` of its sequence.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col), "pieces")
    blocks = max(1, round(pieces.count() / block))
    documents_limit, attention_limit = most_documents or capacity, most_attention or capacity ** 2

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [f for f in frames if len(f)]
        if rows:
            # A fixed order, so that a task run again gives the same sequences.
            part = pd.concat(rows).sort_values(["block", "doc_id", "piece", "ids_crc32"], ignore_index=True)
            for number, own in part.groupby("block", sort=True):
                own = own.reset_index(drop=True)
                bins = best_fit(own["length"].to_numpy(), capacity, documents_limit, attention_limit)
                order = np.argsort(bins, kind="stable")
                own, bins = own.iloc[order], bins[order]
                ends = own["length"].cumsum()
                before = ends - own["length"]
                yield own.drop(columns="block").assign(
                    sequence_id=(int(number) << 32) + bins,
                    offset=before - before.groupby(bins).transform("first"))

    number = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))
    return (pieces.withColumn("block", number).repartition(blocks, "block")
            .mapInPandas(pack, PIECES + ", sequence_id long, offset long"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 byte-BPE tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents(spark, data_dir), path)
