"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes (spark, docs, data_dir) and
returns a DataFrame; ``run`` writes each result to the shared checkpoint folder
and hands it on. All stages but the last return the columns of their input.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, join_few, stored
from lexicard.llm.decontamination import item_matches
from lexicard.llm.exact_dedup import exact_copies
from lexicard.llm.near_duplicates import near_duplicates
from lexicard.llm.packing import pack_documents
from lexicard.llm.toxicity import labelled_texts, score_toxicity
from lexicard.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not rejected; rows with a NULL id always stay.

    Only documents that may be rejected are moved to find out; the others' texts stay in place.
    """
    gone = stored(rejected.select("doc_id", F.lit(True).alias("_gone")).distinct(), name)
    return join_few(docs, gone, "doc_id").where("_gone IS NULL").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    labelled = labelled_texts(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, score_toxicity(docs, labelled, size_col="size").where("predicted = 1"), "toxic")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _without(docs, exact_copies(docs).where("NOT kept"), "copies")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, item_matches(docs, read_table(spark, data_dir, "benchmark")), "leaks")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents as training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
