"""Publishing runs from a stream, downloading them, and replacing what is stored without a gap."""

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from lexicard.functions.dates import latest_date, on_date
from lexicard.operators.catalogue import localize
from lexicard.plans import repairs
from lexicard.sinks.buckets import store_in_buckets
from lexicard.sources.tables import card_snapshots, translation_snapshots
from tests.helpers import sf_dir, spark_rows

LOG = "fetch_id long, run_date date, page int, page_size int, fetched_at timestamp, http_status int, body string"
DAYS = [dt.date(2025, 6, d) for d in (11, 12, 13)]


def page(name, image="img", card="c"):
    return json.dumps({"cards": [{"id": card, "name": name, "multiverseid": 7,
                                  "foreignNames": [{"language": "German", "imageUrl": image}]}]})


def fetch(n, day, number, body, status=200):
    return n, DAYS[day], number, 150, dt.datetime(2025, 6, 20, n), status, body


def test_bucketed_snapshots_join_without_a_shuffle(spark, scratch):
    cards, translations = card_snapshots(spark, sf_dir("sf0.001")), translation_snapshots(spark, sf_dir("sf0.001"))
    day, name = latest_date(cards), uuid.uuid4().hex
    stored = [store_in_buckets(df, f"{kind}_{name}", key, f"{scratch}/{kind}", 4).where(on_date(day))
              for df, kind, key in ((cards, "cards", "id"), (translations, "translations", "cardid"))]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = localize(*stored)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        want = localize(cards.where(on_date(day)), translations.where(on_date(day)))
        assert sorted(map(str, spark_rows(joined))) == sorted(map(str, spark_rows(want)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repaired_snapshots_keep_all_other_rows(spark, scratch):
    repaired = repairs.repair_orphan_translations(spark, sf_dir("sf0.01"), scratch)
    before, after = translation_snapshots(spark, sf_dir("sf0.01")), spark.read.parquet(f"{scratch}/translations")
    assert after.count() == before.count()
    changed = after.select(*before.columns).exceptAll(before)
    assert changed.count() == repaired.count() > 0


def test_only_translations_without_a_card_move_when_repaired(spark, scratch):
    """Stored rows that have their card stay together as they were read, whatever the shuffle does."""
    card = spark.createDataFrame([], card_snapshots(spark, sf_dir("sf0.001")).schema)
    text = spark.createDataFrame([], translation_snapshots(spark, sf_dir("sf0.001")).schema)

    def rows(like, made):
        return spark.createDataFrame([[{"partition_year": 2025, "partition_month": 6, **r}.get(c) for c in like.columns] for r in made],
                                     like.schema).coalesce(1)

    days = range(1, 4)
    rows(card, [{"id": f"c{i}", "partition_day": d} for d in days for i in range(40)]).write.parquet(f"{scratch}/card_snapshots.parquet")
    kept = [{"cardid": f"c{i}", "name": f"n{i}", "partition_day": d} for d in days for i in range(40)]
    lost = [{"cardid": None, "name": "n1", "partition_day": 1}] * 2 + [{"cardid": "gone", "name": "n2", "partition_day": 1},
                                                                     {"cardid": "gone", "name": "other", "partition_day": 1}]
    rows(text, kept + lost).write.parquet(f"{scratch}/translation_snapshots.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        repaired = repairs.repair_orphan_translations(spark, scratch, f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted((r.name, r.cardid) for r in repaired.collect()) == [("n1", "c1"), ("n1", "c1"), ("n2", "c2")]
    stored = spark.read.parquet(f"{scratch}/out/translations")
    assert stored.count() == len(kept + lost) and stored.where("cardid = 'gone'").count() == 1
    assert stored.where("partition_day = 2").select(F.input_file_name()).distinct().count() == 1
    assert [r.name for r in spark.read.parquet(f"{scratch}/out/unrepaired").collect()] == ["other"]
