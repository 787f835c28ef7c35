"""Jobs that keep stored results current: card history, catalogue by changes, reloaded runs."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from lexicard.functions.dates import on_date, snapshot_dates
from lexicard.plans import history, incremental, reloads
from lexicard.schemas import CARD_COLUMNS
from lexicard.sources.tables import card_snapshots, read_table
from tests.helpers import assert_same_bag, norm, sf_dir, spark_rows, valid_cards


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_card_history(spark, scale):
    d = sf_dir(scale)
    assert assert_same_bag(history.card_version_history(spark, d), history.CARD_VERSION_HISTORY_SQL, d)


def test_card_history_grows_by_dates(spark, scratch):
    cards = card_snapshots(spark, sf_dir("odd"))
    days = snapshot_dates(cards)
    for part in (days[:2], days[1:3], days[2:3], days[:5], days[5:]):
        history.add_dates(cards.where(F.make_date("partition_year", "partition_month", "partition_day").isin(part)), scratch)
    assert_same_bag(history.card_history(spark, scratch), history.CARD_VERSION_HISTORY_SQL, sf_dir("odd"))
    for day in (days[0], days[3], days[-1]):
        want = cards.where(on_date(day)).select(*CARD_COLUMNS).distinct()
        assert Counter(spark_rows(history.cards_on(spark, scratch, day))) == Counter(spark_rows(want))
    with pytest.raises(ValueError):
        early = cards.withColumn("partition_year", F.lit(1999))
        history.add_dates(early, scratch)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_catalogue_changes(spark, scale):
    d = sf_dir(scale)
    assert assert_same_bag(incremental.incremental_catalogue(spark, d), incremental.INCREMENTAL_CATALOGUE_SQL, d)


def brute_loads(scale, until=None):
    rows = duckdb.sql(f"SELECT run_date, page, fetched_at, fetch_id, http_status, body FROM '{sf_dir(scale)}/run_fetches.parquet'")
    planned = defaultdict(set)
    for run, page in duckdb.sql(f"SELECT run_date, page FROM '{sf_dir(scale)}/run_plan.parquet'").fetchall():
        planned[run].add(page)
    fetches = sorted((norm(at), i, run, page, cards) for run, page, at, i, status, body in rows.fetchall()
                     if page in planned[run] and (cards := valid_cards(status, body)) is not None)
    found = []
    for run in planned:
        own = [f for f in fetches if f[2] == run]
        ends = sorted({f[0].replace(minute=0, second=0, microsecond=0) + dt.timedelta(hours=1) for f in own})
        before, version = {}, 0
        for end in ends:
            chosen = {page: (i, cards) for at, i, _, page, cards in own if at < end}
            if chosen.keys() == planned[run]:
                version += 1
                changed = sum(before.get(p, (None,))[0] != chosen[p][0] for p in chosen)
                found.append((run, version, end, sum(len(c) for _, c in chosen.values()), changed))
                before = chosen
    return sorted(found)


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_run_reloads(spark, scale):
    assert sorted(spark_rows(reloads.reload_run_snapshots(spark, sf_dir(scale)))) == brute_loads(scale)


def test_runs_load_as_pages_arrive(spark, scratch):
    fetches, plan = (read_table(spark, sf_dir("sf0.01"), t) for t in ("run_fetches", "run_plan"))
    want = brute_loads("sf0.01")
    times = sorted(r[2] for r in want)
    for until in (times[0], times[len(times) // 2], times[-1], times[-1]):
        reloads.load_runs(fetches.where(F.col("fetched_at") < F.lit(until)), plan, scratch)
    assert sorted(spark_rows(reloads.load_report(reloads.loaded_pages(spark, scratch)))) == want
    for run, version, _, cards, _ in want[:2] + want[-1:]:
        assert reloads.run_cards(spark, scratch, run, version).count() == cards


def test_failed_load_leaves_the_version_before(spark, scratch):
    fetches, plan = (read_table(spark, sf_dir("sf0.001"), t) for t in ("run_fetches", "run_plan"))
    reloads.load_runs(fetches, plan, scratch)
    before = sorted(spark_rows(reloads.load_report(reloads.loaded_pages(spark, scratch))))
    later = fetches.withColumn("fetched_at", F.col("fetched_at") + F.expr("INTERVAL 9 DAYS"))
    broken = later.withColumn("fetch_id", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        reloads.load_runs(broken, plan, scratch)
    assert sorted(spark_rows(reloads.load_report(reloads.loaded_pages(spark, scratch)))) == before
