"""Reports without a SQL statement, checked against brute force or their error bounds."""

import collections
import datetime as dt
import math
import os

import duckdb
from pyspark.sql import functions as F

from lexicard.functions.dates import latest_dates
from lexicard.plans import search, snapshots
from lexicard.schemas import CARD_COLUMNS, CARDS
from lexicard.sources.legacy import read_legacy_day
from tests.helpers import norm, sf_dir


def _rows(sql, data):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    con.sql(f"CREATE VIEW card_snapshots AS SELECT * FROM '{data}/card_snapshots.parquet'")
    con.sql(f"CREATE VIEW translation_snapshots AS SELECT * FROM '{data}/translation_snapshots.parquet'")
    con.sql(f"CREATE VIEW search_terms AS SELECT * FROM '{data}/search_terms.parquet'")
    return con.sql(sql).fetchall()


def test_card_diff_equals_brute_force(spark):
    data = sf_dir("odd")
    cards = spark.read.parquet(f"{data}/card_snapshots.parquet")
    d1, d2 = latest_dates(cards, 2)

    def versions(day):
        rows = cards.where((F.col("partition_year") == day.year) & (F.col("partition_month") == day.month)
                           & (F.col("partition_day") == day.day) & F.col("id").isNotNull()).collect()
        out = collections.defaultdict(set)
        for r in rows:
            out[r["id"]].add(tuple(norm(r[c]) for c in CARD_COLUMNS))
        return out

    v1, v2 = versions(d1), versions(d2)
    want = {}
    for i in set(v1) | set(v2):
        if i not in v1:
            want[i] = ("added", None)
        elif i not in v2:
            want[i] = ("removed", None)
        elif v1[i] != v2[i]:
            cols = tuple(c for k, c in enumerate(CARD_COLUMNS)
                         if {r[k] for r in v1[i]} != {r[k] for r in v2[i]})
            want[i] = ("changed", cols)
    got = {r["id"]: (r["status"], tuple(r["changed_columns"]) if r["changed_columns"] is not None
                     else None) for r in snapshots.snapshot_card_diff(spark, data).collect()}
    assert got == want
    assert want


def test_approx_distinct_within_five_percent(spark):
    data = sf_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in _rows(
        "SELECT make_date(partition_year, partition_month, partition_day), language, "
        "count(DISTINCT cardid) FROM translation_snapshots WHERE language IS NOT NULL GROUP BY ALL",
        data)}
    got = {(r[0], r[1]): r[2] for r in
           snapshots.approx_distinct_cards_per_language(spark, data).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k


def test_top_terms_within_bounds(spark):
    data = sf_dir("sf0.01")
    counts = dict(_rows("SELECT term, count(*) FROM (SELECT term_id, any_value(term) AS term "
                        "FROM search_terms GROUP BY term_id) WHERE term <> '' GROUP BY term", data))
    n = sum(counts.values())
    got = {r["term"]: r["approx_events"] for r in search.approx_top_search_terms(spark, data).collect()}
    for term, c in counts.items():
        if c >= 0.002 * n:
            assert term in got
        if c < 0.001 * n:
            assert term not in got
    for term, est in got.items():
        assert counts[term] <= est <= counts[term] + 0.0005 * n


def test_delay_quantiles_are_real_delays_of_the_right_rank(spark):
    data = sf_dir("sf0.01")
    rows = _rows("SELECT CAST(typed_at AS DATE), epoch_us(received_at) - epoch_us(typed_at) "
                 "FROM (SELECT term_id, any_value(typed_at) typed_at, any_value(received_at) received_at "
                 "FROM search_terms GROUP BY term_id)", data)
    per_day = collections.defaultdict(list)
    for d, us in rows:
        per_day[d].append(us / 1e6)
    for r in search.search_delivery_delay_quantiles(spark, data).collect():
        delays = sorted(per_day[r["typed_date"]])
        n = len(delays)
        assert r["events"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(delays) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= 0.01 * n + 1


def test_language_guess_accuracy_on_labelled_names(spark):
    data = sf_dir("sf0.01")
    t = spark.read.parquet(f"{data}/translation_snapshots.parquet")
    from lexicard.functions.language import canonical_language
    t = t.withColumn("label", canonical_language("language"))
    others = t.where((F.col("cardid").isNull() | F.col("cardid").rlike("^[89a-f]"))
                     & F.col("name").isNotNull())
    labels = others.groupBy("name").agg(F.collect_set("label").alias("ls"),
                                        F.count("label").alias("nl"), F.count(F.lit(1)).alias("n"))
    pred = snapshots.language_guess(spark, data)
    scored = labels.where((F.size("ls") == 1) & (F.col("nl") == F.col("n"))).join(pred, "name")
    acc = scored.agg(F.avg((F.col("ls")[0] == F.col("predicted_language")).cast("double"))).first()[0]
    assert acc >= 0.9
    assert pred.count() == others.select("name").distinct().count()


def test_legacy_layout_reads_every_record(spark, scratch):
    # Records made up for the test, stored the old way: comma-joined, no brackets.
    records = ['{"id": "x1", "name": "a, \\"b\\"\\nnext", "cmc": 2.5, "multiverseid": 12}',
               '{"id": "x2", "colors": ["Red"], "legalities": [{"format": "F", "legality": "L"}]}',
               '{"id": "x2", "colors": ["Red"], "legalities": [{"format": "F", "legality": "L"}]}',
               '{"id": "x3", "text": "' + "long " * 5000 + '"}']
    folder = os.path.join(scratch, "2022", "11", "05")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0"), "w") as f:
        f.write(",\n".join(records))
    df = read_legacy_day(spark, scratch, CARDS, dt.date(2022, 11, 5))
    rows = df.collect()
    assert len(rows) == 4
    assert {(r["partition_year"], r["partition_month"], r["partition_day"]) for r in rows} == {(2022, 11, 5)}
    x1 = [r for r in rows if r["id"] == "x1"][0]
    assert x1["name"] == 'a, "b"\nnext' and x1["multiverseid"] == "12" and x1["cmc"] == 2.5


def test_heavy_hitter_bounds_on_skewed_stream(spark):
    from lexicard.operators.sketches import heavy_hitters
    # A made-up stream: one item holds a third, a few are frequent, a long tail is rare.
    items = (["hot"] * 30000 + [f"warm{i}" for i in range(20) for _ in range(600)]
             + [f"rare{i}" for i in range(48000)])
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    n = len(items)
    got = {r["item"]: r["estimate"] for r in heavy_hitters(df, "item", 0.0015, 0.0005).collect()}
    true = collections.Counter(items)
    for item, c in true.items():
        if c >= 0.002 * n:
            assert item in got
        if c < 0.001 * n:
            assert item not in got
    for item, est in got.items():
        assert true[item] <= est <= true[item] + 0.0005 * n


def test_connected_components_long_chain_and_isolated(spark):
    from lexicard.operators.graph import connected_components
    # A made-up graph: a 60-node chain listed from its far end, a triangle, an isolated node.
    chain = [f"n{i:03d}" for i in range(60)]
    edges = [(chain[i + 1], chain[i]) for i in reversed(range(59))] + [
        ("t1", "t2"), ("t2", "t3"), ("t3", "t1")]
    nodes = spark.createDataFrame([(x,) for x in chain + ["t1", "t2", "t3", "solo"]], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(nodes, e).collect()}
    assert all(got[x] == "n000" for x in chain)
    assert got["t1"] == got["t2"] == got["t3"] == "t1"
    assert got["solo"] == "solo"


def test_connected_components_of_a_chain_from_its_far_end(spark):
    from lexicard.operators.graph import connected_components

    chain = [*range(2, 201), 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in chain], "id long")
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {1}
