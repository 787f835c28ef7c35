"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
from collections import Counter

import duckdb

TABLES = ["api_pages", "card_snapshots", "translation_snapshots", "serving_rows", "search_terms",
          "run_plan", "run_fetches"]


def sf_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_bag(df, sql: str, data_dir: str) -> int:
    got = Counter(spark_rows(df))
    want = Counter(duck_rows(sql, data_dir))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")
    return sum(want.values())


def valid_cards(status, body):
    """The cards of a valid page response, else None."""
    def refuse(name):
        raise ValueError(name)
    try:
        page = json.loads(body, parse_constant=refuse)
    except ValueError:
        return None
    return page["cards"] if status == 200 and isinstance(page, dict) and isinstance(page.get("cards"), list) else None
