"""Paged API responses: choose one usable fetch per page and unnest it.

The fetch log holds every HTTP response of the paged card download, retries
included. A fetch is *valid* when its status is 200 and its body parses as a
JSON object with a ``cards`` array (possibly empty). For each (run, page) the
*chosen* fetch is the valid one that arrived last (``fetched_at``, ties to
the larger ``fetch_id``).

Choosing is one grouped aggregate with ``max_by``: each map task keeps only
its best fetch per page before the shuffle, so retried pages do not move
every body across the network. Of the cards, only the fields a job asks for are
parsed and moved (``card_part``); a job that needs whole cards moves the bodies
and parses the chosen ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexicard.schemas import CARD_COLUMNS, PAGE_CARD, TRANSLATION_FIELDS
from lexicard.functions.dates import date_parts
from lexicard.sinks.workspace import ensure_checkpoint_dir, job_dir


#: Key of the object that is put after a page body to find its end.
LAST = "last"


class PageFetchError(RuntimeError):
    """Raised when a page of a run has no valid fetch."""


def card_part(*fields: str, translation: tuple[str, ...] = ()) -> T.StructType:
    """Schema of a page's card elements cut down to some fields, and some of their translations'."""
    part = T.StructType([PAGE_CARD[name] for name in fields])
    if translation:
        part.add("foreignNames", T.ArrayType(T.StructType([f for f in TRANSLATION_FIELDS if f.name in translation])))
    return part


def page_cards(body: Column | str, card: T.StructType = PAGE_CARD) -> Column:
    """The ``cards`` array of a page body; NULL unless the body is an object with such an array.

    The body is read as the first of two elements of an array, the second being known:
    that way anything after the object, which a parser would pass over, makes it invalid.

    The typed parse handles a normal page in one pass. If it fails, the
    body is read again with each element kept as raw JSON text, so a page
    whose array holds something other than card objects still counts as a
    page: those elements become NULL cards and the others are parsed one by
    one. ``coalesce`` evaluates that second reading only when the first
    gave NULL. ``card`` names the fields to read; which bodies count as pages
    does not depend on it.
    """
    b = F.col(body) if isinstance(body, str) else body
    closed = F.concat(F.lit("["), b, F.lit(f',{{"{LAST}":"1"}}]'))

    def cards(element: T.DataType) -> Column:
        page = T.StructType().add("cards", T.ArrayType(element)).add(LAST, T.StringType())
        pages = F.from_json(closed, T.ArrayType(page),
                            {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
        return F.when((F.size(pages) == 2) & (pages[1][LAST] == "1"), pages[0]["cards"])

    typed = cards(card)
    loose = cards(T.StringType())
    return F.coalesce(typed, F.transform(loose, lambda e: F.from_json(e, card)))


def check_fetches(fetches: DataFrame, card: T.StructType = PAGE_CARD) -> DataFrame:
    """Adds ``_cards`` (the parsed array) and ``valid`` to each fetch."""
    return (fetches.withColumn("_cards", page_cards("body", card))
            .withColumn("valid", (F.col("http_status") == 200) & F.col("_cards").isNotNull()))


def summarize_fetches(fetches: DataFrame, keep_body: bool = True, card: T.StructType = PAGE_CARD) -> DataFrame:
    """One row per (run_date, page) with the chosen fetch and fetch counts.

    Columns: run_date, page, fetches, valid_fetches, chosen (struct of
    fetch_id, fetched_at, body, cards; NULL when no fetch is valid) and
    last_status (status of the latest fetch, valid or not). ``card`` names the
    card fields to carry along.
    """
    checked = check_fetches(fetches, card)
    order = F.struct("fetched_at", "fetch_id")
    payload = [F.col("fetch_id"), F.col("fetched_at")]
    if keep_body:
        payload.append(F.col("body"))
    payload.append(F.col("_cards").alias("cards"))
    chosen = F.max_by(F.struct(*payload), F.when(F.col("valid"), order))
    return checked.groupBy("run_date", "page").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum(F.col("valid").cast("long")).alias("valid_fetches"),
        chosen.alias("chosen"),
        F.max_by("http_status", order).alias("last_status"))


def materialize(summary: DataFrame) -> DataFrame:
    """Store a page summary in the shared checkpoint folder and read it from there.

    Jobs that both check the pages and then use them would otherwise parse
    every body twice; the stored summary is parsed once.
    """
    ensure_checkpoint_dir(summary.sparkSession)
    return summary.checkpoint(eager=True)


def require_valid_pages(summary: DataFrame, named: int = 20) -> None:
    """Fail, naming run dates and pages, if any page has no valid fetch.

    The message names the first ``named`` bad pages, their total and a Parquet
    table in the shared checkpoint folder that lists them all.
    """
    bad = summary.where(F.col("chosen").isNull()).select("run_date", "page")
    if bad.isEmpty():
        return
    path = job_dir(summary.sparkSession, "pages-without-fetch")
    bad.write.parquet(path)
    stored = summary.sparkSession.read.parquet(path)
    names = ", ".join(f"run {r['run_date']} page {r['page']}"
                      for r in stored.orderBy("run_date", "page").limit(named).collect())
    raise PageFetchError(f"no valid fetch for: {names} ({stored.count()} in all, listed in {path})")


def chosen_fetches(summary: DataFrame) -> DataFrame:
    """The chosen fetch of every page that has one."""
    return summary.where(F.col("chosen").isNotNull()).select(
        "run_date", "page", "chosen.*")


def card_elements(chosen: DataFrame) -> DataFrame:
    """One row per card element of the chosen pages: run_date, page, position, card."""
    return chosen.select("run_date", "page",
                         F.posexplode("cards").alias("position", "card"))


def card_rows(elements: DataFrame) -> DataFrame:
    """The 25 card columns of each element, dated by its run.

    foreignNames and undeclared keys are dropped; the snapshot date columns
    are the run date's year, month and day.
    """
    return elements.select(*[F.col(f"card.{c}").alias(c) for c in CARD_COLUMNS],
                           *date_parts(F.col("run_date")))


def translation_rows(elements: DataFrame) -> DataFrame:
    """One row per foreignNames element, carrying its card's id as ``cardid``.

    A card whose foreignNames is absent, NULL or empty gives no rows (the
    inner form of ``inline``); a card without an id gives NULL ``cardid``.
    """
    names = [f.name for f in TRANSLATION_FIELDS]
    exploded = elements.select(F.col("run_date"), F.col("card.id").alias("cardid"),
                               F.explode("card.foreignNames").alias("t"))
    return exploded.select(*[F.col(f"t.{n}").alias(n) for n in names], "cardid",
                           *date_parts(F.col("run_date")))
