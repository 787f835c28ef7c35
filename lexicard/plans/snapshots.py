"""Checks and comparisons over the stored card and translation snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicard.functions.dates import on_date, snapshot_date
from lexicard.functions.language import canonical_language
from lexicard.operators.catalogue import has_image, localize
from lexicard.operators.graph import connected_components
from lexicard.operators.naive_bayes import text_tokens, train
from lexicard.plans.catalogue import _two_dates, resolve_date
from lexicard.schemas import CARD_COLUMNS, PARTITION_COLUMNS, TRANSLATION_COLUMNS
from lexicard.sources.tables import card_snapshots, translation_snapshots


def _row_stats(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Rows, NULL keys, distinct keys and repeated rows per snapshot date.

    Rows are first collapsed to distinct rows with their copy counts (a
    partial aggregate, so heavily repeated rows cost one row per map task);
    the per-date figures are then sums over those distinct rows.
    """
    data_cols = [c for c in df.columns if c not in PARTITION_COLUMNS]
    distinct_rows = df.groupBy(*PARTITION_COLUMNS, *data_cols).agg(
        F.count(F.lit(1)).alias("_copies"))
    per_date = distinct_rows.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_copies").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0)).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.count(F.lit(1)).alias("_distinct_rows"))
    return per_date.select(
        F.lit(table_name).alias("table_name"), snapshot_date().alias("snapshot_date"),
        F.col("rows").cast("long"), F.col("null_keys").cast("long"),
        F.col("distinct_keys").cast("long"),
        (F.col("rows") - F.col("_distinct_rows")).cast("long").alias("repeated_rows"))


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keys, missing keys and repeated rows of both snapshot tables, per date."""
    cards = card_snapshots(spark, data_dir).select(*CARD_COLUMNS, *PARTITION_COLUMNS)
    trans = translation_snapshots(spark, data_dir).select(*TRANSLATION_COLUMNS, *PARTITION_COLUMNS)
    return _row_stats(cards, "card_snapshots", "id").unionByName(
        _row_stats(trans, "translation_snapshots", "cardid"))


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date and stored language spelling: translations, cards and images."""
    t = translation_snapshots(spark, data_dir)
    agg = t.groupBy(*PARTITION_COLUMNS, "language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("cardid").alias("cards"),
        F.sum(has_image("imageUrl").cast("long")).alias("with_image"))
    return agg.select(snapshot_date().alias("snapshot_date"), "language",
                      F.col("rows").cast("long"), F.col("cards").cast("long"),
                      F.col("with_image").cast("long"))


def approx_distinct_cards_per_language(spark: SparkSession, data_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct card ids per date and language.

    Each group keeps a fixed-size sketch (relative standard deviation
    ``rsd``) instead of the set of ids, and sketches merge across tasks.
    """
    t = translation_snapshots(spark, data_dir).where(F.col("language").isNotNull())
    agg = t.groupBy(*PARTITION_COLUMNS, "language").agg(
        F.approx_count_distinct("cardid", rsd).alias("approx_cards"))
    return agg.select(snapshot_date().alias("snapshot_date"), "language",
                      F.col("approx_cards").cast("double"))


def language_label_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored language spelling with its canonical name and row count."""
    t = translation_snapshots(spark, data_dir)
    agg = t.groupBy(F.col("language").alias("raw_language")).agg(
        F.count(F.lit(1)).alias("rows"))
    return agg.select("raw_language", canonical_language("raw_language").alias("canonical"),
                      F.col("rows").cast("long"))


def card_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last snapshot date of every card id, and on how many dates it appears."""
    c = card_snapshots(spark, data_dir).where(F.col("id").isNotNull()).select(
        "id", snapshot_date().alias("d"))
    return c.groupBy("id").agg(F.min("d").alias("first_seen"), F.max("d").alias("last_seen"),
                               F.count_distinct("d").cast("int").alias("days_present"))


def snapshot_card_diff(spark: SparkSession, data_dir: str, day1=None, day2=None) -> DataFrame:
    """Cards added, removed or changed between two dates, with the changed columns.

    A card's version on a date is its set of distinct rows; per column, the
    set of distinct values (NULL counted as a value: each value is wrapped
    in a struct, and only the struct of the other date is NULL). Everything
    is one aggregate per id over the rows of both dates, with no join.
    """
    day1, day2 = _two_dates(spark, data_dir, day1, day2)
    cards = card_snapshots(spark, data_dir).where(
        (on_date(day1) | on_date(day2)) & F.col("id").isNotNull())
    first, second = on_date(day1), on_date(day2)

    def values(when, cols):
        return F.array_sort(F.collect_set(F.when(when, F.struct(*cols))))

    aggs = [F.max(first.cast("int")).alias("_on1"), F.max(second.cast("int")).alias("_on2"),
            values(first, CARD_COLUMNS).alias("_rows1"), values(second, CARD_COLUMNS).alias("_rows2")]
    for c in CARD_COLUMNS:
        aggs += [values(first, [F.col(c).alias("v")]).alias(f"_a_{c}"),
                 values(second, [F.col(c).alias("v")]).alias(f"_b_{c}")]
    per = cards.groupBy("id").agg(*aggs)
    status = (F.when(F.col("_on1") == 0, F.lit("added"))
              .when(F.col("_on2") == 0, F.lit("removed"))
              .otherwise(F.lit("changed")))
    changed = F.array_compact(F.array(*[
        F.when(F.col(f"_a_{c}") != F.col(f"_b_{c}"), F.lit(c)) for c in CARD_COLUMNS]))
    out = per.where(F.col("_rows1") != F.col("_rows2"))
    return out.select("id", status.alias("status"),
                      F.when(status == "changed", changed).alias("changed_columns"))


def snapshot_translation_diff(spark: SparkSession, data_dir: str, day1=None, day2=None) -> DataFrame:
    """Translation rows whose number of copies differs between two dates.

    One aggregate over both dates: each distinct row gets its count on the
    first and on the second date (NULL equals NULL in grouping), no join.
    """
    day1, day2 = _two_dates(spark, data_dir, day1, day2,
                            table=translation_snapshots(spark, data_dir))
    t = translation_snapshots(spark, data_dir).where(on_date(day1) | on_date(day2))
    agg = t.groupBy(*TRANSLATION_COLUMNS).agg(
        F.sum(on_date(day1).cast("long")).alias("before"),
        F.sum(on_date(day2).cast("long")).alias("after"))
    return agg.where(F.col("before") != F.col("after"))


def catalogue_diff_between_days(spark: SparkSession, data_dir: str, day1=None, day2=None,
                                language: str = "German") -> DataFrame:
    """What the catalogue gained and lost between two dates.

    Both dates' catalogues come from one join keyed on (date, id), each date
    joined only with itself; the rows are then counted per date in a single
    aggregate.
    """
    day1, day2 = _two_dates(spark, data_dir, day1, day2)
    both = on_date(day1) | on_date(day2)
    cards = card_snapshots(spark, data_dir).where(both)
    trans = translation_snapshots(spark, data_dir).where(both)
    cat = localize(cards, trans, language, extra_keys=PARTITION_COLUMNS)
    agg = cat.groupBy("name", "multiverseid", "imageUrl").agg(
        F.sum(on_date(day1).cast("long")).alias("before"),
        F.sum(on_date(day2).cast("long")).alias("after"))
    return agg.where(F.col("before") != F.col("after"))


# DuckDB statements stating what the jobs above return, over the tables
# registered as views under their own names (used to check the jobs).
_TWO_LATEST = """
WITH ds AS (SELECT DISTINCT make_date(partition_year, partition_month, partition_day) AS d
            FROM {table}),
d2 AS (SELECT max(d) AS d FROM ds),
d1 AS (SELECT max(d) AS d FROM ds WHERE d < (SELECT d FROM d2))
"""

CATALOGUE_DIFF_BETWEEN_DAYS_SQL = _TWO_LATEST.format(table="card_snapshots") + """
, cat AS (
  SELECT make_date(c.partition_year, c.partition_month, c.partition_day) AS d,
         c.name, c.multiverseid, t.imageUrl
  FROM card_snapshots c JOIN translation_snapshots t
    ON c.id = t.cardid AND c.partition_year = t.partition_year
   AND c.partition_month = t.partition_month AND c.partition_day = t.partition_day
  WHERE t.language = 'German' AND t.imageUrl <> '')
SELECT name, multiverseid, imageUrl,
       CAST(count(*) FILTER (WHERE d = (SELECT d FROM d1)) AS BIGINT) AS before,
       CAST(count(*) FILTER (WHERE d = (SELECT d FROM d2)) AS BIGINT) AS after
FROM cat GROUP BY name, multiverseid, imageUrl
HAVING before <> after
"""

SNAPSHOT_TRANSLATION_DIFF_SQL = _TWO_LATEST.format(table="translation_snapshots") + """
, t AS (SELECT *, make_date(partition_year, partition_month, partition_day) AS d
        FROM translation_snapshots)
SELECT name, text, type, flavor, imageUrl, language, multiverseid, cardid,
       CAST(count(*) FILTER (WHERE d = (SELECT d FROM d1)) AS BIGINT) AS before,
       CAST(count(*) FILTER (WHERE d = (SELECT d FROM d2)) AS BIGINT) AS after
FROM t GROUP BY name, text, type, flavor, imageUrl, language, multiverseid, cardid
HAVING before <> after
"""

SNAPSHOT_ROW_COUNTS_SQL = """
SELECT 'card_snapshots' AS table_name,
       make_date(partition_year, partition_month, partition_day) AS snapshot_date,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_keys,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_keys,
       CAST(count(*) - count(DISTINCT card_snapshots) AS BIGINT) AS repeated_rows
FROM card_snapshots GROUP BY partition_year, partition_month, partition_day
UNION ALL
SELECT 'translation_snapshots',
       make_date(partition_year, partition_month, partition_day),
       CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE cardid IS NULL) AS BIGINT),
       CAST(count(DISTINCT cardid) AS BIGINT),
       CAST(count(*) - count(DISTINCT translation_snapshots) AS BIGINT)
FROM translation_snapshots GROUP BY partition_year, partition_month, partition_day
"""

LANGUAGE_COVERAGE_SQL = """
SELECT make_date(partition_year, partition_month, partition_day) AS snapshot_date, language,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT cardid) AS BIGINT) AS cards,
       CAST(count(*) FILTER (WHERE imageUrl <> '') AS BIGINT) AS with_image
FROM translation_snapshots
GROUP BY partition_year, partition_month, partition_day, language
"""

LANGUAGE_LABEL_NORMALIZATION_SQL = """
WITH canon(c) AS (VALUES ('German'), ('French'), ('Italian'), ('Spanish'),
  ('Portuguese (Brazil)'), ('Japanese'), ('Chinese Simplified'), ('Chinese Traditional'),
  ('Russian'), ('Korean')),
raw AS (SELECT language AS raw_language, CAST(count(*) AS BIGINT) AS rows
        FROM translation_snapshots GROUP BY language)
SELECT raw_language,
       (SELECT c FROM canon
        WHERE translate(trim(raw_language, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz') = lower(c)) AS canonical,
       rows
FROM raw
"""

CARD_FIRST_LAST_SEEN_SQL = """
SELECT id, min(make_date(partition_year, partition_month, partition_day)) AS first_seen,
       max(make_date(partition_year, partition_month, partition_day)) AS last_seen,
       CAST(count(DISTINCT make_date(partition_year, partition_month, partition_day))
            AS INTEGER) AS days_present
FROM card_snapshots WHERE id IS NOT NULL GROUP BY id
"""


def card_variation_groups(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Families of printings: cards of a date linked through their variations lists.

    Nodes are the date's distinct card ids; an edge joins a card to each id
    of its variations list that is also a node (taken undirected). Each card
    gets the smallest id of its family and the family's size.
    """
    day = resolve_date(spark, data_dir, day)
    cards = card_snapshots(spark, data_dir).where(on_date(day) & F.col("id").isNotNull())
    nodes = cards.select("id").distinct()
    links = (cards.select(F.col("id").alias("src"), F.explode("variations").alias("dst"))
             .where(F.col("dst").isNotNull()).distinct())
    edges = links.join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi")
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        "id", F.col("component").alias("group_id"), F.col("group_size").cast("long"))


def _labelled(t: DataFrame) -> DataFrame:
    return t.withColumn("label", canonical_language("language"))


def language_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guess the language of translations whose label is missing or misspelled.

    A naive Bayes model learns from rows with a recognised label whose card
    id begins with 0 to 7, using name, type, text and flavor. Every distinct
    name among the other rows (card id NULL or beginning with 8 to f) gets
    a prediction from the texts of its rows.
    """
    t = _labelled(translation_snapshots(spark, data_dir).select(
        "name", "type", "text", "flavor", "language", "cardid"))
    # Snapshots repeat most rows on every date: each distinct text is
    # tokenized once and counted with its number of copies.
    train_rows = (t.where(F.col("label").isNotNull() & F.col("cardid").rlike("^[0-7]"))
                  .groupBy("label", "name", "type", "text", "flavor")
                  .agg(F.count(F.lit(1)).alias("copies"))
                  .select("label", "copies",
                          text_tokens("name", "type", "text", "flavor").alias("tokens")))
    model = train(train_rows, "label", "tokens", weight="copies")
    others = t.where((F.col("cardid").isNull() | F.col("cardid").rlike("^[89a-f]"))
                     & F.col("name").isNotNull())
    docs = (others.select("name", "type", "text", "flavor").distinct()
            .select("name", text_tokens("name", "type", "text", "flavor").alias("tokens")))
    return model.predict(docs, "name", "tokens").select(
        "name", F.col("label").alias("predicted_language"))

CARD_VARIATION_GROUPS_SQL = """
WITH RECURSIVE d AS (SELECT max(make_date(partition_year, partition_month, partition_day)) AS d
                     FROM card_snapshots),
c AS (SELECT id, variations FROM card_snapshots
      WHERE make_date(partition_year, partition_month, partition_day) = (SELECT d FROM d)
        AND id IS NOT NULL),
nodes AS (SELECT DISTINCT id FROM c),
edges AS (SELECT DISTINCT c.id AS a, v AS b
          FROM c, unnest(c.variations) AS u(v) WHERE v IN (SELECT id FROM nodes)),
und AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach(node, root) AS (SELECT id, id FROM nodes
                      UNION SELECT und.b, reach.root FROM reach JOIN und ON reach.node = und.a),
comp AS (SELECT node AS id, min(root) AS group_id FROM reach GROUP BY node)
SELECT id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
"""


def _card_diff_sql() -> str:
    """The card diff as one grouped statement, one pair of value lists per column."""
    def q(c):
        return f'"{c}"'
    row = "{" + ", ".join(f"'{c}': {q(c)}" for c in CARD_COLUMNS) + "}"
    sets = ",\n    ".join(
        f"list_sort(list(DISTINCT {{'v': {q(c)}}}) FILTER (WHERE d = (SELECT d FROM d1))) AS a_{c}, "
        f"list_sort(list(DISTINCT {{'v': {q(c)}}}) FILTER (WHERE d = (SELECT d FROM d2))) AS b_{c}"
        for c in CARD_COLUMNS)
    changed = ", ".join(f"CASE WHEN a_{c} IS DISTINCT FROM b_{c} THEN '{c}' END"
                        for c in CARD_COLUMNS)
    return f"""
WITH ds AS (SELECT DISTINCT make_date(partition_year, partition_month, partition_day) AS d
            FROM card_snapshots),
d2 AS (SELECT max(d) AS d FROM ds),
d1 AS (SELECT max(d) AS d FROM ds WHERE d < (SELECT d FROM d2)),
c AS (SELECT *, make_date(partition_year, partition_month, partition_day) AS d FROM card_snapshots
      WHERE id IS NOT NULL),
per AS (
  SELECT id, bool_or(d = (SELECT d FROM d1)) AS on1, bool_or(d = (SELECT d FROM d2)) AS on2,
    list_sort(list(DISTINCT {row}) FILTER (WHERE d = (SELECT d FROM d1))) AS rows1,
    list_sort(list(DISTINCT {row}) FILTER (WHERE d = (SELECT d FROM d2))) AS rows2,
    {sets}
  FROM c WHERE d IN ((SELECT d FROM d1), (SELECT d FROM d2)) GROUP BY id)
SELECT id, CASE WHEN NOT on1 THEN 'added' WHEN NOT on2 THEN 'removed' ELSE 'changed' END AS status,
       CASE WHEN on1 AND on2 THEN list_filter([{changed}], lambda x: x IS NOT NULL) END
         AS changed_columns
FROM per WHERE rows1 IS DISTINCT FROM rows2
"""


SNAPSHOT_CARD_DIFF_SQL = _card_diff_sql()
