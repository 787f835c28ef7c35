"""Shards of equal document counts that keep linked documents together."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicard.llm.corpus import documents, stored

#: Rows that one task numbers, about.
BUCKET_ROWS = 50_000
#: A group with over this share of all rows is spread over several tasks; there are fewer than 1 / HOT of them.
HOT = 1e-3
SALTS = 32


def _numbered(rows: DataFrame, keys: list[str], bucket: Column, order: list[str]) -> DataFrame:
    """Number the rows of each key from 0, bucket by bucket, without bringing a key's rows into one task."""
    rows = rows.withColumn("bucket", bucket)
    within = [*keys, "bucket"]
    starts = (rows.groupBy(*within).agg(F.count("*").alias("held"))
              .withColumn("start", F.sum("held").over(Window.partitionBy(*keys).orderBy("bucket")) - F.col("held"))
              .drop("held"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
    return (placed.join(starts, within).withColumn("number", F.col("start") + F.col("place") - 1)
            .drop("bucket", "place", "start"))


def _allowed(wanted: Counter, room: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move between each two shards: swaps always, others while the target has room."""
    room, allowed = list(room), {}
    for (source, target), n in sorted(wanted.items()):
        swaps = min(n, wanted[target, source])
        extra = min(n - swaps, room[target])
        room[target] -= extra
        allowed[source, target] = swaps + extra
    return allowed


def _moves(linked: DataFrame, shards: int, turn: int, open_to: list[int]) -> DataFrame:
    """Give every linked document the shard in which most of its group lies, as ``target``."""
    votes = linked.groupBy("link", "members", "hot").agg(
        *[F.count_if(F.col("shard") == k).alias(f"votes_{k}") for k in range(shards)])
    # A hot group's votes go to all tasks among which its documents are spread.
    votes = votes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.when(F.col("hot"), SALTS - 1).otherwise(0))))
    # The fraction settles ties, alike for all of a group and anew each turn.
    liking = [F.when(F.col("shard").isin(k) | F.lit(k in open_to),
                     F.struct((F.col(f"votes_{k}") + F.pmod(F.xxhash64("link", F.lit(k), F.lit(turn)), F.lit(1009)) / 1009
                               ).alias("liking"), F.lit(k).alias("shard"))) for k in range(shards)]
    return (linked.join(votes.drop("members", "hot"), ["link", "salt"])
            .withColumn("target", F.array_max(F.array(*liking))["shard"])
            .drop(*[f"votes_{k}" for k in range(shards)]))


def _propagate(linked: DataFrame, shards: int, quotas: list[int], buckets: int, turns: int) -> DataFrame:
    """Move linked documents to their neighbours' shards until none can move or ``turns`` is reached."""
    loads = Counter({r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()})
    idle = 0
    for turn in range(turns):
        room = [quotas[k] - loads[k] for k in range(shards)]
        # In every other turn only shards with room attract, so that a large group fills one shard after another.
        open_to = [k for k in range(shards) if turn % 2 == 0 or room[k] > 0]
        moves = stored(_moves(linked, shards, turn, open_to), "shard-moves")
        wanted = Counter({(r["shard"], r["target"]): r["count"] for r in
                          moves.where("shard <> target").groupBy("shard", "target").count().collect()})
        allowed = _allowed(wanted, room)
        moved = {pair: n for pair, n in allowed.items() if n}
        idle = 0 if moved else idle + 1
        if idle == 2:
            break
        if not moved:
            continue
        if moved == dict(wanted):
            linked = moves.withColumn("shard", F.col("target")).drop("target")
        else:
            # Small groups go first, as they can still be kept whole; a group's documents go one after another.
            rank = (F.floor(F.log2("members")) * buckets + F.pmod(
                F.when(F.col("hot"), F.xxhash64("doc_id")).otherwise(F.xxhash64("link")), F.lit(buckets)))
            quota = F.coalesce(*[F.when((F.col("shard") == a) & (F.col("target") == b), n)
                                 for (a, b), n in moved.items()], F.lit(0))
            going = _numbered(moves.where("shard <> target"), ["shard", "target"], rank,
                              ["link", "doc_id", "size"])
            going = going.withColumn("shard", F.when(F.col("number") < quota, F.col("target")).otherwise(F.col("shard")))
            linked = stored(moves.where("shard = target").drop("target")
                            .unionByName(going.drop("target", "number")), "shard-turn")
        for (source, target), n in moved.items():
            loads[source] -= n
            loads[target] += n
    return linked


def balanced_shards(docs: DataFrame, link: Column, shards: int = 8, turns: int = 12,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal documents to shards whose counts differ by one at most, keeping linked ones together.

    Documents with the same ``link`` are neighbours. They start evenly spread; then
    each turn joins them with the votes of their group and moves them to the shard
    where most neighbours lie, as far as the shards' quotas allow. Small groups move
    first. A group larger than a shard fills one after another. Documents without
    neighbours fill what is left. Only counts by shard reach the driver.

    A NULL text has no bytes; a NULL link is a value like any other. Rows that repeat
    an id or are equal count one by one. An empty table gives no rows. Other columns
    are ignored.

    Returns doc_id, size (UTF-8 bytes of the text and one), text_crc32, shard, slot
    (from 0 in each shard).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.coalesce(F.sha2(link.cast("string"), 256), F.lit("")).alias("link")), "shard-rows")
    n = rows.count()
    buckets = n // BUCKET_ROWS + 1
    scattered = F.pmod(F.xxhash64("doc_id"), F.lit(buckets))
    groups = stored(rows.groupBy("link").agg(F.count("*").alias("members"))
                    .withColumn("hot", F.col("members") > F.lit(n * HOT)), "shard-groups")
    hot = groups.where("hot").select("link", F.lit(True).alias("known"))
    salted = rows.join(F.broadcast(hot), "link", "left").withColumn(
        "salt", F.when(F.col("known"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).otherwise(0)).drop("known")
    sized = stored(salted.join(groups.withColumn("salt", F.explode(
        F.sequence(F.lit(0), F.when(F.col("hot"), SALTS - 1).otherwise(0)))), ["link", "salt"]), "shard-links")

    quotas = [n // shards + (k < n % shards) for k in range(shards)]
    linked = _numbered(sized.where("members > 1"), [], scattered, ["doc_id", "link"])
    linked = stored(linked.withColumn("shard", (F.col("number") % shards).cast("int")).drop("number"), "shard-start")
    linked = _propagate(linked, shards, quotas, buckets, turns)
    loads = Counter({r["shard"]: r["count"] for r in linked.groupBy("shard").count().collect()})

    columns = ["doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")]
    together = _numbered(linked, ["shard"], scattered, ["link", "doc_id"]).withColumnRenamed("number", "slot")
    alone = _numbered(sized.where("members = 1"), [], scattered, ["doc_id", "link"])
    shard, slot, end = F.lit(None).cast("int"), F.lit(None).cast("long"), n - sum(loads.values())
    for k in reversed(range(shards)):
        start = end - (quotas[k] - loads[k])
        here = (F.col("number") >= start) & (F.col("number") < end)
        shard, slot = F.when(here, k).otherwise(shard), F.when(here, F.col("number") - start + loads[k]).otherwise(slot)
        end = start
    return together.select(*columns).unionByName(
        alone.withColumn("shard", shard).withColumn("slot", slot).select(*columns))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal counts, with equal texts side by side."""
    dealt = balanced_shards(documents(spark, data_dir), F.coalesce(F.col("text"), F.lit("")))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
