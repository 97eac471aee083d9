"""Spread documents over shards with a consistent-hash ring and bounded loads.

Every document hashes to one of ``RING`` positions.  Each shard owns many
virtual nodes on the ring and a document belongs to the next node clockwise.
A shard takes no more rows than its share; what finds it full goes on
clockwise to the next shard with room.  Shard counts therefore differ by one
row at most, and adding a shard moves only the rows whose node changes or
whose place was taken by overflow.

Only the number of rows at each ring position reaches the driver: ``RING``
small integers, whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING = 1 << 15


def free_name(name: str, taken: tuple[str, ...]) -> str:
    """``name``, with a number if a column has it already; case does not matter."""
    used = {column.lower() for column in taken}
    return next(n for n in [name, *(f"{name}_{i}" for i in range(2, len(used) + 3))] if n not in used)


def virtual_nodes(spark: SparkSession, shards: int, nodes: int) -> list[tuple[int, int]]:
    """(ring position, shard) of every virtual node, in ring order."""
    rows = (spark.range(shards * nodes)
            .select((F.col("id") % shards).cast("int").alias("shard"), (F.col("id") / shards).cast("int").alias("node"))
            .select(F.pmod(F.xxhash64(F.lit("node"), "shard", "node"), F.lit(RING)).cast("int"), "shard"))
    return sorted(tuple(r) for r in rows.collect())


def fill_clockwise(counts: dict[int, int], ring: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Places for all rows: (position, first rank, last rank, shard, slot of the first rank)."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used = [0] * shards
    starts = [position for position, _ in ring]
    places = []
    for position, rows in sorted(counts.items()):
        node, rank = bisect_left(starts, position), 0
        while rank < rows:
            shard = ring[node % len(ring)][1]
            take = min(rows - rank, room[shard] - used[shard])
            if take:
                places.append((position, rank, rank + take - 1, shard, used[shard]))
                used[shard] += take
                rank += take
            node += 1
    return places


def assign_shards(docs: DataFrame, shards: int = 40, nodes: int = 200, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document row, with size, text_crc32, shard and slot.

    ``size`` is the UTF-8 length of the text plus 16 bytes of framing.  Slots
    number the rows of a shard from 0 without gaps.  Kept columns keep their names: a
    result whose name is taken gets the next free one, such as ``shard_2``.

    A null text counts as empty.  Rows without a doc_id are placed by their text;
    rows repeating a doc_id are placed one by one, each with a slot of its own.  No
    rows give an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    place = F.when(F.col("doc_id").isNull(), F.xxhash64(text)).otherwise(F.xxhash64("doc_id"))
    size, text_crc32, shard, slot = (free_name(name, keep) for name in ("size", "text_crc32", "shard", "slot"))
    rows = docs.select(
        F.struct(*[docs[name] for name in keep]).alias("_kept"), place.alias("_hash"),
        F.pmod(place, F.lit(RING)).cast("int").alias("_position"),
        (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    counts = {r[0]: r[1] for r in rows.groupBy("_position").count().collect()}
    places = spark.createDataFrame(
        fill_clockwise(counts, virtual_nodes(spark, shards, nodes), shards),
        "_position int, _first long, _last long, shard int, _slot long")
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy("_position").orderBy("_hash", "text_crc32", "size")) - 1)
    # There are at most RING + shards places, so they fit any executor.
    return (ranked.join(F.broadcast(places), "_position")
            .where(F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select("_kept.*", F.col("size").alias(size), F.col("text_crc32").alias(text_crc32), F.col("shard").alias(shard),
                    (F.col("_slot") + F.col("_rank") - F.col("_first")).alias(slot)))
