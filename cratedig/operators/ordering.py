"""Distributed ordered operations: global rank, ordered slices, latest rows.

A global `row_number()` over an unpartitioned window sends every row through
one task. `global_rank` instead range-partitions on the sort keys, sorts each
partition, numbers rows locally and adds the row count of all earlier
partitions (a table with one row per partition, broadcast). The work stays
spread over all tasks at any size. The numbered rows are staged (checkpointed
to the shared checkpoint folder) so counts and rows agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.session import stage

_LOCAL_BITS = 33


def global_rank(df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank column by `order`. The order must be total (end it
    with unique columns) for the rank to be deterministic."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # The ranged rows are materialized once: the row counts and the rows
    # themselves must come from the same range partitioning, and range bounds
    # sampled again from a shuffled input need not be the same.
    ranged = stage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)
    ranked = ranged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_offset") + local + 1)
    return ranked.drop("_mid", "_pid", "_offset")


def ordered_slice(df: DataFrame, order: list[Column], start: int = 0, limit: int | None = None, position: str = "position") -> DataFrame:
    """Rows at 0-based positions start .. start+limit-1 by `order`, with their
    position."""
    ranked = global_rank(df, order, "_rank").withColumn(position, F.col("_rank") - 1).drop("_rank")
    kept = ranked.filter(F.col(position) >= start)
    if limit is not None:
        kept = kept.filter(F.col(position) < start + limit)
    return kept


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per `key`: the row greatest by `order` (then by all columns, so
    ties resolve the same way on every run). A `max` over a struct is combined
    map-side, so a key fetched many times costs one row per map task."""
    payload = [c for c in df.columns]
    best = df.groupBy(key).agg(
        F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], F.struct(*payload).alias("_row"))).alias("_best")
    )
    return best.select("_best._row.*")
