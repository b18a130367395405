"""Training shards that each match the corpus mixture.

Rows of each source are shuffled by a seeded hash and ranked; sorting all rows
by their fractional rank interleaves the sources in proportion, and equal cuts
of that order give shards whose sizes differ by one row at most. Ranks come
from counts of hash buckets plus a row number inside each bucket. The number of
buckets follows the number of rows, so no task holds a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.session import stage

_BUCKET_ROWS = 10_000


def _number(rows: DataFrame, group: list[str], bucket: str, order: list[str | Column], name: str) -> DataFrame:
    """Add the 0-based place of each row in its group by (bucket, order), and
    the group's size as `<name>_total`."""
    counts = rows.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*(F.col(c).alias(f"_k{i}") for i, c in enumerate([*group, bucket])),
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                           F.sum("_n").over(whole).alias(f"{name}_total"))
    same = [F.col(c) == F.col(f"_k{i}") for i, c in enumerate([*group, bucket])]
    within = F.row_number().over(Window.partitionBy(*group, bucket).orderBy(*order))
    return rows.join(counts, same).withColumn(name, F.col("_before") + within - 1).drop(
        "_before", *(f"_k{i}" for i in range(len(same))))


def interleave_shards(docs: DataFrame, shards: int, source: str = "source", doc_id: str = "doc_id", seed: int = 0) -> DataFrame:
    """`docs` with `shard` (0 to shards - 1) and `slot` (place in the shard,
    from 0 without gaps).

    All columns of `docs` are carried through the shuffles, so pass ids and
    sizes rather than texts. Rows without a source form a source of their own;
    rows with equal ids, or none, are told apart by their other columns, and
    fully equal rows take neighbouring places; an empty table stays empty;
    columns named `shard` or `slot` are replaced."""
    kept = docs.drop("shard", "slot")
    total = docs.count()
    buckets = total // _BUCKET_ROWS + 1
    rows = kept.select(
        F.struct(*kept.columns).alias("_row"), F.coalesce(F.xxhash64(F.lit("source"), F.col(source)), F.lit(0)).alias("_source"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_draw"))
    rows = rows.withColumn("_bucket", F.expr(f"pmod(_draw, {buckets})"))
    ranked = _number(rows, ["_source"], "_bucket", ["_draw", "_row"], "_rank")
    share = (F.col("_rank") + 0.5) / F.col("_rank_total")
    ranked = ranked.select("_row", "_source", share.alias("_share"), F.floor(share * buckets).alias("_part"), F.lit(0).alias("_all"))
    placed = _number(stage(ranked), ["_all"], "_part", ["_share", "_source", "_row"], "_place")
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    return placed.withColumn("_shard", shard).select(
        "_row.*", F.col("_shard").cast("int").alias("shard"),
        (F.col("_place") - F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 8 shards with near equal row counts."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave_shards(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
