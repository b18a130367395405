"""Lines and bytes landed per UTC day, kept current as lines stream in.

Each micro-batch measures lateness against the watermark left by the batches
before it (the latest landed_at seen, minus `delay`). Lines behind the
watermark are written to a side table of late lines; the others are counted
per day into the batch's own partition of the counts table. Day totals are the
sum over batch partitions. The latest landed_at is carried on from batch to
batch, so a batch reads one mark only: that of the batch before it. A restart or
a replayed batch, which rewrites only its own partition, changes nothing. A late
line is reported rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratedig.operators.monitoring import utc_day
from cratedig.streaming.new_records import write_batch


def volume_batch(batch: DataFrame, batch_id: int, out: str, delay_seconds: int) -> None:
    """Count one batch; see the module's text. Batches are numbered from 0."""
    spark = batch.sparkSession
    lines = batch.select(
        "file", "line_no", "landed_at", (F.octet_length(F.coalesce("line", F.lit(""))) + 1).alias("bytes")
    ).persist()
    try:
        mark = F.lit(None).cast("timestamp")
        if batch_id:
            before = spark.read.schema("max_landed_at timestamp").parquet(f"{out}/marks/batch_id={batch_id - 1}")
            mark = before.agg(F.max("max_landed_at")).scalar()
        late = F.coalesce(F.unix_timestamp("landed_at") < F.unix_timestamp(mark) - delay_seconds, F.lit(False))
        write_batch(lines.filter(late).select("file", "line_no", "landed_at"), batch_id, f"{out}/late")
        daily = lines.filter(~late).groupBy(utc_day(F.col("landed_at")).alias("day")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("bytes").cast("bigint").alias("bytes")
        )
        write_batch(daily, batch_id, f"{out}/counts")
        write_batch(lines.agg(F.greatest(F.max("landed_at"), mark).alias("max_landed_at")), batch_id, f"{out}/marks")
    finally:
        lines.unpersist()


def start_daily_volume(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    schema,
    delay_seconds: int = 86400,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the daily-volume stream over the Parquet files landing in `source`."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: volume_batch(df, bid, out, delay_seconds)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_volume(spark: SparkSession, out: str) -> DataFrame:
    """Current day totals: day, lines, bytes."""
    return (
        spark.read.parquet(f"{out}/counts")
        .groupBy("day")
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


def late_lines(spark: SparkSession, out: str) -> DataFrame:
    """Lines dropped from the totals as too late."""
    return spark.read.schema("file string, line_no bigint, landed_at timestamp").parquet(f"{out}/late").select("file", "line_no", "landed_at")
