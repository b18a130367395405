"""Admit each record key once across collector runs, as lines arrive.

Snapshot lines are read as a file stream, and the keys seen so far are kept in
Spark's state store, one entry a key, which never expires. A batch looks up
only its own keys, so its cost follows its size, however many keys have been
admitted before. The state lies with the checkpoint and is written as changes,
not whole.

Each entry notes which batch brought the key. A batch emits the keys that it
brought itself, with their first line by landed_at, file and line number, and
writes them to its own `batch_id` partition of the destination table. A
replayed batch starts from the same state and rewrites the same partition, so
stops, restarts and replays add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cratedig.operators.dedup import line_keys

#: Stated, not inferred: batches that admit nothing leave no file to infer it from.
ADMITTED = "record_key string, file string, line_no bigint, landed_at timestamp, batch_id bigint"

#: Keys on local disk with changes saved to the checkpoint, so that neither memory nor a commit grows with the keys.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def newly_admitted(lines: DataFrame) -> DataFrame:
    """For each batch of a stream of lines, the record keys that no earlier
    batch had, with the first line of each."""
    keyed = line_keys(lines).where("status = 'ok'").withColumn("_batch", F.current_timestamp())  # one value for a batch, replays included
    known = keyed.groupBy("record_key").agg(F.min(F.struct("landed_at", "file", "line_no")).alias("first"), F.min("_batch").alias("_since"))
    return known.where(F.col("_since") == F.current_timestamp()).select("record_key", "first.file", "first.line_no", "first.landed_at")


def write_batch(rows: DataFrame, batch_id: int, dest: str) -> None:
    """Write a batch's rows as partition `batch_id` of `dest`, in place of what
    an earlier try of the same batch left there."""
    (
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(dest)
    )


def start_admission(
    spark: SparkSession,
    source: str,
    dest: str,
    checkpoint: str,
    schema,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the admission stream over the Parquet files landing in `source`."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source)
    )
    writer = (
        newly_admitted(stream).writeStream.outputMode("update")
        .foreachBatch(lambda rows, batch_id: write_batch(rows, batch_id, dest))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    # A stream takes over the settings that hold when it starts; the session gets its own back.
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def admitted(spark: SparkSession, dest: str) -> DataFrame:
    """The admitted lines: one row per record key."""
    return spark.read.schema(ADMITTED).parquet(dest).select("record_key", "file", "line_no", "landed_at")
