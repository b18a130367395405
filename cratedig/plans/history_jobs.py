"""Jobs that bring snapshot records into one form and follow tracks over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cratedig.operators import conform as C
from cratedig.operators import popularity as P
from cratedig.session import stage
from cratedig.sources.sinks import write_jsonl
from cratedig.sources.tables import read_table


def conform_snapshot_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every track record of the snapshots with the contract's fields.

    With `out`, complete records are written as JSON lines by snapshot day
    under `records`, and all lines that can't be promoted under `quarantine`,
    with the reason."""
    lines = read_table(spark, root, "corpus_lines")
    if out:
        conformed = stage(C.conform_lines(lines))
        C.complete_records(conformed).write.partitionBy("snapshot").option("ignoreNullFields", "true").json(f"{out}/records")
        write_jsonl(C.quarantined_lines(conformed), f"{out}/quarantine", "errorifexists")
    return C.conform_records(lines)


def track_popularity_history(spark: SparkSession, root: str) -> DataFrame:
    """The popularity of each track over time, from all fetches and records."""
    records = C.conform_records(read_table(spark, root, "corpus_lines"), ("track_id", "track_popularity", "ts"))
    return P.popularity_runs(P.popularity_observations(read_table(spark, root, "tracks"), records))


def merge_popularity(spark: SparkSession, store: str, new: DataFrame, day: str, previous: str | None = None) -> DataFrame:
    """Merge the observations that landed on `day` into the history in `store`
    and return the new history.

    `store` keeps the observations as they landed, one folder a day, and one
    history a day. `previous` names the day whose history to start from; without
    it there is none yet. Repeating a day writes the same rows again."""
    observed, versions = f"{store}/observations", f"{store}/history"
    P.one_per_instant(new).write.mode("overwrite").parquet(f"{observed}/day={day}")
    new = spark.read.parquet(f"{observed}/day={day}")
    if previous:
        stored = spark.read.parquet(observed).where(f"day != '{day}'").select(new.columns)
        merged = P.merge_history(spark.read.parquet(f"{versions}/day={previous}"), stored, new)
    else:
        merged = P.popularity_runs(new)
    merged.write.mode("overwrite").parquet(f"{versions}/day={day}")
    return spark.read.parquet(f"{versions}/day={day}")
