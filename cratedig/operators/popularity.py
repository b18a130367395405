"""How the popularity of each track develops.

Every fetch of a track and every snapshot record of it is an observation. Equal
neighbours in time form a run, and a run is one row of the history. Late
observations can split or join runs, so the observations are kept beside the
history and a merge works the runs of the tracks it touches out again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The years 1 to 9999, in seconds since 1970.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def one_per_instant(observations: DataFrame) -> DataFrame:
    """The greatest popularity of each track at each instant."""
    return observations.groupBy("track_id", "at").agg(F.max("popularity").alias("popularity"))


def popularity_observations(tracks: DataFrame, records: DataFrame) -> DataFrame:
    """(track_id, at, popularity) of fetched tracks and conformed snapshot
    records, one row an instant; values that can't be used are left out."""
    fetched = tracks.select(F.col("id").alias("track_id"), F.unix_seconds("fetched_at").alias("second"), F.col("fetched_at").cast("timestamp").alias("at"),
                            F.col("popularity").cast("bigint").alias("popularity"))
    second = F.when(F.col("ts").between(_FIRST_SECOND, _LAST_SECOND), F.col("ts"))
    landed = records.select("track_id", second.alias("second"), F.timestamp_seconds(second).alias("at"), F.col("track_popularity").alias("popularity"))
    usable = (F.col("track_id") != "") & F.col("popularity").between(0, 100) & F.col("second").between(_FIRST_SECOND, _LAST_SECOND)
    return one_per_instant(fetched.union(landed).where(usable).drop("second"))


def popularity_runs(observations: DataFrame) -> DataFrame:
    """One row for each unbroken run of equal popularity of a track. Expects one
    observation an instant."""
    in_time = Window.partitionBy("track_id").orderBy("at")
    before = F.lag("popularity").over(in_time)
    marked = observations.withColumn("starts", (before.isNull() | (before != F.col("popularity"))).cast("int"))
    numbered = marked.withColumn("run", F.sum("starts").over(in_time))
    runs = numbered.groupBy("track_id", "run").agg(
        F.min("at").alias("valid_from"), F.first("popularity").alias("popularity"), F.count(F.lit(1)).alias("observations"))
    until = F.lead("valid_from").over(Window.partitionBy("track_id").orderBy("run"))
    return runs.select("track_id", "valid_from", until.alias("valid_to"), "popularity", "observations")


def merge_history(history: DataFrame, stored: DataFrame, new: DataFrame) -> DataFrame:
    """`history` after the observations `new` have joined the `stored` ones.

    Only tracks that occur in `new` are worked out again; the rows of all others
    are taken over. The result is that of a rebuild from all observations,
    whatever the order of arrival and however often a row arrives."""
    touched = new.select("track_id").distinct()
    again = one_per_instant(stored.join(touched, "track_id", "left_semi").unionByName(new))
    return history.join(touched, "track_id", "left_anti").unionByName(popularity_runs(again))
