"""Landed tables: Parquet files named after the table, one folder per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "artists",
    "search_hits",
    "albums",
    "album_tracks",
    "tracks",
    "audio_features",
    "seeds",
    "corpus_lines",
    "landed_files",
    "run_log",
    "lyrics",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the landed table `name` from the folder `root`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
