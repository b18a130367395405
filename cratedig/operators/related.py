"""Artists who appear together with the seed artists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def related_artists(seed_ids: DataFrame, albums: DataFrame, artists: DataFrame, limit: int = 20) -> DataFrame:
    """For each seed artist (`artist_id`), the `limit` artists credited on most
    of the same albums; equal counts by id. Repeated listings and credits count
    once, empty ids don't count.

    Only seed artists are paired with the others, so an album with many credits
    gives as many pairs as it has credits for each seed among them."""
    seeds = seed_ids.where("artist_id != ''").select("artist_id").distinct()
    credited = F.array_sort(F.filter(F.array_distinct("artists.id"), lambda i: i != ""))
    credits = albums.select(F.col("id").alias("album_id"), credited.alias("credited")).where(F.size("credited") > 1).distinct()
    seeded = credits.withColumn("artist_id", F.explode("credited")).join(seeds, "artist_id", "left_semi")
    pairs = seeded.select("artist_id", "album_id", F.explode("credited").alias("related_id")).where("artist_id != related_id").distinct()
    shared = pairs.groupBy("artist_id", "related_id").agg(F.count(F.lit(1)).alias("shared_albums"))
    place = F.row_number().over(Window.partitionBy("artist_id").orderBy(F.desc("shared_albums"), "related_id"))
    top = shared.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= limit)
    names = artists.select(F.col("artist_id").alias("related_id"), F.col("artist_name").alias("related_name"))
    known = seeds.select(F.col("artist_id").alias("related_id"), F.lit(True).alias("in_seeds"))
    return top.join(names, "related_id", "left").join(known, "related_id", "left").select(
        "artist_id", "rank", "related_id", "related_name", "shared_albums", F.coalesce("in_seeds", F.lit(False)).alias("in_seeds"))
