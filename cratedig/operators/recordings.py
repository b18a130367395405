"""Tracks that are the same recording.

A recording is released again and again: on singles, albums and compilations,
each time under another track id. Copies usually share the ISRC; where one
lacks it, the first credited artist, the title and the release year still
connect it. Copies that share nothing with each other may both share something
with a third, so recordings are the connected components of all shared keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions.text import canonical_text
from cratedig.operators.components import connected_components


def four_digit_year(date: Column) -> Column:
    """The first four characters of a date if they are a year: digits, not 0000."""
    year = F.left(date, F.lit(4))
    return F.when(year.rlike("^[0-9]{4}$") & (year != "0000"), year)


def recording_keys(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """(track_id, key) for each key that connects a flat track to its copies:
    its ISRC ignoring case, and a description (artist, title, year) for every
    listing of its album. Incomplete keys are left out."""
    isrc = F.upper("isrc")
    by_isrc = tracks.where(isrc != "").select("track_id", F.struct(isrc.alias("isrc"), *_nothing("artist", "title", "year")).alias("key"))
    listings = albums.select(F.col("id").alias("album_id"), F.get("artists", F.lit(0))["id"].alias("artist"), four_digit_year(F.col("release_date")).alias("year"))
    listings = listings.where("artist != '' and year is not null").distinct()
    titled = tracks.select("track_id", "album_id", canonical_text(F.col("track_name")).alias("title")).where("title != ''")
    described = titled.join(listings, "album_id").select("track_id", F.struct(*_nothing("isrc"), "artist", "title", "year").alias("key"))
    return by_isrc.union(described)


def _nothing(*names: str) -> list[Column]:
    return [F.lit(None).cast("string").alias(name) for name in names]


def link_recordings(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """One row for each flat track: the smallest track id of its recording and
    how many tracks the recording has.

    Each track is linked to the smallest track with the same key, never to all
    of them, so a key held by a third of all tracks gives as many links as it
    has tracks."""
    keys = recording_keys(tracks, albums)
    first = keys.groupBy("key").agg(F.min("track_id").alias("first"))
    links = keys.join(first, "key").select("track_id", "first")
    groups = connected_components(links, "track_id", "first").withColumnsRenamed({"node": "track_id", "component": "recording_id"})
    copies = groups.groupBy("recording_id").agg(F.count(F.lit(1)).alias("copies"))
    linked = groups.join(copies, "recording_id")
    return tracks.select("track_id").join(linked, "track_id", "left").select(
        "track_id", F.coalesce("recording_id", "track_id").alias("recording_id"), F.coalesce("copies", F.lit(1)).alias("copies"))
