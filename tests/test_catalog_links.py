"""Linked recordings, name resolution, related artists and samples, compared
with plain loops over the same tables and with small cases made for the test."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cratedig.functions.text import canonical_text, normalize_name
from cratedig.operators import blocking as B
from cratedig.operators.catalog import distinct_seeds, flatten_artists, flatten_tracks
from cratedig.operators.recordings import link_recordings
from cratedig.operators.related import related_artists
from cratedig.plans import catalog_jobs as J
from cratedig.sources.tables import read_table

TRACKS = "track_id string, track_name string, album_id string, isrc string"
ALBUMS = "id string, artists array<struct<id: string, name: string>>, release_date string"


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _groups(keys_of):
    """Smallest member and size of each set of ids joined by shared keys."""
    parent = {i: i for i in keys_of}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    holder = {}
    for i in sorted(keys_of):
        for key in keys_of[i]:
            a, b = sorted((root(i), root(holder.setdefault(key, i))))
            parent[b] = a
    sizes = Counter(map(root, keys_of))
    return {i: (root(i), sizes[root(i)]) for i in keys_of}


def test_recordings_of_the_catalog(spark, folder):
    titles = flatten_tracks(read_table(spark, folder, "tracks")).withColumn("title", canonical_text(F.col("track_name"))).collect()
    listings = defaultdict(list)
    for a in read_table(spark, folder, "albums").collect():
        listings[a.id].append(((a.artists or [None])[0], (a.release_date or "")[:4]))
    keys = {}
    for t in titles:
        keys[t.track_id] = [t.isrc.upper()] if t.isrc else []
        for artist, year in listings[t.album_id]:
            if artist and artist.id and t.title and len(year) == 4 and year.isascii() and year.isdigit() and year != "0000":
                keys[t.track_id].append((artist.id, t.title, year))
    got = {r.track_id: (r.recording_id, r.copies) for r in J.link_recordings(spark, folder).collect()}
    assert got == _groups(keys)


def test_copies_are_linked_through_a_third(spark):
    albums = [("A", [("x", "X")], "2010-01-01"), ("B", [("x", "X")], "2010"), ("C", [("y", "Y")], "2011"), ("D", [(None, "Z")], "2010"), ("E", [("x", "X")], "0000")]
    tracks = [("3", "Sol!", "A", "br1"), ("2", "Sol", "B", None), ("1", "Other", "C", "BR1"), ("4", "Sol", "D", ""), ("5", "Sol", "E", None), ("6", "!", "A", None)]
    got = link_recordings(spark.createDataFrame(tracks, TRACKS), spark.createDataFrame(albums, ALBUMS)).collect()
    assert {tuple(r) for r in got} == {("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1), ("5", "5", 1), ("6", "6", 1)}


def test_a_key_shared_by_many_tracks_gives_one_recording(spark):
    tracks = spark.range(3000).select(
        F.format_string("%05d", "id").alias("track_id"), F.lit("").alias("track_name"), F.lit("A").alias("album_id"),
        F.when(F.col("id") % 3 == 0, "HIT").otherwise(F.col("id").cast("string")).alias("isrc"))
    got = link_recordings(tracks, spark.createDataFrame([], ALBUMS))
    assert got.where("copies > 1").select("recording_id", "copies").distinct().collect() == [("00000", 1000)] and got.count() == 3000


def _lcs(a, b):
    """Longest common subsequence by the textbook table."""
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            table[i][j] = table[i - 1][j - 1] + 1 if x == y else max(table[i - 1][j], table[i][j - 1])
    return table[-1][-1]


def _best_artist(seed_key, artists):
    words = lambda key: set(key.split()) - set(B.COMMON_NAME_WORDS)
    found = []
    for a in artists:
        if words(seed_key) & words(a.key):
            score = 200 * _lcs(seed_key, a.key) / (len(seed_key) + len(a.key))
            if score >= 60:
                found.append((-score, -(a.popularity or -1), -(a.followers or -1), a.artist_id, a.artist_name, score, a.popularity, a.followers))
    return min(found)[3:] if found else ("", "", None, None, None)


def test_resolution_by_names(spark, folder):
    artists = flatten_artists(read_table(spark, folder, "artists")).withColumn("key", normalize_name(F.col("artist_name"))).collect()
    seeds = distinct_seeds(read_table(spark, folder, "seeds")).select("seed", normalize_name(F.col("seed")).alias("key")).collect()
    got = {r.seed: tuple(r)[1:] for r in J.resolve_seed_artists_blocking(spark, folder).collect()}
    assert got == {s.seed: _best_artist(s.key, artists) for s in seeds}


def test_a_word_of_many_names_is_dealt_to_several_tasks(spark):
    names = spark.range(3000).select(F.when(F.col("id") % 3 == 0, F.concat(F.lit("silva n"), "id")).otherwise(F.concat(F.lit("m"), "id")).alias("name_key"))
    seeds = spark.createDataFrame([("silva n3",), ("silva",), ("m1 silva",), ("dj",), ("",)], "seed_key string")
    index = names.select(F.explode(B.telling_words(F.col("name_key"))).alias("word"))
    assert [(r.word, r.parts >= 25) for r in B._hot_words(index, 0.01).collect()] == [("silva", True)]
    got = B.candidate_names(seeds, names, 60.0).collect()
    keys = [r.name_key for r in names.collect()]
    common = lambda a, b: set(a.split()) & set(b.split()) and 200 * min(len(a), len(b)) >= 60 * (len(a) + len(b))
    want = [(s.seed_key, n) for s in seeds.collect() for n in keys if common(s.seed_key, n)]
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 2000


def test_related_artists_of_the_catalog(spark, folder):
    seeds = {r.artist_id for r in J.resolve_seed_artists(spark, folder).collect()} - {""}
    names = {r.artist_id: r.artist_name for r in J.flatten_artists(spark, folder).collect()}
    shared = defaultdict(set)
    for album in read_table(spark, folder, "albums").collect():
        ids = {a.id for a in album.artists or [] if a and a.id}
        for a in ids & seeds:
            for b in ids - {a}:
                shared[a, b].add(album.id)
    want = set()
    for seed in seeds:
        ranked = sorted((-len(albums), b) for (a, b), albums in shared.items() if a == seed)
        want |= {(seed, i, b, names.get(b), -n, b in seeds) for i, (n, b) in enumerate(ranked[:20], 1)}
    assert {tuple(r) for r in J.related_seed_artists(spark, folder).collect()} == want


def test_an_album_with_many_credits(spark):
    credits = [(f"a{i:03}", "n") for i in range(500)]
    albums = spark.createDataFrame([("A", credits, "2010"), ("A", credits, "2010"), ("B", [("a000", "n"), ("a499", "n"), ("", "n"), (None, "n")], "2010")], ALBUMS)
    seeds, artists = spark.createDataFrame([("a000",), ("",), ("z",)], "artist_id string"), spark.createDataFrame([], "artist_id string, artist_name string")
    got = related_artists(seeds, albums, artists).orderBy("rank").collect()
    assert [(r.related_id, r.shared_albums) for r in got] == [("a499", 2)] + [(f"a{i:03}", 1) for i in range(1, 20)]


def _sample(rows, key, share):
    strata = defaultdict(list)
    for row in rows:
        strata[row[:2]].append((hashlib.sha256(key(row).encode()).hexdigest(), row))
    taken = {}
    for members in strata.values():
        n = math.ceil(round(len(members) * share, 6))
        taken |= {row: len(members) / n for _, row in sorted(members)[:n]}
    return taken


def test_sample_of_the_catalog(spark, folder):
    releases = J.dedup_release_tracks(spark, folder).select("release_year", "album_type", "artist_id", "album_id", "track_id").collect()
    want = _sample(map(tuple, releases), lambda r: "|".join(["42", *r[2:]]), 0.1)
    got = J.stratified_catalog_sample(spark, folder).collect()
    assert {(r.release_year, r.album_type, r.artist_id, r.album_id, r.track_id): r.weight for r in got} == want and len(got) == len(want)
