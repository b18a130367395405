"""Catalog and monitoring jobs over a small catalog, made up for the test, with
the results worked out by hand."""

from datetime import datetime, timezone

import pytest

from cratedig.plans import catalog_jobs
from cratedig.sources.tables import read_table

DAY = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
FOLLOWERS = "followers struct<total: bigint>"
TABLES = {
    "seeds": ("seed_file string, line_no bigint, line string", [("s", 1, "Ana"), ("s", 2, "# Ana"), ("s", 3, "Nobody\r"), ("s", 4, "MC Bia")]),
    "artists": (f"id string, name string, popularity bigint, {FOLLOWERS}, genres array<string>, fetched_at timestamp",
                [("a", "Ana", 50, (10,), ["funk", "pop"], DAY)]),
    "search_hits": (f"artist_query string, hit_rank bigint, id string, name string, popularity bigint, {FOLLOWERS}, genres array<string>, searched_at timestamp",
                    [("Ana", 0, "a", "Ana", 40, (9,), [], DAY), ("MC Bia", 0, "b", "MC Bia", 7, None, ["funk"], DAY), ("MC Bia", 1, "a", "Ana", 50, (1,), [], DAY)]),
    "albums": ("artist_id string, album_group string, id string, name string, album_type string, label string, release_date string, release_date_precision string, "
               "total_tracks bigint, external_ids struct<upc: string>, artists array<struct<id: string, name: string>>, available_markets array<string>, fetched_at timestamp",
               [("a", "album", "A1", "Sol", "album", "L", "2010-05-01", "day", 2, ("0012",), [("a", "Ana")], ["BR"], DAY),
                ("a", "album", "A2", "Sol (Deluxe)", "album", "L", "2010", "year", 2, None, [("a", "Ana")], ["BR"], DAY),
                ("a", "single", "S1", "Lua", "single", None, "2012-01-01", "day", 1, None, [("a", "Ana"), ("b", "MC Bia")], ["BR"], DAY),
                ("a", "appears_on", "X1", "Mix", "compilation", None, "2012", "year", 1, None, [("c", "Caio")], [], DAY),
                ("a", "album", "O1", "Old", "album", None, "1999", "year", 1, None, [("a", "Ana")], ["BR"], DAY)]),
    "album_tracks": ("album_id string, id string, name string, track_number bigint, disc_number bigint, duration_ms bigint, explicit boolean",
                     [("A1", "t1", "Dia", 1, 1, 1000, False), ("A1", "t1", "Dia", 1, 1, 1000, False), ("A1", "t2", "Noite", 2, 1, 1000, False),
                      ("A2", "t3", "Dia", 1, 1, 1000, False), ("S1", "t4", "Lua", 1, 1, 1000, True), ("X1", "t5", "Mar", 1, 1, 1000, False), ("O1", "t6", "Old", 1, 1, 1000, False)]),
    "tracks": ("id string, name string, album struct<id: string>, duration_ms bigint, explicit boolean, track_number bigint, disc_number bigint, popularity bigint, "
               "preview_url string, available_markets array<string>, external_ids struct<isrc: string>, external_urls struct<web: string>, fetched_at timestamp",
               [("t1", "Dia", ("A1",), 1000, False, 1, 1, 60, None, ["BR"], ("BR1",), ("u",), DAY), ("t3", "Dia", ("A2",), 1000, False, 1, 1, 20, None, None, ("BR1",), ("u",), DAY),
                ("t4", "Lua", ("S1",), 1000, True, 1, 1, None, None, [], None, ("u",), DAY)]),
    "landed_files": ("path string, snapshot string, dataset string, size_bytes bigint, modified_at timestamp, run_id bigint",
                     [("c/1", "2024-05-01", "catalog", 10, datetime(2024, 5, 1, 8, tzinfo=timezone.utc), 1), ("c/2", "2024-05-01", "catalog", 0, datetime(2024, 5, 1, 9, tzinfo=timezone.utc), 1)]),
    "corpus_lines": ("file string, line_no bigint, snapshot string, run_id bigint, landed_at timestamp, line string",
                     [("c/1", 1, "2024-05-01", 1, DAY, '{"_type": "track_row", "artist_query": "Ana", "track_id": "t1"}'),
                      ("c/2", 1, "2024-05-02", 1, DAY, '{"_type": "warn", "artist_query": "MC Bia", "warning": "x"}')]),
}


@pytest.fixture(scope="module")
def catalog(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("catalog"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_discography_of_found_artists_in_the_year_window(spark, catalog):
    got = catalog_jobs.expand_discography(spark, catalog).collect()
    assert {(r.artist_id, r.album_id, r.track_id, r.album_release_date) for r in got} == {
        ("a", "A1", "t1", "2010-05-01"), ("a", "A1", "t2", "2010-05-01"), ("a", "A2", "t3", "2010"), ("a", "S1", "t4", "2012-01-01")}
    assert len(got) == 4 and {(r.year_window_start, r.year_window_end, r.ingestion_ts) for r in got} == {(2005, 2025, int(DAY.timestamp()))}


def test_discography_keeps_one_edition(spark, catalog):
    """The first edition is more popular than the deluxe one, which has as many tracks."""
    got = {(r.album_id, r.track_id): (r.track_isrc, r.track_popularity, r.release_year, r.norm_album_base) for r in catalog_jobs.curate_discography(spark, catalog).collect()}
    assert got == {("A1", "t1"): ("BR1", 60, 2010, "sol"), ("A1", "t2"): (None, None, 2010, "sol"), ("S1", "t4"): (None, None, 2012, "lua")}


def test_snapshot_has_a_row_for_every_found_seed(spark, catalog, scratch):
    rows = catalog_jobs.collect_catalog_snapshot(spark, catalog, out=scratch, snapshot="2024-05-01").collect()
    assert [(r.artist_query, r.warning) for r in rows if r._type == "warn"] == [("Nobody", "artist_not_found")]
    # MC Bia was never fetched, so the search hit describes the artist.
    assert {(r.artist_query, r.artist_id, r.artist_name, r.popularity, r.followers, r.genres) for r in rows if r._type == "artist_meta"} == {
        ("Ana", "a", "Ana", 50, 10, "funk, pop"), ("MC Bia", "b", "MC Bia", 7, None, "funk")}
    assert {(r.artist_query, r.track_id, r.album_upc, r.available_in_BR) for r in rows if r._type == "track_row"} == {
        ("Ana", "t1", "0012", True), ("Ana", "t3", None, False), ("Ana", "t4", None, False)}


def test_what_to_collect_next(spark, catalog, scratch):
    got = catalog_jobs.seed_collection_status(spark, catalog, f"{scratch}/open").collect()
    assert {(r.seed, r.tracks, r.last_tracks, r.last_warning, r.status) for r in got} == {
        ("Ana", 1, "2024-05-01", None, "done"), ("MC Bia", 0, None, "2024-05-02", "missing"), ("Nobody", 0, None, None, "missing")}
    assert {r.value for r in spark.read.text(f"{scratch}/open").collect()} == {"MC Bia", "Nobody"}


def test_each_table_is_read_at_most_twice(spark, catalog, monkeypatch):
    """Scans in the plans of all staged parts and of the result."""
    plans = []
    plan = lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString())
    stage = catalog_jobs.stage
    monkeypatch.setattr(catalog_jobs, "stage", lambda df: (plan(df), stage(df))[1])
    reads = []
    monkeypatch.setattr(catalog_jobs, "read_table", lambda s, root, name: (reads.append(name), read_table(s, root, name))[1])
    plan(catalog_jobs.dedup_release_tracks(spark, catalog))
    scans = sum(text.count("parquet") for text in plans)
    assert sorted(reads) == ["album_tracks", "albums", "tracks"] and 3 <= scans <= 6
