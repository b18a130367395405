"""Conformed snapshot records and the popularity history. The records are made
up for the test, with the odd forms that old collector runs may leave."""

import json
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from conftest import lines_frame

from cratedig.operators import conform as C
from cratedig.operators import popularity as P
from cratedig.plans import history_jobs as J
from cratedig.sources.tables import read_table

WHOLE = '"artist_id":"a","artist_query":"q","track_id":"t","track_name":"n","market":"BR","ts":1'


def _conform(spark, *lines):
    return C.conform_records(lines_frame(spark, list(lines))).orderBy("line_no").collect()


@pytest.mark.parametrize("written, want", [
    ("7", 7), ("7.0", 7), ("1e2", 100), ('"007"', 7), ("-3", -3), ("9223372036854775807", 2**63 - 1), ("9223372036854775807.0", 2**63 - 1),
    ("9223372036854775808", None), ("1e19", None), ("7.5", None), ('"7.0"', None), ('"-7"', None), ('"7\\n"', None), ('"99999999999999999999"', None),
    ("true", None), ("NaN", None), ("Infinity", None), ("null", None), ("[7]", None), ('""', None)])
def test_whole_numbers(spark, written, want):
    assert _conform(spark, '{"disc_number":%s}' % written)[0].disc_number == want


def test_other_fields_stand_in(spark):
    rows = _conform(
        spark,
        '{"title":"b","track_name":"","primary_artist":"p","external_ids":{"isrc":"x"},"album_release_date_precision":"day","duration":"3"}',
        '{"title":"b","track_name":"a","track_isrc":"y","external_ids":{"isrc":"x"},"duration_ms":5,"duration":3}',
        '{"track_name":4,"duration":9223372036854775807,"external_ids":"x"}')
    assert [(r.track_name, r.artist_name, r.isrc, r.album_release_precision, r.duration_ms) for r in rows] == [
        ("b", "p", "x", "day", 3000), ("a", None, "y", None, 5), (None, None, None, None, None)]


def test_flags_lists_and_bounds(spark):
    rows = _conform(
        spark,
        '{"explicit":"TRUE","available_markets":["BR","PT"],"n_markets":9,"track_popularity":100}',
        '{"explicit":false,"available_markets":[],"n_markets":9,"track_popularity":101}',
        '{"explicit":1,"available_markets":["BR",null],"n_markets":9,"track_popularity":"50"}',
        '{"explicit":"yes","available_markets":["BR",1],"n_markets":-1,"track_popularity":-1}')
    assert [(r.explicit, r.available_markets, r.n_markets, r.track_popularity) for r in rows] == [
        (True, ["BR", "PT"], 2, 100), (False, [], 0, None), (None, None, 9, 50), (None, None, None, None)]


def test_only_track_records_count(spark):
    rows = _conform(spark, "{%s}" % WHOLE, '{"_type":"track_row"}', '{"_type":"warn"}', '{"_type":1}', "{cut", " ")
    assert [(r.line_no, r.missing) for r in rows] == [(1, []), (2, ["artist_id", "artist_query", "market", "track_id", "track_name", "ts"])]


def _runs(observations):
    """History rows by a plain loop over (track, time, popularity) tuples."""
    best, out = {}, []
    for track, at, popularity in observations:
        best[track, at] = max(popularity, best.get((track, at), 0))
    for track, mine in groupby(sorted((t, at, p) for (t, at), p in best.items()), lambda o: o[0]):
        runs = [list(run) for _, run in groupby(mine, lambda o: o[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        out += [(track, run[0][1], end, run[0][2], len(run)) for run, end in zip(runs, ends)]
    return sorted(out, key=lambda r: r[:2])


OBSERVED = "track_id string, at timestamp, popularity bigint"


def test_unusable_observations_do_not_count(spark):
    at = datetime(2024, 1, 1)
    tracks = spark.createDataFrame([("a", at, 5), ("", at, 5), ("b", at, None), ("c", at, 101)], "id string, fetched_at timestamp, popularity int")
    second = 1704067200
    records = spark.createDataFrame(
        [("a", 7, second), ("a", 7, second + 60), ("d", 3, None), ("d", 3, 253402300800), ("d", 3, 2**62), (None, 3, second), ("e", 0, 0)],
        "track_id string, track_popularity bigint, ts bigint")
    got = P.popularity_observations(tracks, records).collect()
    assert sorted(map(tuple, got)) == [("a", at, 7), ("a", at + timedelta(minutes=1), 7), ("e", datetime(1970, 1, 1), 0)]


def test_history_of_the_landed_tables(spark, sf001):
    records = C.conform_records(read_table(spark, sf001, "corpus_lines"))
    seen = [(r.id, r.fetched_at, r.popularity) for r in read_table(spark, sf001, "tracks").collect()]
    seen += [(r.track_id, datetime(1970, 1, 1) + timedelta(seconds=r.ts), r.track_popularity) for r in records.collect() if r.ts is not None]
    usable = [o for o in seen if o[0] and o[2] is not None and 0 <= o[2] <= 100]
    assert sorted(map(tuple, J.track_popularity_history(spark, sf001).collect()), key=lambda r: r[:2]) == _runs(usable)


def test_merging_days_equals_a_rebuild(spark, scratch):
    """Late and repeated observations split and join runs; a day may be repeated."""
    at = lambda day: datetime(2024, 1, day)
    days = {
        "2024-01-09": [("a", at(1), 5), ("a", at(8), 5), ("b", at(2), 1), ("c", at(9), 4)],
        "2024-01-10": [("a", at(4), 6), ("a", at(1), 5), ("b", at(1), 2), ("b", at(3), 1)],
        "2024-01-11": [("a", at(4), 5), ("a", at(4), 7), ("d", at(11), 0)]}
    previous, seen = None, []
    for day, rows in days.items():
        seen += rows
        for _ in range(2):
            got = J.merge_popularity(spark, f"{scratch}/store", spark.createDataFrame(rows, OBSERVED), day, previous)
        assert sorted(map(tuple, got.select("track_id", "valid_from", "valid_to", "popularity", "observations").collect()), key=lambda r: r[:2]) == _runs(seen)
        previous = day
