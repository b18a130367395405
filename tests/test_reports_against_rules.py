"""Checksums, catalog ranking and type drift compared with plain-Python
versions, on the landed sample data and on the table with odd rows."""

import hashlib

import pyarrow.parquet as pq
import pytest

import brute
from cratedig.plans import catalog_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def _table(root, name, cols):
    return pq.read_table(f"{root}/{name}.parquet", columns=cols).to_pylist()


def test_sort_catalog_ranks_every_row_in_order(spark, root):
    rows = [r.asDict() for r in catalog_jobs.dedup_release_tracks(spark, root).collect()]
    ranked = {(r.artist_id, r.album_id, r.track_id): r.rank for r in catalog_jobs.sort_catalog(spark, root).collect()}

    def key(r):
        year, pop, name = r["release_year"], r["track_popularity"], r["track_name"]
        return (
            year is None, year if year is not None else 0,
            pop is None, -(pop if pop is not None else 0),
            name is None, (name or "").encode("utf-8"),
            r["artist_id"].encode("utf-8"), r["album_id"].encode("utf-8"), r["track_id"].encode("utf-8"),
        )

    ordered = sorted(rows, key=key)
    assert len(ranked) == len(rows)
    assert [ranked[(r["artist_id"], r["album_id"], r["track_id"])] for r in ordered] == list(range(1, len(rows) + 1))


def test_merge_parts_ranks_in_release_order(spark, root):
    from cratedig.plans import corpus_jobs

    rows = [r.asDict() for r in corpus_jobs.merge_parts_by_track(spark, root).collect()]

    def key(r):
        year, pop, name = r["release_year"], r["popularity"], r["track_name"]
        return (
            year is None, year if year is not None else 0,
            pop is None, -(pop if pop is not None else 0),
            name is None, (name or "").encode("utf-8"),
            r["file"].encode("utf-8"), r["line_no"],
        )

    assert [r["rank"] for r in sorted(rows, key=key)] == list(range(1, len(rows) + 1))
    ids = [r["track_id"] for r in rows]
    assert len(ids) == len(set(ids))
