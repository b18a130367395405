"""Whole-table jobs compared with plain-Python versions of the rules, on the
landed sample data and on the small table with nulls and repeated keys."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from cratedig.functions.text import normalize_name, normalize_title
from cratedig.plans import catalog_jobs, corpus_jobs


def _rows(path, table, cols):
    t = pq.read_table(f"{path}/{table}.parquet", columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def lines(root):
    return _rows(root, "corpus_lines", ["file", "line_no", "line"])


@pytest.fixture(scope="module")
def seeds_lc(root):
    return brute.seeds_lower([r[0] for r in _rows(root, "seeds", ["line"])])


def test_parse_status(spark, root, lines):
    got = {(r.file, r.line_no): (r.status, r.record_type, r.key_count)
           for r in corpus_jobs.parse_snapshot_lines(spark, root).collect()}
    want = {}
    for f, n, line in lines:
        status, obj = brute.parse(line)
        rtype = None
        if status == "ok":
            t = obj.get("_type", "corpus") if "_type" in obj else "corpus"
            rtype = t if isinstance(t, str) else None
        want[(f, n)] = (status, rtype, len(obj) if status == "ok" else None)
    assert got == want


def test_dedup_report_law(spark, root):
    rows = corpus_jobs.dedup_report(spark, root).collect()
    overall = [r for r in rows if r.file is None]
    assert len(overall) == 1
    assert all(r.kept + r.dropped == r.total for r in rows)
    assert overall[0].total == sum(r.total for r in rows if r.file is not None)


@pytest.fixture(scope="module")
def places(spark, root):
    """(file, line_no) of the lines that scoring and the strict filter keep. Both are tested by hand-worked examples."""
    jobs = {"scored": corpus_jobs.score_corpus, "strict": corpus_jobs.strict_portuguese}
    return {name: {(r.file, r.line_no) for r in job(spark, root).collect()} for name, job in jobs.items()}


def test_funnel_counts_what_the_jobs_keep(spark, root, lines, places):
    status = Counter(brute.parse(line)[0] for _, _, line in lines)
    funnel = corpus_jobs.corpus_funnel(spark, root).collect()[0]
    assert (funnel.read, funnel.parsed) == (status["ok"] + status["bad"], status["ok"])
    assert (funnel.accepted, funnel.strict) == (len(places["scored"]), len(places["scored"] & places["strict"]))


def test_seed_match_flags(spark, root, lines, seeds_lc):
    got = {(r.file, r.line_no): r.seed_match for r in corpus_jobs.seed_match_flags(spark, root).collect()}
    want = {}
    for f, n, line in lines:
        status, obj = brute.parse(line)
        if status != "ok":
            continue
        name = next((obj[k] for k in ("artist_name", "primary_artist") if isinstance(obj.get(k), str) and obj[k]), None)
        if name is not None:
            want[(f, n)] = name.lower() in seeds_lc
    assert got == want


def test_canonical_names_cover_every_name(spark, root):
    rows = catalog_jobs.canonical_names(spark, root).collect()
    names = {r[0] for r in _rows(root, "artists", ["name"]) + _rows(root, "tracks", ["name"]) if r[0] is not None}
    assert {r.text for r in rows} == names and len(rows) == len(names)
    for r in rows:
        assert re.fullmatch(r"([a-z0-9]+( [a-z0-9]+)*)?", r.name_key)
        assert r.canonical == " ".join(r.canonical.split()) == r.canonical.lower()


def test_album_titles_are_stable(spark, root):
    rows = catalog_jobs.normalize_album_titles(spark, root).collect()
    assert {r.name for r in rows} == {r[0] for r in _rows(root, "albums", ["name"])}
    again = spark.createDataFrame([(r.base_title,) for r in rows], "t string").select("t", normalize_title(F.col("t")).alias("u"))
    assert again.filter("t <> u").count() == 0


def test_resolve_scores(spark, root):
    found = catalog_jobs.resolve_seed_artists(spark, root)
    for r in found.withColumns({"a": normalize_name(F.col("seed")), "b": normalize_name(F.col("artist_name"))}).collect():
        if r.artist_id:
            a, b = r.a, r.b
            assert r.score == pytest.approx(200.0 * brute.lcs(a, b) / (len(a) + len(b)) if a or b else 0.0)


def _year_prefix(obj):
    v = obj.get("album_release_date")
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v[:4]):
        return int(v[:4])
    return -1


def test_diff_counts_the_ids_that_the_strict_filter_drops(spark, root, lines, places):
    ids = {(f, n): brute.parse(line)[1].get("track_id") for f, n, line in lines if (f, n) in places["scored"]}
    assert all(i is None or isinstance(i, str) for i in ids.values())  # others: see the hand-worked examples
    got = {(r.track_id, r.side): r.n for r in corpus_jobs.corpus_diff(spark, root).collect()}
    assert got == Counter((i, "full_only") for place, i in ids.items() if place not in places["strict"])
