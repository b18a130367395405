"""The count model of word rates, against a direct search for the greatest
likelihood; and how well the corpus stands for the catalog."""

import math

import numpy as np
import pytest

from cratedig.operators import lyrics as L
from cratedig.operators.rates import fit_rate_trend, yearly_rates
from cratedig.plans import lyrics_jobs as J

COUNTED = "release_year bigint, words bigint, uses bigint, songs bigint"


def _likelihood(songs, a, b, d):
    total = 0.0
    for year, words, uses, n in songs:
        m = words * math.exp(a + b * (year - 2015))
        if d < 1e-9:
            total += n * (uses * math.log(m) - m - math.lgamma(uses + 1))
        else:
            r = 1 / d
            total += n * (math.lgamma(uses + r) - math.lgamma(r) - math.lgamma(uses + 1) + r * math.log(r / (r + m)) + uses * math.log(m / (r + m)))
    return total


def _songs(spread):
    draw = np.random.default_rng(3)
    year, words = draw.integers(2005, 2026, 400), draw.integers(50, 400, 400)
    mean = words * np.exp(-4 + 0.05 * (year - 2015))
    uses = draw.poisson(mean * (draw.gamma(1 / spread, spread, 400) if spread else 1))
    return [(int(y), int(w), int(u), 1) for y, w, u in zip(year, words, uses)]


@pytest.mark.parametrize("spread", [0.8, 0.05])
def test_no_nearby_model_is_likelier(spark, spread):
    songs = _songs(spread)
    fit = fit_rate_trend(spark.createDataFrame(songs, COUNTED))
    a = fit.a + fit.b * 2015
    best = _likelihood(songs, a, fit.b, fit.d)
    assert abs(fit.b - 0.05) < 4 * fit.b_error and fit.b_error < 0.05
    for da, db, dd in np.random.default_rng(0).normal(size=(60, 3)):
        for size in (1e-3, 1e-1):
            assert _likelihood(songs, a + da * size, fit.b + db * size / 10, fit.d * math.exp(dd * size)) < best
    slope = (_likelihood(songs, a, fit.b + 1e-5, fit.d) - _likelihood(songs, a, fit.b - 1e-5, fit.d)) / 2e-5
    assert abs(slope) * fit.b_error**2 < 1e-6


def test_even_songs_have_no_dispersion(spark):
    songs = [(year, 100, 10, 3) for year in range(2005, 2026)]
    fit = fit_rate_trend(spark.createDataFrame(songs, COUNTED))
    assert fit.d == 0 and fit.b == pytest.approx(0, abs=1e-9)
    rates = yearly_rates(spark.createDataFrame(songs, COUNTED), fit).collect()
    assert len(rates) == 21 and all(r.fitted_rate == pytest.approx(100) and (r.songs, r.words, r.uses, r.rate) == (3, 300, 30, 100) for r in rates)


@pytest.mark.parametrize("songs, fits", [
    ([], False), ([(2010, 100, 0, 5), (2011, 100, 0, 5)], False), ([(2010, 100, 5, 2)], False),
    ([(2010, 100, 5, 2), (2011, 100, 0, 2)], False), ([(2010, 100, 5, 2), (2009, 100, 0, 2), (2011, 100, 0, 2)], True),
    ([(2010, 100, 5, 2), (2011, 100, 1, 2)], True)])
def test_whether_a_finite_model_exists(spark, songs, fits):
    counted = spark.createDataFrame(songs, COUNTED)
    fit = fit_rate_trend(counted)
    assert (fit is not None) == fits
    assert all((r.fitted_rate is not None) == fits for r in yearly_rates(counted, fit).collect())


def test_yearly_figures_and_model_are_written(spark, sf001, scratch):
    years = J.command_verbs_by_year(spark, sf001, out=f"{scratch}/report").collect()
    corpus = J.write_lyrics_corpus(spark, sf001).collect()
    for r in years:
        words = [w for song in corpus if song.release_year == r.release_year for line in song.lyric for w in line]
        assert (r.words, r.commands) == (len(words), sum(w in J.COMMAND_VERBS for w in words))
    assert {r.release_year for r in years} == {song.release_year for song in corpus}
    model = spark.read.csv(f"{scratch}/report/model", header=True, inferSchema=True).first()
    assert all(r.fitted_rate == pytest.approx(1000 * math.exp(model.a + model.b * r.release_year)) for r in years)
    assert spark.read.csv(f"{scratch}/report/years", header=True).columns == ["release_year", "songs", "words", "commands", "rate", "fitted_rate"]


def test_coverage_by_year_and_origin(spark):
    """Made-up catalog: t1 and t2 are one recording, t3 has no ISRC, t4 was never
    fetched, t5 lies outside the years, t6 has no album with a year."""
    frame = spark.createDataFrame
    isrcs = frame([("t1", "br1"), ("t2", "BR1"), ("t3", ""), ("t5", "BR5"), ("t6", "US6"), ("t7", "US7")], "track_id string, isrc string")
    listed = frame([("x", "t1"), ("y", "t2"), ("y", "t3"), ("y", "t4"), ("z", "t5"), ("n", "t6"), ("y", "t7"), ("y", "t7")], "album_id string, id string")
    albums = frame([("x", "2012-01-01"), ("y", "2010"), ("z", "1999"), ("n", None), ("y", "2010")], "id string, release_date string")
    got = L.corpus_coverage(frame([("t1",), ("t3",)], "track_id string"), isrcs, listed, albums)
    rows = {(r.release_year, r.brazilian): tuple(r)[2:] for r in got.collect()}
    assert rows == {(2010, True): (1, 1, 1.0, 0.5), (2010, False): (3, 1, pytest.approx(1 / 3), 1.5)}
    assert all(r.weight is None for r in L.corpus_coverage(frame([], "track_id string"), isrcs, listed, albums).collect())
