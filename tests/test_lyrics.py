"""The lyrics chain, compared with plain loops over the same tables and with
small songs made up for the test."""

import math
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from cratedig.operators import lyrics as L
from cratedig.operators.corpus import ES_STRICT_WORDS, PT_STRICT_WORDS
from cratedig.plans import lyrics_jobs as J
from cratedig.plans.catalog_jobs import flatten_tracks
from cratedig.sources.tables import read_table

LYRICS = "track_id string, source string, text string, fetched_at timestamp"


def _words(line):
    return tuple(w for w in re.split(r"[\W_]+", line.lower()) if w)


def _portuguese(words):
    pt, es = sum(w in PT_STRICT_WORDS for w in words), sum(w in ES_STRICT_WORDS for w in words)
    return pt / (pt + es) if pt + es else None


def _lines(rows):
    """{track: [(line_no, words, share)]} of (track, source, text, fetched_at) rows."""
    out, best = {}, {}
    for track, source, text, fetched in rows:
        if text and _words(text):
            age = -fetched.timestamp()
            best[track] = min(best.get(track, (age, source, text)), (age, source, text))
    for track, (_, _, text) in best.items():
        kept, whole = {}, _portuguese(_words(text))
        for number, line in enumerate(text.split("\n"), 1):
            words = _words(line)
            share = _portuguese(words)
            share = (whole or 0.0) if share is None else share
            if words and share >= 0.65:
                kept.setdefault(words, (number, words, share))
        if sum(map(len, kept)) >= 50:
            out[track] = list(kept.values())
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _songs(spark, folder):
    """{track: (isrc, year, [words of each line])} of the corpus."""
    lines = _lines([tuple(r[c] for c in ("track_id", "source", "text", "fetched_at")) for r in read_table(spark, folder, "lyrics").collect()])
    isrcs = {r.track_id: (r.isrc or "").upper() or None for r in flatten_tracks(spark, folder).collect()}
    years, found = defaultdict(set), defaultdict(set)
    for a in read_table(spark, folder, "albums").collect():
        if re.fullmatch("[0-9]{4}", (a.release_date or "")[:4]) and a.release_date[:4] != "0000":
            years[a.id].add(int(a.release_date[:4]))
    recordings = defaultdict(list)
    for track in lines:
        recordings[isrcs.get(track) or (track,)].append(track)
    of = {track: key for key, tracks in recordings.items() for track in tracks}
    for t in read_table(spark, folder, "album_tracks").collect():
        if t.id in of:
            found[of[t.id]] |= years[t.album_id]
    size = lambda track: sum(len(words) for _, words, _ in lines[track])
    best = {key: min(tracks, key=lambda t: (-size(t), t)) for key, tracks in recordings.items()}
    return {t: (isrcs.get(t), min(found[key]), [w for _, w, _ in lines[t]]) for key, t in best.items() if found[key] and 2005 <= min(found[key]) <= 2025}


def test_lines_of_the_landed_lyrics(spark, folder):
    rows = [tuple(r[c] for c in ("track_id", "source", "text", "fetched_at")) for r in read_table(spark, folder, "lyrics").collect()]
    want = {(track, n): (len(words), share) for track, lines in _lines(rows).items() for n, words, share in lines}
    assert {(r.track_id, r.line_no): (r.words, r.pt_share) for r in J.prepare_lyric_lines(spark, folder).collect()} == want


def test_corpus_is_written_and_read_back(spark, folder, scratch):
    want = _songs(spark, folder)
    got = {r.track_id: r for r in J.write_lyrics_corpus(spark, folder, f"{scratch}/corpus").collect()}
    assert {t: (r.isrc, r.release_year, sorted(map(tuple, r.lyric))) for t, r in got.items()} == {t: (i, y, sorted(w)) for t, (i, y, w) in want.items()}
    for r in got.values():
        words = [w for line in r.lyric for w in line]
        assert (r.lines, r.words, r.distinct_words) == (len(r.lyric), len(words), len(set(words)))


def test_lexical_change_of_the_corpus(spark, folder):
    early, late, songs = Counter(), Counter(), Counter()
    for _, year, lines in _songs(spark, folder).values():
        words = [w for line in lines for w in line]
        (early if year < 2015 else late).update(words)
        songs.update((w, year < 2015) for w in set(words))
    got = {r.word: r for r in J.lyrics_lexical_change(spark, folder).collect()}
    assert got.keys() == early.keys() | late.keys()
    e, l = early.total(), late.total()
    for word, r in got.items():
        a, b = early[word], late[word]
        part = lambda n, total: n * math.log(n * (e + l) / (total * (a + b))) if n else 0
        assert (r.n_early, r.n_late, r.songs_early, r.songs_late) == (a, b, songs[word, True], songs[word, False])
        assert r.log_likelihood == pytest.approx(2 * (part(a, e) + part(b, l)), abs=0.00051)
        assert r.rate_early == (pytest.approx(1000 * a / e) if e else None) and r.rate_late == (pytest.approx(1000 * b / l) if l else None)


def test_lines_are_judged_cleaned_and_counted(spark):
    """A made-up song: Windows line ends, blank lines, a refrain in capitals."""
    long = "que noite linda " + " ".join(f"palavra{i}" for i in range(45))
    text = "\r\n".join(["Vem, DANÇA comigo!", "   ", long, "la la la", "¿cómo estás corazón?", "vem  dança COMIGO", "", "que siempre nunca"])
    at = datetime(2024, 1, 1)
    rows = [("t", "b", text, at), ("t", "c", "older", datetime(2023, 1, 1)), ("t", "a", " \n ", datetime(2025, 1, 1)), ("t", "c", text + "\nque", at),
            ("short", "a", "que de", at), ("u", "a", None, at)]
    got = L.lyric_lines(spark.createDataFrame(rows, LYRICS)).orderBy("line_no").collect()
    # The whole lyric has 2 Portuguese markers (que, que) and 5 Spanish ones, so lines without markers go.
    assert [(r.track_id, r.line_no) for r in got] == []
    fewer = text.replace("¿cómo estás corazón?", "").replace("que siempre nunca", "")
    got = L.lyric_lines(spark.createDataFrame([("t", "a", fewer, at)], LYRICS)).orderBy("line_no").collect()
    assert [(r.line_no, len(r.words), r.pt_share) for r in got] == [(1, 3, 1.0), (3, 48, 1.0), (4, 3, 1.0)]


def test_equal_rates_have_no_likelihood(spark):
    songs = [("a", 2010, 4, [["x", "y"], ["x", "y"]]), ("b", 2020, 2, [["x", "y"]])]
    got = L.lexical_change(spark.createDataFrame(songs, "track_id string, release_year bigint, words bigint, lyric array<array<string>>")).collect()
    assert {(r.word, r.n_early, r.n_late, str(r.log_likelihood)) for r in got} == {("x", 2, 1, "0.0"), ("y", 2, 1, "0.0")}
