"""Snapshot records with the results worked out by hand. The records and the
seed artist are made up for the test."""

import json

import pytest

from conftest import lines_frame
from cratedig.operators import corpus as C
from cratedig.sources.snapshot_lines import parsed_records

#: Record, and its country, ISRC, Portuguese and seed signals.
SIGNALS = [
    ('{"artist_country": "br", "isrc": "BRX", "track_name": "Sol"}', (1, 1, 0, 0)),
    ('{"artist_country_primary": "US", "artist_country": "BR", "isrc": "brz", "track_name": "dia de sol"}', (0, 1, 1, 0)),
    ('{"artist_country_primary": "", "artist_country": "BR", "track_name": "verão"}', (1, 0, 1, 0)),
    ('{"artist_name": "mc CÉU", "track_name": "Não"}', (0, 0, 1, 1)),
    ('{"artist_name": 0, "primary_artist": "MC Céu", "title": "vou sem medo", "isrc": "US1"}', (0, 0, 1, 1)),
    ('{"artist_name": "MC Ceu", "isrc": "BR5", "track_name": "um"}', (0, 1, 1, 0)),
    ('{"track_name": false, "title": "com", "artist_country": "BR"}', (1, 0, 1, 0)),
    ('{"album_name": "do", "isrc": "BR1", "external_ids": {"isrc": "US"}}', (0, 1, 1, 0)),
    # Fewer than two signals: an empty list is a title, a part of a word is no word, the ISRC must be at the top.
    ('{"track_name": [], "title": "com", "artist_country": "BR"}', None),
    ('{"track_name": "pode", "isrc": "BR2"}', None),
    ('{"track_name": "por", "external_ids": {"isrc": "BR"}}', None),
    ('{"artist_name": "MC Ceu", "track_name": "para"}', None),
]

#: Title, and whether it passes the strict filter.
TITLES = [
    ({"track_name": "Baile de favela"}, True), ({"track_name": "SENTA \t  novinha"}, True), ({"album_name": "funk"}, True),
    ({"track_name": "", "title": "Você"}, True), ({"track_name": "sol", "title": "Você"}, False), ({"track_name": "baile!"}, False),
    ({"track_name": "Que", "album_name": "siempre"}, False), ({"track_name": "corazón de"}, False), ({"track_name": "Corazón"}, False),
    ({"track_name": "tu com"}, False), ({}, False), ({"track_name": None, "album_name": 7}, False),
]


def test_signals(spark):
    seeds = spark.createDataFrame([("f", 1, " MC Céu\r"), ("f", 2, "")], "seed_file string, line_no bigint, line string")
    rows = C.score_corpus(parsed_records(lines_frame(spark, [line for line, _ in SIGNALS])), seeds).collect()
    got = {r.line_no: (r.country_score, r.isrc_score, r.pt_hint, r.seed_match) for r in rows}
    assert got == {i: signals for i, (_, signals) in enumerate(SIGNALS, 1) if signals}


def test_strict_titles(spark):
    lines = [json.dumps(record, ensure_ascii=False) for record, _ in TITLES]
    want = {i for i, (_, kept) in enumerate(TITLES, 1) if kept}
    assert {r.line_no for r in C.strict_portuguese(parsed_records(lines_frame(spark, lines))).collect()} == want


NUMBERS = ('{"a": 1.0, "b": 1e2, "c": NaN, "d": 12345678901234567890.0, "e": 1234567890123456789012345678901234567890, '
           '"f": [1.50, {"g": -0.10}], "h": "7, 8.0 \\" 9 ", "i": 12345678901234567890, "track_id": 1.0}')


def test_shared_sample_keeps_values_as_written(spark):
    kept = C.sanitized_sample(parsed_records(lines_frame(spark, ["", NUMBERS, '{"isrc": 1}', '{"z": 1}'])), 2).collect()
    assert [(r.line_no, r.kept_keys) for r in kept] == [(2, list("abcdefhi")), (3, [])]
    assert kept[0].record == NUMBERS.replace(', "track_id": 1.0', "").replace('": ', '":').replace(", \"", ',"').replace("1.50, {", "1.50,{") and kept[1].record == "{}"


def test_ids_that_are_no_strings_keep_their_text(spark):
    ids = ["1.0", "1", '"1"', "1e2", "null", "[1.0]", "12345678901234567890.0"]
    lines = [f'{{"artist_country": "BR", "isrc": "BR", "track_name": "sol", "track_id": {i}}}' for i in ids]
    lines += ['{"artist_country": "BR", "isrc": "BR", "track_name": "que", "track_id": 1.0}']
    seeds = spark.createDataFrame([], "seed_file string, line_no bigint, line string")
    got = {(r.track_id, r.side): r.n for r in C.corpus_diff(C.score_corpus(parsed_records(lines_frame(spark, lines)), seeds)).collect()}
    assert got == {(i, "full_only"): n for i, n in [("1.0", 1), ("1", 2), ("1e2", 1), (None, 1), ("[1.0]", 1), ("12345678901234567890.0", 1)]}


@pytest.mark.parametrize("words,found", [(" cómo ", 1), (" CANCIÓN ", 1), ("cómo ", 0), (" como ", 0)])
def test_leak_audit(spark, words, found):
    assert C.spanish_leak_audit(lines_frame(spark, [f'{{"t": "x{words}y"}}'])).count() == found
