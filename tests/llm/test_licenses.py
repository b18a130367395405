"""Licence search on small texts made up for the test."""

import re

from cratedig.llm import licenses as L


def _words(text):
    lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "").encode()
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


TEXTS = [None, "", "no licence here", "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
         "cc by cc by, CC-BY! é cc BYé", "Released under the MIT License. mit\nlicense", "Licensed under the Apache License, Version 2.0.",
         "apache licenses", "x " * 5000 + "MIT license"]


def test_named_licenses_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, places string")
    got = {r.text: r.licenses for r in L.find_licenses(docs).collect()}
    for text in TEXTS:
        words = _words(text)
        want = sorted((i, i + len(p.split()), label) for p, label in L.PHRASES for i in range(len(words))
                      if words[i:i + len(p.split())] == p.encode().split())
        named = {label for _, label in L.PHRASES}
        assert got[text].n_words == len(words)
        assert sorted(tuple(p) for p in got[text].places if p.label in named) == want


def test_templates_may_leave_out_and_replace_words():
    scan = L.TemplateAutomaton((("copyright [[c]] <<1-3>> all [[the [[good]]]] rights", "x"),)).scan
    yes = ["Copyright (c) Ann all rights", "copyright Ann B. Cee all the rights", "copyright c all the good rights"]
    no = ["copyright all rights", "copyright a b c d e all rights", "copyright ann all good rights", "copyright ann all the"]
    assert [len(scan(t.encode())[1]) for t in yes + no] == [1] * 3 + [0] * 4


def test_mandatory_wording_must_be_complete():
    scan = L.TemplateAutomaton(L.TEMPLATES).scan
    mit = next(markup for markup, label in L.TEMPLATES if label == "mit-text").replace("[[including the next paragraph]]", "").encode()
    assert [p.label for p in scan(mit)[1]] == ["mit-text"] and scan(mit.replace(b"sublicense", b"license"))[1] == []


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = b"mit license, the apache license. " * 40 + b"x" * 300 + b" gnu general public license version 3"
    whole = L.TemplateAutomaton(L.PHRASES + L.TEMPLATES).scan(text)
    for size in (1, 7, 64):
        monkeypatch.setattr(L, "_PIECE", size)
        assert L.TemplateAutomaton(L.PHRASES + L.TEMPLATES).scan(text) == whole


def test_licenses_of_an_empty_table(spark):
    assert L.find_licenses(spark.createDataFrame([], "doc_id int, text string")).collect() == []
