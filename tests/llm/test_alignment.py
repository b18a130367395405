"""Tokenizer alignment compared with a version that looks at one document at a time."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cratedig.llm.token_alignment import align_tokenizers
from cratedig.llm.tokens import default_tokenizer

TEXTS = ["hello world, tokenizers differ", "hello world", None, "", " ", "  two  spaces\n\n\tend ", "<|endoftext|> <s> <0x41>", "▁ changed by one side",
         "漢字 and 😀½ é", "unbelievably antidisestablishmentarianism", "hello world", "x" * 3000, "a\x00b\r\n", "the hello of the world " * 300]


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")



def _alone(texts, pieces):
    """The expected rows, one document after the other."""
    a_model, b_model = Tokenizer.from_file(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=pieces)
    a_model.encode_special_tokens = True
    found, docs = [], Counter()
    for text in texts:
        spans = []
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False)
            sizes_b = [1 if b_model.is_byte(i) else len(b_model.id_to_piece(i).replace("▁", " ").encode()) for i in b_model.encode(text)]
            # A byte-level token has one character for each byte.
            spans = [(a.ids, [len(t) for t in a.tokens]), (b_model.encode(text), sizes_b)]
            spelled = "".join(chr(int(p[3:5], 16)) if b_model.is_byte(i) else p.replace("▁", " ")
                              for i, p in ((i, b_model.id_to_piece(i)) for i in spans[1][0]))
            if "▁" in text or (spelled.isascii() and spelled != " " + text):
                spans = []
        groups = []
        if spans:
            ends = [[sum(sizes[:i + 1]) for i in range(len(sizes))] for _, sizes in spans]
            start = 0
            for cut in sorted(set(ends[0]) & set(ends[1])):
                groups.append([[i for i, end in zip(ids, e) if start < end <= cut] for (ids, _), e in zip(spans, ends)])
                start = cut
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        docs.update(links.keys())
        found.append((groups, links, [len(ids) for ids, _ in spans] or [0, 0]))
    best = Counter()
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    for groups, links, sizes in found:
        text = ";".join(",".join(map(str, xs)) + "|" + ",".join(map(str, ys)) for xs, ys in groups)
        yield (*sizes, len(groups), links.total(), sum(n for (x, y), n in links.items() if docs[x, y] == best[x]),
               sum(n * docs[pair] for pair, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("parts", [1, 3])
def test_alignment_equals_one_document_at_a_time(spark, pieces, parts):
    rows = [(i // 2, t, 5) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, slots int").repartition(parts)
    got = align_tokenizers(docs, default_tokenizer(), pieces)
    assert sorted(map(tuple, got.collect())) == sorted((i, *row) for (i, _, _), row in zip(rows, _alone(TEXTS, pieces)))


def test_alignment_of_an_empty_table(spark, pieces):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert align_tokenizers(empty, default_tokenizer(), pieces).collect() == []
