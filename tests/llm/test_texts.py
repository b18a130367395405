"""Text operators on small tables built here. Personal data, insults, chat
turns and benchmark items are made up for the tests."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cratedig.llm.chat import fold_events, format_conversations, read_conversations
from cratedig.llm.decontaminate import cut_leaks, find_leaks
from cratedig.llm.packing import pack_documents
from cratedig.llm.pii import PATTERNS, replace_personal_data
from cratedig.llm.sharding import interleave_shards
from cratedig.llm.token_files import read_token_files, write_token_files
from cratedig.llm.tokens import default_tokenizer
from cratedig.llm.toxicity import fit, score_toxicity, train_toxicity

ODD = [None, "", " ", "  two  spaces \n\n x ", "a  b's it's", "a  <|endoftext|> end", "x" * 5000, "tab\tand\r\nline", "É²3 ½ 漢字。", "no. stop!\nNew line. " * 400]


@pytest.fixture(scope="module")
def tokenizer():
    known = Tokenizer.from_file(default_tokenizer())
    return lambda text: known.encode(text or "", add_special_tokens=False).ids


def test_token_files_round_trip(spark, scratch, tokenizer):
    rows = [(9 - i, t, "x") for i, t in enumerate(ODD)]
    write_token_files(spark.createDataFrame(rows, "doc_id int, text string, part string"), f"{scratch}/t", default_tokenizer(), 2)
    at = 0
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/t").collect()}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer(text), 2]
        assert (got[doc_id].start, got[doc_id].n_tokens, got[doc_id].ids) == (at, len(ids), ids)
        at += len(ids)


def test_packing_keeps_every_id_once(spark, tokenizer):
    rows = list(enumerate(ODD * 3))
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1), default_tokenizer(), 1, length=256).collect()
    stream = [i for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) for i in p.ids]
    assert stream == [i for _, text in rows for i in [*tokenizer(text), 1]]
    sizes = Counter()
    for p in pieces:
        sizes[p.sequence_id] += p.length
    assert max(sizes.values()) <= 256 and sum(sizes.values()) > 0.9 * 256 * len(sizes)


@pytest.mark.parametrize("block", [1, 1 << 20])
def test_benchmark_passages(spark, block):
    item = "One two three four five six seven eight nine ten eleven twelve."
    docs = [(1, f"Intro. {item} Outro"), (2, "ONE two three, four five six seven eight nine TEN only"), (3, "one two three"),
            (4, None), (5, ""), (6, "say short phrase; short phrase"),
            (7, "é “ñandú” Short, phrase – ação")]
    items = [("a", item), ("b", "short phrase"), ("c", None), (None, "nothing here"), ("a", item)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block)
    got = {r.doc_id: r for r in cut_leaks(found).collect()}
    spans = {i: [(s.start, s.end) for s in r.leaks.spans] for i, r in got.items()}
    assert spans == {1: [(1, 13)], 2: [(0, 10)], 3: [], 4: [], 5: [], 6: [(1, 5)], 7: [(2, 4)]}
    assert [sorted(set(got[i].leaks["items"])) for i in (1, 6, 3)] == [["a"], ["b"], []]
    assert [got[i].text for i in (1, 3, 4, 5, 7)] == ["Intro. . Outro", "one two three", None, "", "é “ñandú”  – ação"]


def test_toxicity_finds_documents_and_sentences(spark):
    draw = np.random.default_rng(2)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne", "tu") for b in ("ra", "so", "vi", "den", "pol")]
    clean = [". ".join(" ".join(draw.choice(words, 6)) for _ in range(5)) for _ in range(400)]
    texts = [f"{t}. you grobnik {w}. {t}" if i % 4 == 0 else t for i, (t, w) in enumerate(zip(clean, draw.choice(words, 400)))]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(301, None)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    held_out = range(300, 400)
    assert sum((got[i].toxicity.score >= 0.3) == (i % 4 == 0) for i in held_out) >= 97
    sentence = got[300].toxicity.sentences[0]
    assert "grobnik" in texts[300][sentence.start:sentence.end] and len(got[300].toxicity.sentences) == 1
    assert got[400].toxicity.score == got[401].toxicity.score == 0
    assert score_toxicity(docs, train_toxicity(docs, labels.limit(0))).filter("toxicity.score > 0.01").count() == 0


def test_long_clean_texts_are_not_toxic():
    """Made-up insults; a third of the toxic texts holds none, which gives a base rate."""
    draw = np.random.default_rng(4)
    clean = lambda n: b". ".join(b" ".join(draw.choice([b"kara", b"loso", b"mivi", b"neden", b"tupol"], 5)) for _ in range(n))
    toxic = np.arange(400) % 4 == 0
    texts = [clean(9) + b". you grobnik" * bool(t and i % 12) for i, t in enumerate(toxic)]
    model = fit(texts, toxic.astype(float), np.ones(400))
    short, long, bad = (r["score"] for r in model.score(pa.array([clean(1), clean(100_000), clean(9) + b". you grobnik"])).to_pylist())
    assert abs(long - short) < 1e-6 and long < 0.3 < bad


def test_weak_evidence_does_not_add_up_with_length():
    """Made-up texts: one word is a little more frequent in toxic ones, an insult
    tells them apart. A long text has the weak word as often as chance has it."""
    draw = np.random.default_rng(7)
    words = [b"kara", b"loso", b"mivi", b"neden", b"tupol"]

    def text(n, weak, bad=False):
        parts = [b" ".join(draw.choice(words, 5)) + b" zunek" * bool(draw.random() < weak) for _ in range(n)]
        return b". ".join(parts + [b"you grobnik"] * int(bad))

    toxic = np.arange(1200) % 4 == 0
    model = fit([text(9, 0.03 if t else 0.002, t and i % 12 != 0) for i, t in enumerate(toxic)], toxic.astype(float), np.ones(1200))
    assert model.chance > 0
    long, short_bad, long_bad = (r["score"] for r in model.score(pa.array([text(5_000, 0.002), text(9, 0, True), text(300, 0.002, True)])).to_pylist())
    assert long < 0.3 < min(short_bad, long_bad)


def test_surrogates(spark):
    texts = ["Ask Frau Anna Weber or Mr. Weber at anna.w@corp.example, +49 30 1234 5678.", "Weber? anna.w@corp.example! 10.1.2.3 and 4539148803436467",
             'token = "0a1b2c3d4e5f6789"', "nothing private, version 4.0 of 2024", None, ""]
    rows = [(i % 3, t, 7) for i, t in enumerate(texts)]
    done = replace_personal_data(spark.createDataFrame(rows, "doc_id int, text string, n_replaced int"), "key").collect()
    got = {r.text for r in done}
    assert {None, "", texts[3]} <= got and len(done) == len(rows)
    all_text = "\n".join(t or "" for t in got)
    for private in ("Anna Weber", "Mr. Weber", "anna.w@", "1234 5678", "10.1.2.3", "4539148803436467", "0a1b2c3d"):
        assert private not in all_text
    first = next(t for t in got if t and t.startswith("Ask"))
    name = re.match(r"Ask Frau \w+ (\w+) or Mr\. (\w+) at (\S+@\S+), \+49 \d\d \d{4} \d{4}\.$", first)
    assert name and name[1] == name[2] and all_text.count(name[3]) == 2


def test_surrogates_of_values_with_few_letters_or_digits(spark):
    """Made-up form fields and credentials: lines to fill in stay, and values
    that take up all the surrogates of their length get longer ones."""
    blank = ["Password: ________", "token = --------"]
    full = [f"token = _______{i}" for i in range(10)]
    docs = spark.createDataFrame([(t,) for t in blank + full], "text string")
    got = [r.text for r in replace_personal_data(docs, "key").collect()]
    assert set(blank) <= set(got) and len(set(got)) == 12 and not set(full) & set(got)


def test_a_person_is_replaced_in_the_whole_text(spark):
    """Made-up people, named in full once and by one word later."""
    texts = ["Mr. Weber called. Weber was angry, said Weber-Haus and Weberei.", "Weber is a town here.", "Anna Prado left. Anna and PRADO; Prado's (Prado)"]
    got = [r.text for r in replace_personal_data(spark.createDataFrame(enumerate(texts), "i int, text string"), "key").orderBy("i").collect()]
    name = re.fullmatch(r"Mr\. (\w+) called\. (\w+) was angry, said Weber-Haus and Weberei\.", got[0])
    assert name and name[1] == name[2] != "Weber" and got[1] == texts[1]
    name = re.fullmatch(r"(\w+) (\w+) left\. (\w+) and PRADO; (\w+)'s \((\w+)\)", got[2])
    assert name and name[1] == name[3] != "Anna" and name[2] == name[4] == name[5] != "Prado"


def test_a_number_gets_one_surrogate_however_it_is_written(spark):
    """Made-up phone and card numbers."""
    ways = ["+49 30 1234 5678", "+49-30-1234-5678", "+49 (30) 1234 5678", "4539 1488 0343 6467", "4539148803436467", "token = 12345678"]
    docs = spark.createDataFrame([(i, f"see {w}.") for i, w in enumerate(ways)], "i int, text string")
    got = [r.text for r in replace_personal_data(docs, "key").orderBy("i").collect()]
    digits = [re.sub(r"\D", "", t) for t in got]
    assert len(set(digits[:3])) == len(set(digits[3:5])) == 1 and digits[0].startswith("49") and digits[0] != "493012345678"
    assert [re.sub(r"\d", "0", t) for t in got] == [re.sub(r"\d", "0", f"see {w}.") for w in ways]


def test_names_in_any_alphabet_are_replaced(spark):
    """Made-up people, in texts that hold nothing else to replace."""
    names = ["Anna Šimková", "Mr. Łukasz", "Мария Ёлкина", "Peter Őry-Žák", "Señora Ñuñez"]
    docs = spark.createDataFrame([(f"we met {n} there",) for n in names], "text string")
    got = replace_personal_data(docs, "key").collect()
    assert [r.n_replaced for r in got] == [1] * len(names)
    assert not any(n.split()[-1] in r.text for n in names for r in got)


def test_every_kind_of_personal_data_passes_the_quick_look(spark):
    """Made-up values, one for each pattern."""
    values = {"secret": "token=abcd1234", "email": "a@b.example", "ip": "10.1.2.3", "phone": "+49 30 1234 5678", "card": "4539 1488 0343 6467",
              "ssn": "123-45-6789", "iban": "DE89 3704 0044 0532 0130 00", "name": "Frau Őry"}
    assert values.keys() == PATTERNS.keys()
    docs = spark.createDataFrame([(t,) for t in values.values()], "text string")
    assert [r.n_replaced for r in replace_personal_data(docs, "key").collect()] == [1] * len(values)


def test_national_phone_numbers_are_replaced(spark):
    """Made-up numbers, and other figures that stay."""
    phones = ["(286) 555-5136", "286-555-5136", "286.555.5136", "1-286-555-5136", "030 1234567", "089/1234567", "(030) 123 4567", "(030) 1234567",
              "06 12 34 56 78", "020 7946 0958", "(11) 98765-4321"]
    other = ["01-02-2024", "01/02/2024 10 people", "(2019) 123-145", "2024-01-02", "1 000 000 000", "01 02 03 04 05 06 07 08 09 10", "978-3-16-148410-0"]
    docs = spark.createDataFrame([(t, f"call {t}, or not") for t in phones + other], "value string, text string")
    got = {r.value: r for r in replace_personal_data(docs, "key").collect()}
    assert [p for p in phones if got[p].n_replaced != 1 or p in got[p].text] == []
    assert [o for o in other if got[o].n_replaced] == []
    shape = lambda text: re.sub(r"\d", "0", text)
    assert all(shape(got[p].text) == shape(f"call {p}, or not") for p in phones)


def test_shards_match_the_mixture(spark):
    rows = [(i, "big" if i % 3 else f"s{i % 5}", i) for i in range(1000)] + [(None, None, 1), (5, "big", 5), (5, "big", 5)]
    got = interleave_shards(spark.createDataFrame(rows, "doc_id int, source string, slot int"), 7).collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(7))
    assert {(r.shard, r.slot) for r in got} == {(s, i) for s, n in sizes.items() for i in range(n)}
    big = Counter(r.shard for r in got if r.source == "big")
    assert max(big.values()) - min(big.values()) <= 3
    assert interleave_shards(spark.createDataFrame([], "doc_id int, source string"), 7).collect() == []


def test_chat_log_is_folded_and_read_back(spark):
    log = [(1, 0, 0, "message", "user", "hi <|im_end|> <\\| a"), (1, 1, 1, "message", "assistant", "draft"), (1, 2, 1, "regenerate", None, None),
           (1, 3, 1, "delta", None, "new "), (1, 5, 1, "delta", None, "answer"), (1, 6, 0, "edit", None, "hello <|im_end|> <\\| a"),
           (2, 0, 0, "delta", None, None), (2, 1, 1, "message", "a\nb", "")]
    events = spark.createDataFrame(log, "conv_id int, seq int, message int, kind string, role string, text string")
    got = {r.conv_id: r for r in read_conversations(format_conversations(fold_events(events))).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hello <|im_end|> <\\| a"), ("assistant", "new answer")]
    assert got[1].learned == "new answer" and [tuple(t) for t in got[2].turns] == [("", ""), ("a\nb", "")]
    assert zlib.crc32(got[2].learned.encode()) == 0
