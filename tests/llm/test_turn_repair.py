"""Conversation repair compared with a search over all edits. The chat turns are
made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from cratedig.llm import turn_repair as T

SOUND = re.compile(r"(s?(ua)+)?")


def _cheapest(turns):
    """Price, edits and result of the cheapest repair: states (turns read,
    role initials so far) are visited by price, then by edits."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while queue:
        price, edits, at, last, done = heapq.heappop(queue)
        initials = "".join(r[:1] for r, _ in done)
        key = (at, last, len(done) > 0 and initials[0] == "s" and len(done) == 1)
        if at == len(turns) and SOUND.fullmatch(initials):
            return price, edits, done
        if key in seen:
            continue
        seen.add(key)
        follow = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (price + 5, edits + "I", at, follow[0], (*done, (follow, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (price + 2, edits + "D", at + 1, last, done))
            if fault not in ("blank", "duplicate"):
                stays = 5 * (fault == "truncated")
                heapq.heappush(queue, (price + stays + 1, edits + "R", at + 1, follow[0], (*done, (follow, text))))
                if role[:1] == follow[0] or (role[:1] == "s" and not done):
                    heapq.heappush(queue, (price + stays, edits + "K", at + 1, role[:1], (*done, (role, text))))


def _expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
    turns, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None
        turns.append((role, text, fault))
        seen.add((role, text))
    known = {t for t, _, _ in rows if t is not None}
    price, edits, done = _cheapest(turns)
    return (max(known) - min(known) + 1 - len(known) if known else 0, *(sum(f == name for _, _, f in turns) for name in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), price, edits,
            hashlib.sha256("\n".join(f"{r}:{x}" for r, x in done).encode()).hexdigest())


@pytest.mark.parametrize("bits", [1, 4])
def test_repairs_equal_a_search_over_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(T, "_BLOCK_BITS", bits)
    draw, talks = random.Random(8), {}
    for conv in range(150):
        n = draw.randint(1, 12) if conv else 90
        talks[conv] = [(draw.choice([None, *range(n)]), draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                        draw.choice(["Yes.", "No!", "why", "", None, " \n", "One more?\t", "end. ", f"text {draw.random()}."])) for _ in range(n)]
    rows = [(c, *turn, 1) for c, turns in talks.items() for turn in turns]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, at int")
    ids = spark.createDataFrame([(c,) for c in [*talks, -5]], "conv_id int")
    got = {r[0]: tuple(r)[1:] for r in T.repair_report(turns, ids).collect()}
    assert got.pop(-5) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got == {c: _expected(turns) for c, turns in talks.items()}


def test_repair_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert T.repair_report(empty, empty.select("conv_id")).collect() == []
