"""Repair of conversations whose turns are damaged.

A sound conversation is one optional system turn, then user and assistant turns
in alternation, or nothing. Turns may be kept, given the other role, deleted or
inserted at fixed prices; the repair is the cheapest such edit. The turns are
compared with each possible length of the alternating string, within the band
of cells that can still match the best price so far.

Conversations are cut into blocks of at most `_BLOCK` turns. A block is aligned
once for each state that the string may be in when the block begins, so blocks
of one long conversation are aligned by different tasks and joined afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cratedig.llm.batches import bound_batches
from cratedig.session import stage

#: Prices of an edit, and what a truncated turn costs if it stays.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_BLOCK_BITS = 4
_BLOCK = 1 << _BLOCK_BITS

#: States of the alternating string: nothing yet, and after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: What may follow each state at the end of a conversation: price and edits.
_CLOSE = {_START: (0, ""), _SYSTEM: (2 * INSERT, "II"), _USER: (INSERT, "I"), _ASSISTANT: (0, "")}

_BLANK = r"[^\x20\x09-\x0D]"
_ENDED = r"[.!?][\x20\x09-\x0D]*\z"


def _targets(state: int, longest: int) -> Iterator[tuple[str, int]]:
    """Every string of at most `longest` turns that may go on from `state`,
    with the state it leads to."""
    yield "", state
    follow = "au" if state == _USER else "ua"
    for length in range(1, longest + 1):
        target = (follow * length)[:length]
        yield target, _USER if target[-1] == "u" else _ASSISTANT
        if state == _START:
            target = ("s" + "ua" * length)[:length]
            yield target, (_SYSTEM, _USER, _ASSISTANT)[0 if length == 1 else 1 + (target[-1] == "a")]


def _align(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that turn `turns` into `target`, of equal ones those
    that come first in ASCII; none if they cost more than `limit`.

    Turns are lower-case role initials, upper-case for a truncated turn, and
    `x` for one that must go. Insertions stand before a turn, never last. Only
    cells within `limit` of both corners are visited."""
    n, m = len(turns), len(target)
    inf = limit + 1
    # `costs[i][j]` is the price from turn i and place j on.
    costs = [[inf] * (m + 1) for _ in range(n + 1)]
    costs[n][m] = 0
    for i in range(n - 1, -1, -1):
        turn, row, below = turns[i], costs[i], costs[i + 1]
        stays = turn.lower()
        extra = TRUNCATED if turn.isupper() else 0
        # A cell off the diagonal has left and right of it as many deletions or insertions as it is away.
        least, most = max(0, m - (n - i) - limit // INSERT, i - limit // DELETE), min(m, i + limit // INSERT, m - (n - i) + limit // DELETE)
        for j in range(most, least - 1, -1):
            best = below[j] + DELETE
            if j < m:
                if turn != "x":
                    if stays == target[j]:
                        best = min(best, below[j + 1] + extra)
                    elif target[j] != "s":
                        best = min(best, below[j + 1] + extra + REROLE)
                if target[j] != "s":
                    best = min(best, row[j + 1] + INSERT)
            row[j] = min(best, inf)
    if costs[0][0] > limit:
        return None
    i = j = 0
    edits = []
    while i < n:
        turn, cost = turns[i], costs[i][j]
        extra = TRUNCATED if turn.isupper() else 0
        if costs[i + 1][j] + DELETE == cost:
            edits.append("D")
            i += 1
        elif j < m and target[j] != "s" and costs[i][j + 1] + INSERT == cost:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turn.lower() == target[j] and costs[i + 1][j + 1] + extra == cost else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(edits)


@lru_cache(1 << 17)
def align_block(turns: str, state: int) -> tuple[tuple[int, int, str], ...]:
    """For each state that can follow `turns` when the string was in `state`
    before, the price and the cheapest edits."""
    best: dict[int, tuple[int, str]] = {}
    longest = 2 * len(turns) + 1  # an insertion before each turn; more never pay
    for target, after in sorted(_targets(state, longest), key=lambda t: abs(len(t[0]) - len(turns))):
        limit = best[after][0] if after in best else 7 * len(turns) + INSERT
        found = _align(turns, target, limit)
        if found and (after not in best or found < best[after]):
            best[after] = found
    return tuple((after, *found) for after, found in sorted(best.items()))


def join_blocks(blocks: list[dict[int, list[tuple[int, int, str]]]]) -> tuple[int, str]:
    """Price and edits of a conversation from those of its blocks in order:
    the cheapest way to the end is summed up from behind, then followed."""
    ahead = [{state: price for state, (price, _) in _CLOSE.items()}]
    for block in reversed(blocks):
        ahead.append({state: min((price + ahead[-1][after] for after, price, _ in block[state])) for state in range(4)})
    ahead.reverse()
    state, edits = _START, []
    for block, here, later in zip(blocks, ahead, ahead[1:]):
        part, state = min((part, after) for after, price, part in block[state] if price + later[after] == here[state])
        edits.append(part)
    return ahead[0][_START], "".join(edits) + _CLOSE[state][1]


_WAYS = "array<array<struct<after: int, price: int, edits: string>>>"


def _align_blocks(turns: pa.Array) -> pa.Array:
    way = pa.struct([("after", pa.int32()), ("price", pa.int32()), ("edits", pa.string())])
    ways = ([[dict(zip(("after", "price", "edits"), w)) for w in align_block(t, state)] for state in range(4)] for t in turns.to_pylist())
    return pa.array(list(ways), pa.list_(pa.list_(way)))


def _join_blocks(ways: pa.Array) -> pa.Array:
    out = []
    for blocks in ways.to_pylist():
        price, edits = join_blocks([{s: [(w["after"], w["price"], w["edits"]) for w in to] for s, to in enumerate(block)} for block in blocks])
        out.append({"cost": price, "audit": edits})
    return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string())]))


def order_turns(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns (conv_id, turn, role, text) with `at`, a number that rises
    within each conversation by turn (null first), role and text.

    A null role or text is taken as one space. The rows are dealt to tasks by
    range, so a conversation of any length is spread over several, and kept in
    the shared checkpoint folder."""
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = rows.select("conv_id", "turn", filled("role"), filled("text"))
    order = ("conv_id", "turn", "role", "text")
    n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, "conv_id", "turn", "role", F.left("text", F.lit(64))).sortWithinPartitions(*order)
    return stage(ranged.withColumn("at", F.monotonically_increasing_id()))


def audit_conversations(ordered: DataFrame) -> DataFrame:
    """One row for each conversation of `order_turns`: the numbers of missing
    turns (`gaps`), of turns that are blank, repeat an earlier role and text, or
    don't end a sentence (the first of these counts), of neighbours whose roles
    don't follow each other (`illegal`), and the cheapest repair: `cost` and
    `audit`, one letter an edit (Keep, Rerole, Delete, Insert).

    Repeated rows are duplicates; an empty table gives no rows."""
    bound_batches(ordered.sparkSession)
    text = F.sha2("text", 256)
    # The row that is first with its role and text; each row number is one group at most.
    first = ordered.groupBy("conv_id", "role", text).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    fault = (F.when(~F.col("text").rlike(_BLANK), "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(_ENDED), "truncated"))
    slim = ordered.join(first, "at", "left").select("conv_id", "turn", "at", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    slim = slim.select("conv_id", "turn", "at", known.alias("initial"), "fault", letter.alias("letter"))

    block = slim.groupBy("conv_id", F.shiftright("at", _BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "initial", "letter"))).alias("t"),  # at most _BLOCK rows
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    legal = lambda a, b: F.concat(a, b).isin("su", "ua", "au")
    inner = F.size(F.filter(F.sequence(F.lit(1), F.size("t")), lambda i: (i > 1) & ~legal(
        F.element_at("t.initial", F.greatest(i - 1, F.lit(1))), F.element_at("t.initial", i))))
    aligned = block.select(
        "conv_id", "block", "blank", "duplicate", "truncated", inner.alias("illegal"), F.element_at("t.initial", 1).alias("head"),
        F.element_at("t.initial", -1).alias("tail"), F.arrow_udf(_align_blocks, _WAYS)(F.array_join("t.letter", "")).alias("ways"))

    whole = aligned.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal")),
        F.sort_array(F.collect_list(F.struct("block", "head", "tail", "ways"))).alias("b"))  # a few letters for each turn
    between = F.size(F.filter(F.sequence(F.lit(1), F.size("b")), lambda i: (i > 1) & ~legal(
        F.element_at("b.tail", F.greatest(i - 1, F.lit(1))), F.element_at("b.head", i))))
    repair = F.arrow_udf(_join_blocks, "struct<cost: bigint, audit: string>")
    whole = whole.select("conv_id", "blank", "duplicate", "truncated", (F.col("illegal") + between).alias("illegal"), repair("b.ways").alias("r"))

    spans = ordered.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    gaps = spans.select(F.col("conv_id").alias("id"), F.coalesce("gaps", F.lit(0)).alias("gaps"))
    joined = whole.join(gaps, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "r.cost", "r.audit")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _edit(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repaired turns of conversations whose edits stand before their turns."""
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        number, last = 0, ""
        for edit in next(turns)[1]:
            follow = "assistant" if last == "u" else "user"
            role, text = (follow, "") if edit == "I" else next(turns)[2:]
            if edit != "D":
                role = follow if edit == "R" else role
                number, last = number + 1, role[:1]
                yield conv_id, number, edit, role, text


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """SHA-256 of each conversation's `role:text` lines."""
    for conv_id, turns in groupby(rows, lambda row: row[0]):
        digest = hashlib.sha256()
        for _, number, _, role, text in turns:
            digest.update(f"{'' if number == 1 else chr(10)}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def _streamed(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> DataFrame:
    """Pass the rows of each partition, in order, through `change`; conv_id is
    the first column before and after."""
    schema = StructType([df.schema["conv_id"], *StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, target = change(_rows(batches)), to_arrow_schema(schema)
        while part := list(islice(rows, 256)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), target)], schema=target)

    return df.mapInArrow(run, schema)


def repair_conversations(ordered: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: conv_id, number (from 1), edit
    (K, R or I), role and text. Turns of one conversation stand in one task, in
    order, and are read as a stream, however many there are."""
    bound_batches(ordered.sparkSession)
    none = lambda name: F.lit(None).cast("string").alias(name)
    rows = ordered.select("conv_id", "at", none("audit"), "role", "text").union(
        audits.select("conv_id", F.lit(-1).cast("bigint"), "audit", none("role"), none("text")))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "audit", "role", "text")
    return _streamed(dealt, _edit, "number bigint, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Audit of every conversation in `conversations` (conv_id), with the
    SHA-256 of its repaired turns, written `role:text` and joined by line ends.
    A conversation without turns has zeros, no edits and the digest of ''."""
    ordered = order_turns(turns)
    audits = stage(audit_conversations(ordered))
    digests = _streamed(repair_conversations(ordered, audits), _digest, "repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = audits.join(digests.withColumnRenamed("conv_id", "repaired"), F.col("conv_id").eqNullSafe(F.col("repaired")), "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers),
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
