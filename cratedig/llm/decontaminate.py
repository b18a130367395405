"""Benchmark decontamination: find where benchmark passages occur in training
texts, and cut them out.

Every Arrow batch of documents is a training shard. Its words are indexed once
(`FMIndex`), all test phrases are searched backwards together, and the places
found are merged into spans of words. Only word runs that a phrase could cover
enter the index: a phrase's words and neighbouring pairs are all known, so a
run ends where two neighbours never stand together in any phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches
from cratedig.llm.fm_index import FIRST_WORD, SEPARATOR, FMIndex

#: Letters, digits and everything beyond ASCII, of lower-cased UTF-8.
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Spans of words, and the bytes of the UTF-8 text that they take.
_SPANS = "array<struct<start: int, end: int, first_byte: int, end_byte: int>>"
_HITS = f"struct<n_words: bigint, spans: {_SPANS}, items: array<string>>"
_HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "end", "first_byte", "end_byte")]))),
    ("items", pa.list_(pa.string())),
])


def _words(text: bytes | None) -> list[bytes]:
    return _WORD.findall(text.lower()) if text else []


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """`values`, ordered by owner, as one list for each of n owners."""
    offsets = np.searchsorted(owner, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


class Phrases:
    """The windows of a block of benchmark items, coded by their own vocabulary."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
        neighbours: set[tuple[int, int]] = set()
        for number, (_, text) in enumerate(items):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + FIRST_WORD) for w in _words(text)]
            length = min(window, len(ids))
            for start in range(len(ids) - length + 1 if ids else 0):
                by_length.setdefault(length, {}).setdefault(tuple(ids[start:start + length]), set()).add(number)
            neighbours.update(zip(ids, ids[1:]))
        self.size = len(self.vocabulary) + FIRST_WORD
        self.patterns = [(np.array([*found], np.int64), [np.array([*owners]) for owners in found.values()])
                         for _, found in sorted(by_length.items())]
        self.neighbours = np.array(sorted(a * self.size + b for a, b in neighbours), np.int64)
        self.shortest = min(by_length, default=0)

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        """Positions of words in runs that could hold a phrase."""
        known = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
        pairs = ids[known].astype(np.int64) * self.size + ids[known + 1]
        joined = np.zeros(len(ids), bool)
        joined[known + 1] = np.isin(pairs, self.neighbours)
        run = np.cumsum(~joined)
        return np.flatnonzero((np.bincount(run)[run] >= self.shortest) & (ids > 0))

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Words, hit spans and found items of each text of one shard."""
        coded, raw = [], texts.cast(pa.binary()).to_pylist()
        for text in raw:
            words = _words(text)
            coded += [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words)), np.zeros(1, np.int32)]
        n, ids = len(texts), np.concatenate([np.zeros(1, np.int32), *coded])
        counts = np.array([len(c) for c in coded[::2]], np.int64)
        starts = 1 + np.concatenate(([0], np.cumsum(counts + 1)))
        change, found = np.zeros(len(ids) + 1, np.int32), [np.zeros((0, 2), np.int64)]
        kept = self._runs(ids) if self.patterns else np.zeros(0, np.int64)
        if len(kept):
            place = np.arange(len(kept)) + np.cumsum(np.diff(kept, prepend=kept[0]) > 1)
            shard = np.full(place[-1] + 1, SEPARATOR, np.int64)
            shard[place], origin = ids[kept], np.zeros(place[-1] + 1, np.int64)
            origin[place] = kept
            index = FMIndex(shard)
            for patterns, owners in self.patterns:
                low, high = index.search(patterns)
                hits = np.flatnonzero(low < high)
                if not len(hits):
                    continue
                rows = np.concatenate([np.arange(low[h], high[h]) for h in hits])
                which = np.repeat(hits, (high - low)[hits])
                at = origin[index.locate(rows)]
                np.add.at(change, at, 1)
                np.add.at(change, at + patterns.shape[1], -1)
                document = np.searchsorted(starts, at, side="right") - 1
                pairs = np.unique(np.stack((document, which), axis=1), axis=0)
                found += [np.stack((np.full(len(owners[w]), d), owners[w]), axis=1) for d, w in pairs]
        hit = np.cumsum(change) > 0
        edges = np.flatnonzero(np.diff(hit.astype(np.int8), prepend=0))
        begin, end = edges[::2], edges[1::2]
        document = np.searchsorted(starts, begin, side="right") - 1
        begin, end = begin - starts[document], end - starts[document]
        places = {d: [m.span() for m in _WORD.finditer(raw[d].lower())] for d in set(document.tolist())}
        first = [places[d][at][0] for d, at in zip(document.tolist(), begin)]
        last = [places[d][at - 1][1] for d, at in zip(document.tolist(), end)]
        spans = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (begin, end, first, last)], ["start", "end", "first_byte", "end_byte"])
        items = np.unique(np.concatenate(found), axis=0)
        items = items[[self.names[i] is not None for i in items[:, 1]]] if len(items) else items
        names = pa.array([self.names[i] for i in items[:, 1]], pa.string())
        return pa.StructArray.from_arrays(
            [pa.array(counts), _lists(document, spans, n), _lists(items[:, 0], names, n)], fields=list(_HITS_ARROW))


def phrase_blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_bytes: int) -> Iterator[Phrases]:
    """The benchmark in blocks of bounded size, at least one."""
    block, size = [], 0
    for name, words in benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).toLocalIterator():
        block.append((name, words and bytes(words)))
        size += len(words or b"")
        if size >= block_bytes:
            yield Phrases(block, window)
            block, size = [], 0
    yield Phrases(block, window)


def _merge_spans(spans: pa.Array) -> pa.Array:
    merged = []
    for found in spans.to_pylist():
        out: list[dict] = []
        for span in sorted(found or [], key=lambda s: s["start"]):
            if out and span["start"] <= out[-1]["end"]:
                for edge in ("end", "end_byte"):
                    out[-1][edge] = max(out[-1][edge], span[edge])
            else:
                out.append(span)
        merged.append(out)
    return pa.array(merged, _HITS_ARROW.field("spans").type)


def _searcher(phrases: Broadcast):
    def search(texts: pa.Array) -> pa.Array:
        return phrases.value.search(texts)

    return F.arrow_udf(search, _HITS).asNondeterministic()


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", window: int = 10, block_bytes: int = 4 << 20) -> DataFrame:
    """`docs` with a column `leaks`: the number of words, the merged spans of
    words (end exclusive) that lie in an occurrence of a benchmark window, and
    the ids (as strings) of the items whose windows occur.

    A window is `window` consecutive words of an item, or the whole of a
    shorter one. Null and empty texts, of documents or items, have no words;
    an item without an id marks words but is not listed; repeated rows get
    equal results; a column of `docs` named `leaks` is replaced. The benchmark
    is sent out in blocks of `block_bytes`, so its size is not limited."""
    spark = docs.sparkSession
    bound_batches(spark)
    blocks = []
    for phrases in phrase_blocks(benchmark, item_id, item_text, window, block_bytes):
        blocks.append(_searcher(spark.sparkContext.broadcast(phrases))(F.col(text)))
    if len(blocks) == 1:
        return docs.withColumn("leaks", blocks[0])
    found = docs.withColumn("leaks", F.array(*blocks))
    return found.withColumn("leaks", F.struct(
        F.col("leaks")[0]["n_words"].alias("n_words"),
        F.arrow_udf(_merge_spans, _SPANS)(F.flatten("leaks.spans")).alias("spans"),
        F.array_distinct(F.flatten("leaks.items")).alias("items")))


def cut_leaks(found: DataFrame, text: str = "text") -> DataFrame:
    """The result of `find_leaks` with the marked spans cut out of the text;
    texts without a span stay as they are."""
    raw = F.col(text).cast("binary")
    starts = F.concat(F.array(F.lit(0)), F.col("leaks.spans.end_byte"))
    ends = F.concat(F.col("leaks.spans.first_byte"), F.array(F.length(raw)))
    left = F.zip_with(starts, ends, lambda start, end: F.substr(raw, start + 1, end - start).cast("string"))
    return found.withColumn(text, F.when(F.size("leaks.spans") > 0, F.array_join(left, "")).otherwise(F.col(text)))


def contamination_report(spark, folder: str) -> DataFrame:
    """For each document: its words, how many lie in benchmark passages of 10
    words, and which items those come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("leaks.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.array_distinct("leaks.items"))
    return found.select(
        "doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
