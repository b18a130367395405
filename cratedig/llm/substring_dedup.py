"""Removal of long passages that an earlier document already has.

Passages of `window` words are compared. To bring equal windows together
without comparing every document with every shard, each window is filed under
its anchor: the smallest hash among the runs of 20 words inside it. Windows with
an anchor that only one document has cannot repeat and are dropped. The others
form short segments; equal segments are merged before the shuffle. Each shard of
segments gets a compressed FM-index, the segments are streamed backwards through
it, and the occurrences matched by each window give the earliest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches, whole_runs
from cratedig.llm.fm_index import FIRST_WORD, SEPARATOR, FMIndex
from cratedig.session import new_work_dir

_GRAM = 20
#: An anchor in more documents than this is split by the windows themselves.
_CROWDED = 20_000
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n >= len(self.up):
            n = 1 << n.bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                powers = np.full(n + 1, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.cumprod(powers))


_POWERS = _Powers()


def _run_hashes(words: list[bytes], *lengths: int) -> list[np.ndarray]:
    """For each length, the hashes of all runs of so many words."""
    text = np.frombuffer(b" ".join(words), np.uint8)
    _POWERS.reach(len(text))
    ends = np.append(np.flatnonzero(text == 32), len(text))
    starts = np.concatenate(([0], ends[:-1] + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _POWERS.up[:len(text)])))
    found = []
    for length in lengths:
        first = starts[:len(words) - length + 1]
        runs = (sums[ends[length - 1:]] - sums[first]) * _POWERS.down[first]
        runs ^= runs >> np.uint64(32)
        runs *= np.uint64(0xD6E8FEB86659FD93)
        runs ^= runs >> np.uint64(32)
        found.append(runs)
    return found


def _anchors(words: list[bytes], window: int) -> np.ndarray:
    """The anchor of each window."""
    least, covered, width = _run_hashes(words, _GRAM)[0], 1, window - _GRAM + 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least.view(np.int64)


def _shards(words: list[bytes], window: int, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window and the shard it goes to: that of its anchor,
    or for crowded anchors one that only equal windows share."""
    least = _anchors(words, window)
    if not len(crowded):
        return least, least
    return least, np.where(np.isin(least, crowded), _run_hashes(words, window)[0].view(np.int64), least)


def _list_anchors(window: int):
    def anchors(texts: pa.Array) -> pa.Array:
        split = ((text or b"").split() for text in texts.cast(pa.binary()).to_pylist())
        found = [np.unique(_anchors(words, window)) if len(words) >= window else np.zeros(0, np.int64) for words in split]
        offsets = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(found) if found else [], pa.int64()))

    return F.arrow_udf(anchors, "array<bigint>").asNondeterministic()


def _cut_segments(window: int):
    """Segments of consecutive windows with the same shared anchor."""
    kind = pa.struct([("shard", pa.int64()), ("start", pa.int32()), ("words", pa.string())])

    def segments(texts: pa.Array, shared: pa.Array, crowded: pa.Array) -> pa.Array:
        out = []
        for text, anchors, many in zip(texts.cast(pa.binary()).to_pylist(), shared, crowded):
            words = text.split()
            least, key = _shards(words, window, many.values.to_numpy())
            edges = np.concatenate(([0], np.flatnonzero(np.diff(key)) + 1, [len(key)]))
            kept = np.isin(least[edges[:-1]], anchors.values.to_numpy())
            out.append([{"shard": int(key[a]), "start": int(a), "words": b" ".join(words[a:b + window - 1]).decode()}
                        for a, b in zip(edges[:-1][kept], edges[1:][kept])])
        return pa.array(out, pa.list_(kind))

    return F.arrow_udf(segments, "array<struct<shard: bigint, start: int, words: string>>").asNondeterministic()


def _earliest(window: int):
    """For each segment, runs of windows with the earliest document that has
    them: segment, start and end (of windows, end exclusive), earliest."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "shard", 2_500):
            known: dict[bytes, int] = {}
            split = [text.split() for text in table["words"].cast(pa.binary()).to_pylist()]
            sizes = np.array([len(words) + 1 for words in split])
            ids = np.full(sizes.sum(), SEPARATOR, np.int64)
            ends = np.cumsum(sizes) - 1
            inside = np.ones(len(ids), bool)
            inside[ends] = False
            ids[inside] = [known.setdefault(w, len(known) + FIRST_WORD) for words in split for w in words]
            index = FMIndex(ids, match=window)
            document = np.append(np.repeat(table["earliest"].to_numpy(), sizes), np.iinfo(np.int64).max)
            begin = np.flatnonzero(np.diff(index.groups, prepend=-1))
            least = np.minimum.reduceat(document[index.order], begin)
            edges = np.append(begin, index.size)

            earliest = np.full(len(ids), -1, np.int64)
            at = ends - window  # the last window of each segment
            low = index.search(ids[at[:, None] + np.arange(window)])[0]
            group = np.searchsorted(begin, low, side="right") - 1
            first, live = ends - sizes + 1, np.arange(len(split))
            earliest[at] = least[group]
            while True:
                live = live[at[live] > first[live]]
                if not len(live):
                    break
                at[live] -= 1
                low, _ = index.extend(ids[at[live]], edges[group[live]], edges[group[live] + 1])
                group[live] = np.searchsorted(begin, low, side="right") - 1
                earliest[at[live]] = least[group[live]]
            owner = np.repeat(np.arange(len(split)), sizes)
            change = np.flatnonzero((np.diff(earliest, prepend=-2) != 0) | (np.diff(owner, prepend=-1) != 0))
            stop = np.append(change[1:], len(ids))
            used = earliest[change] >= 0
            change, stop = change[used], stop[used]
            owner = owner[change]
            yield pa.RecordBatch.from_arrays(
                [table["segment"].combine_chunks().take(pa.array(owner)), *(pa.array((x - first[owner]).astype(np.int32)) for x in (change, stop)),
                 pa.array(earliest[change])], ["segment", "first", "last", "earliest"])

    return match


def _keep_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        words = (text or b"").split()
        removed = np.zeros(len(words) + 1, np.int32)
        for cut in cuts or ():
            removed[cut["start"]] += 1
            removed[cut["end"]] -= 1
        gone = np.cumsum(removed)[:-1] > 0
        kept = [w for w, g in zip(words, gone) if not g] if cuts else words
        out.append({"n_words": len(words), "n_removed": int(gone.sum()), "kept": b" ".join(kept)})
    return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])).cast(
        pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))


def _written(rows: DataFrame, name: str) -> DataFrame:
    """`rows`, computed once into a table of the shared working folder."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def remove_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text without the words that lie
    in a run of `window` words that also starts in a document with a smaller
    integer id; the words left are joined by one space.

    Null and empty texts have no words and give an empty text. Shorter texts
    stay whole. Rows without an id stay whole and remove nothing elsewhere;
    rows with equal ids do not count as earlier than each other. An empty table
    gives an empty result; other columns are dropped."""
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    found = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("version"), F.col(text).alias("text"))
    anchors = _written(found.select("doc_id", "version", F.explode(_list_anchors(window)("text")).alias("anchor")), "anchors")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
    shared = shared.where("a < b").select("anchor", (F.col("n") > _CROWDED).alias("crowded"))
    wanted = anchors.join(shared, "anchor").groupBy("doc_id", "version").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("many"))
    segments = texts.join(wanted, ["doc_id", "version"]).select(
        "doc_id", "version", F.explode(_cut_segments(window)("text", "anchors", "many")).alias("s"))
    segments = _written(segments.select("doc_id", "version", "s.*").withColumn("segment", F.md5("words")), "segments")

    distinct = segments.groupBy("shard", "segment", "words").agg(F.min("doc_id").alias("earliest"))
    matched = distinct.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _earliest(window), "segment string, first int, last int, earliest bigint")
    spans = segments.select("doc_id", "version", "segment", "start").join(matched, "segment").where("earliest < doc_id")
    spans = spans.groupBy("doc_id", "version").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + window - 1).alias("end"))).alias("spans"))
    keep = F.arrow_udf(_keep_words, "struct<n_words: bigint, n_removed: bigint, kept: string>").asNondeterministic()
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", keep("text", "spans").alias("k")).select("doc_id", "k.*")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words or more that
    an earlier document has."""
    done = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return done.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
