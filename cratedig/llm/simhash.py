"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most two bits agree on three of any five
bit blocks, so each fingerprint is filed under its ten choices of three blocks
and only compared inside these buckets. A bucket holds the distances of its
fingerprints to a set of reference fingerprints: by the triangle inequality a
pair whose distance to any reference differs by more than the limit is
discarded, and the survivors are verified bit by bit. A crowded bucket is split
the same way once more on its free bits, which bounds it at 2,048 fingerprints
whatever the data holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches, whole_runs
from cratedig.operators.components import connected_components
from cratedig.session import stage

#: Reference fingerprints whose distances are tabled.
PIVOTS = np.random.default_rng(20).integers(0, 2**64, 16, np.uint64)
MAX_BITS = 2
_CROWDED = 2048


def _fingerprints(shingle: int):
    def fingerprint(texts: pa.Array) -> pa.Array:
        out = np.zeros(len(texts), np.uint64)
        for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            words = text.lower().split() if text else []
            if not words:
                continue
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
            hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
            ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
            out[i] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
        return pa.array(out.view(np.int64))

    return F.arrow_udf(fingerprint, "bigint").asNondeterministic()


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """`docs` with a long column `fingerprint`: of the hashes of all word
    shingles (lower-cased, repeats counted), the bits set in more than half.
    A text of fewer words is one shingle; one without words, or null, gets 0."""
    bound_batches(docs.sparkSession)
    return docs.withColumn("fingerprint", _fingerprints(shingle)(F.col(text)))


def _choices(free: list[int]) -> list[int]:
    """Signed masks of each choice of three out of five blocks of the bits."""
    blocks = [sum(1 << bit for bit in block) for block in np.array_split(np.array(free, object), 5)]
    return [int(np.uint64(sum(chosen)).astype(np.int64)) for chosen in combinations(blocks, 3)]


_MASKS = _choices(list(range(64)))
_FINER = [[int(np.int64(mask | finer)) for finer in _choices([bit for bit in range(64) if not mask >> bit & 1])] for mask in _MASKS]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect what lies within reach in each bucket, without
    those between fingerprints that are connected already."""
    for table in whole_runs(batches, "bucket"):
        bucket, ids = table["bucket"].to_numpy(), table["id"].to_numpy()
        prints = table["fingerprint"].to_numpy().view(np.uint64)
        distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
        group, found = np.arange(len(ids)), []
        open_rows, step = np.arange(len(ids)), 1
        while True:
            open_rows = open_rows[open_rows + step < len(ids)]
            open_rows = open_rows[bucket[open_rows] == bucket[open_rows + step]]
            if not len(open_rows):
                break
            a, b = open_rows, open_rows + step
            near = np.abs(distances[a] - distances[b]).max(axis=1) <= MAX_BITS
            a, b = a[near], b[near]
            near = (np.bitwise_count(prints[a] ^ prints[b]) <= MAX_BITS) & (group[a] != group[b])
            a, b = a[near], b[near]
            if len(a):
                found.append((ids[a], ids[b]))
                np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
                while (group != group[group]).any():
                    group = group[group]
            step += 1
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])


def _buckets(rows: DataFrame, masks) -> DataFrame:
    filed = rows.select("id", "fingerprint", F.posexplode(masks).alias("choice", "mask"))
    return filed.withColumn("bucket", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))))


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint)
    such that all that differ in at most two bits are connected."""
    literal = lambda masks: F.array(*(F.lit(m).cast("bigint") for m in masks))
    filed = _buckets(prints, literal(_MASKS))
    crowded = filed.groupBy("bucket").count().where(F.col("count") > _CROWDED).select("bucket")
    finer = _buckets(filed.join(crowded, "bucket", "left_semi"), F.element_at(F.array(*map(literal, _FINER)), F.col("choice") + 1))
    filed = filed.join(crowded, "bucket", "left_anti").unionByName(finer).select("id", "fingerprint", "bucket")
    return filed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_links, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of `docs`: the component
    is the smallest integer id reachable over fingerprints at most two bits
    apart, the row's own included.

    Rows without words have fingerprint 0 and are linked like any other. A row
    without an id gets the component of its fingerprint, null if no other row
    has that fingerprint. Repeated rows and ids stay. An empty table gives an
    empty result."""
    prints = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle)
    prints = stage(prints.select("doc_id", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where("id is not null")
    groups = connected_components(link_fingerprints(distinct), "a", "b")
    component = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(component, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint (hex) and near-duplicate group."""
    found = group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
