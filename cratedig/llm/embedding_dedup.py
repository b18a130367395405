"""Near-duplicate embeddings by spherical-cap filters.

Filters are directions, and a vector belongs to every filter that scores at least
a set share of its best score, so none is left without. The directions are a
product code: the turned space is cut into two halves with a random code each,
and every pair of codewords is one direction. Decoding the short lists of
codewords that can still reach the threshold gives a vector's directions out of
millions. The share follows from the number of directions: random pairs of vectors
at the wanted cosine must meet in a filter in 995 of 1000 cases. Vectors that share a
filter are compared by rounded copies that travel with them; survivors are
verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.batches import whole_runs
from cratedig.operators.components import connected_components
from cratedig.session import stage

#: Share of pairs at exactly the wanted cosine that a filter must bring together; closer pairs meet more often.
_RECALL = 0.995
#: Random pairs from which the share is worked out, and codewords of each half tried for them.
_TRIALS, _TRIED = 4000, 48
#: Scores held at a time when vectors are filed.
_SCORES = 1 << 21
#: Below this many dimensions the space is not cut.
_SMALL = 16
#: A fuller filter is compared in tiles of this many vectors, in tasks of their own.
_TILE = 4096


def _unit(vectors: pa.Array) -> np.ndarray:
    x = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)
    return x / np.linalg.norm(x / np.abs(x).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(x).max(axis=1, keepdims=True)


class CapFilters:
    """The directions for one number of dimensions, rebuilt from a seed.

    The space is turned at random first, so that both halves carry their share
    of any vector, and what holds for random pairs holds for all."""

    def __init__(self, dimensions: int, codewords: int, limit: float = 0.9, seed: int = 0):
        draw = np.random.default_rng([seed, dimensions])
        self.turn = np.linalg.qr(draw.normal(size=(dimensions, dimensions)))[0]
        halves = np.array_split(np.arange(dimensions), 1 if dimensions < _SMALL else 2)
        self.codes = []
        for half in halves:
            code = draw.normal(size=(len(half), codewords))
            self.codes.append((half, code / np.linalg.norm(code, axis=0)))
        self.rows = max(1, _SCORES // codewords)
        self.share = self._share(draw, dimensions, limit)

    def _share(self, draw: np.random.Generator, dimensions: int, limit: float) -> float:
        """The share of its best score that either vector of nearly every pair at `limit` reaches in one common direction."""
        best = []
        for start in range(0, _TRIALS, self.rows):
            count = min(self.rows, _TRIALS - start)
            a, side = draw.normal(size=(2, count, dimensions))
            a /= np.linalg.norm(a, axis=1, keepdims=True)
            side -= (side * a).sum(axis=1, keepdims=True) * a
            b = limit * a + np.sqrt(1 - limit**2) * side / np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-9)
            b /= np.linalg.norm(b, axis=1, keepdims=True)
            sums, top = np.zeros((2, count, 1)), np.zeros((2, count, 1))
            for half, code in self.codes:
                scores = np.stack((a[:, half] @ code, b[:, half] @ code))
                top += scores.max(axis=2, keepdims=True)
                tried = min(_TRIED, scores.shape[2])
                words = np.argpartition(-scores.sum(axis=0), tried - 1, axis=1)[:, :tried]
                near = np.take_along_axis(scores, words[None], 2)
                sums = (sums[..., :, None] + near[..., None, :]).reshape(2, count, -1)
            best.append((sums / top).min(axis=0).max(axis=1))
        return float(np.quantile(np.concatenate(best), 1 - _RECALL))

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter above the threshold, of at most `rows` unit vectors."""
        vectors = vectors @ self.turn
        scores = [vectors[:, half] @ code for half, code in self.codes]
        top = [score.max(axis=1, keepdims=True) for score in scores]
        least = self.share * sum(top)
        if len(scores) == 1:
            return np.nonzero(scores[0] >= least)
        first, second = scores
        row, word = np.nonzero(first >= least - top[1])
        other_row, other = np.nonzero(second >= least - top[0])
        count = np.bincount(other_row, minlength=len(vectors))
        begin, times = np.cumsum(count) - count, count[row]
        left = np.repeat(np.arange(len(row)), times)
        right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times - begin[row], times)
        inside = first[row, word][left] + second[other_row, other][right] >= least[row[left], 0]
        left, right = left[inside], right[inside]
        return row[left], word[left] * first.shape[1] + other[right]


def _file(codewords: int, limit: float):
    """Each vector's filters, with a copy rounded to bytes."""
    filters: dict[int, CapFilters] = {}

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in map(int, np.unique(sizes)):
                rows = batch.filter(pa.array(sizes == size))
                if size not in filters:
                    filters[size] = CapFilters(size, codewords, limit)
                step = min(1000, filters[size].rows)
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    unit = _unit(part["embedding"])
                    row, names = filters[size].decode(unit)
                    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
                    copies = pa.array([x.tobytes() for x in np.rint(unit / scale).astype(np.int8)], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names * 4099 + size), part["id"].take(pa.array(row)), copies.take(pa.array(row))], ["filter", "id", "copy"])

    return file


def _compare(limit: float):
    """Pairs in each bucket whose rounded copies could reach the limit."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "bucket", 20_000):
            bucket, ids, tile, other = (table[c].to_numpy() for c in ("bucket", "id", "tile", "other"))
            edges = np.concatenate(([0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]))
            for begin, end in zip(edges[:-1], edges[1:]):
                if end - begin < 2:
                    continue
                copies = table["copy"].slice(begin, end - begin).to_pylist()
                if len({*map(len, copies)}) > 1:  # two numbers of dimensions with one bucket hash
                    continue
                x = np.frombuffer(b"".join(copies), np.int8).reshape(end - begin, -1).astype(np.float32)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                slack = 0.01 * np.sqrt(x.shape[1] / 64)
                for top in range(begin, end, 1024):
                    rows = slice(top, min(end, top + 1024))
                    near = x[rows.start - begin:rows.stop - begin] @ x.T >= limit - slack
                    a, b = np.nonzero(near)
                    a, b = a + top, b + begin
                    used = (ids[a] < ids[b]) & ((tile[a] != tile[b]) | (tile[a] == other[a]))
                    if used.any():
                        yield pa.RecordBatch.from_arrays([pa.array(ids[a[used]]), pa.array(ids[b[used]])], ["a", "b"])

    return compare


def _cosine(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.einsum("ij,ij->i", _unit(a), _unit(b)) if len(a) else np.zeros(0))


def link_vectors(vectors: DataFrame, limit: float = 0.9) -> DataFrame:
    """Pairs (a, b), a < b, of distinct vectors (id, embedding) whose cosine is
    at least `limit`, by shared filters."""
    codewords = max(64, round((20 * vectors.count()) ** 0.5))  # more directions as the table grows
    filed = vectors.withColumn("size", F.size("embedding")).mapInArrow(_file(codewords, limit), "filter bigint, id bigint, copy binary")
    filed = stage(filed)
    full = filed.groupBy("filter").count().where(F.col("count") > _TILE)
    full = full.select("filter", F.ceil(F.col("count") / _TILE).cast("int").alias("tiles"))
    tiled = filed.join(full, "filter").withColumn("tile", F.expr("cast(pmod(xxhash64(id), tiles) as int)"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).drop("tiles")
    filed = filed.join(full, "filter", "left_anti").select("*", F.lit(0).alias("tile"), F.lit(0).alias("other")).unionByName(tiled)
    filed = filed.withColumn("bucket", F.xxhash64("filter", F.least("tile", "other"), F.greatest("tile", "other")))
    pairs = filed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(limit), "a bigint, b bigint").distinct()
    left, right = (vectors.select(F.col("id").alias(c), F.col("embedding").alias(f"{c}_vector")) for c in "ab")
    cosine = F.arrow_udf(_cosine, "double")
    return pairs.join(left, "a").join(right, "b").where(cosine("a_vector", "b_vector") >= limit).select("a", "b")


def group_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", limit: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `table`: how many
    other rows are linked to it directly, the smallest id reachable over links,
    and whether the row is that one.

    Equal vectors are compared once and counted each. Vectors that are null,
    empty or all zero, or hold nulls or non-finite numbers, and vectors of
    different length, link with nothing. Rows with repeated ids, or none, are
    linked each by its own vector; a row without an id is never kept. An empty
    table gives an empty result; other columns are dropped."""
    rows = table.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    distinct = rows.where(sound).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    distinct = stage(distinct.withColumn("id", F.monotonically_increasing_id()))
    links = stage(link_vectors(distinct.select("id", "embedding"), limit))
    both = links.union(links.select("b", "a"))
    linked = both.join(distinct.select(F.col("id").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    named = groups.join(distinct.select("id", "first_id"), "id").groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(named, "component").select(F.col("id").alias("node"), "component_id")
    known = (distinct.join(linked, distinct["id"] == linked["a"], "left").join(groups, distinct["id"] == groups["node"], "left")
             .select(F.col("embedding").alias("_key"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component_id", "first_id").alias("component")))
    found = rows.withColumn("_key", F.when(sound, F.col("embedding"))).join(known, "_key", "left")
    component = F.coalesce("component", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return group_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
