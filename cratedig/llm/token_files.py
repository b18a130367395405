"""Token-id files: documents as Parquet lists of ids in ascending id order.

Small row groups, row-limited pages with page indexes, dictionary-coded ids
and delta-coded counts let a reader fetch single documents, or only the
counts, without touching the rest. Each row carries the number of ids before
it in its part, so a global position needs one small table of part totals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches
from cratedig.llm.tokens import TokenCoder, default_tokenizer
from cratedig.session import new_work_dir

_CODED = "struct<first: bigint, ids: array<int>>"


def _coder(coder: TokenCoder, end_id: int):
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first = 0
        for texts in batches:
            ids = coder.encode(texts, end_id)
            ends = np.cumsum([0, *map(len, ids)])
            values = pa.array(np.concatenate([np.zeros(0, np.int32), *ids]))
            yield pa.StructArray.from_arrays(
                [pa.array(first + ends[:-1]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["first", "ids"])
            first += int(ends[-1])

    return F.arrow_udf(encode, _CODED).asNondeterministic()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
                      partitions: int | None = None, row_group_bytes: int = 32 << 20, page_rows: int = 200) -> None:
    """Encode every text, add `end_id`, and write the ids in ascending order
    of `doc_id` (equal ids: of their text; null ids first) to the new folder
    `path`. A null text is an empty one; an empty table gives no rows; other
    columns are not written."""
    bound_batches(docs.sparkSession)
    n = partitions or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ranged = ranged.repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    coded = ranged.select("doc_id", F.spark_partition_id().alias("part"), _coder(TokenCoder(tokenizer), end_id)("text").alias("c"))
    (coded.select("doc_id", "part", "c.first", F.size("c.ids").cast("bigint").alias("n_tokens"), "c.ids").write
     .option("compression", "zstd")
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.page.row.count.limit", page_rows)
     .option("parquet.enable.dictionary", "false")
     .option("parquet.enable.dictionary#ids.list.element", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of a folder of token files, with `start`
    the number of ids in all documents before it."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))  # one row for each file written
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("offset") + F.col("first")).alias("start"), "n_tokens", "ids")


def _crc32(ids: pa.Array) -> pa.Array:
    values, offsets = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())


def crc32_of_ids(ids):
    """Unsigned CRC-32 of a list of ids as little-endian 32-bit integers."""
    return F.arrow_udf(_crc32, "bigint")(ids)


def token_file_digest(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared working folder, read
    them back, and report each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer or default_tokenizer(), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", crc32_of_ids("ids").alias("ids_crc32"))
