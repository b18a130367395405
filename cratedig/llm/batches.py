"""Arrow helpers shared by the operators that run numpy inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of one Arrow batch handed to Python, so that very long texts arrive in smaller batches.
BATCH_BYTES = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches of this session by bytes, not only by rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def whole_runs(batches: Iterable[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `rows` rows that
    never cut a run of equal keys."""
    held: list[pa.RecordBatch] = []
    count, target = 0, rows
    for batch in batches:
        if batch.num_rows == 0:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < target:
            continue
        table = pa.Table.from_batches(held)
        cut = pc.index(table[key], table[key][-1]).as_py()
        if cut:
            yield table.slice(0, cut)
            table = table.slice(cut)
        held, count = table.to_batches(), table.num_rows
        target = max(rows, 2 * count)
    if count:
        yield pa.Table.from_batches(held)
