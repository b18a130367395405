"""Reading raw files: JSON-lines snapshots and CSV exports.

`read_line_files` turns a file, a folder tree or a glob of text files into
the snapshot-lines shape the corpus jobs take (`file`, `line_no`, `line`), so
files collected outside the landing tables go through the same jobs.

Large files are split across tasks. A line's number is its rank inside its
split plus the number of lines in all earlier splits of the same file; the
per-split counts are one row per split, so they are small whatever the data
size, and no file is ever read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.sources.snapshot_lines import parse_lines


def read_line_files(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    recursive: bool = False,
    keep_blank: bool = False,
) -> DataFrame:
    """One row per text line: file (full path), line_no (1-based, blank lines
    counted) and line (without its line break: \n, \r\n and \r all end a
    line). Blank lines are left out unless `keep_blank`."""
    reader = spark.read
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    # Rows of one split are read by one task in file order, so their ids are
    # consecutive: the rank inside the split is the id minus the split's first id.
    splits = raw.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # One row per file split: its size is bounded by input size / split size.
    numbered = raw.join(F.broadcast(splits), ["file", "_block"]).select(
        "file",
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
    if not keep_blank:
        numbered = numbered.filter(~F.col("line").rlike(r"(?U)^\s*$"))
    return numbered


def read_jsonl(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    recursive: bool = False,
    on_bad: str = "keep",
) -> DataFrame:
    """JSON-lines files as parsed records (`status`, `rec`) beside their file,
    line number and text. Blank lines are skipped. Lines that are not exactly
    one JSON object are kept and flagged (`on_bad='keep'`), left out
    (`'drop'`), or make the read fail (`'fail'`, which runs one count of the
    bad lines)."""
    if on_bad not in ("keep", "drop", "fail"):
        raise ValueError("on_bad must be 'keep', 'drop' or 'fail'")
    parsed = parse_lines(read_line_files(spark, path, glob, recursive))
    if on_bad == "drop":
        return parsed.filter(F.col("status") == "ok")
    if on_bad == "fail":
        bad = parsed.filter(F.col("status") == "bad").select("file", "line_no").limit(1).collect()
        if bad:
            raise ValueError(f"not a JSON object: {bad[0]['file']} line {bad[0]['line_no']}")
    return parsed


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV files with a header row. Without a schema every column is read as
    text, so ids such as 0012 keep their leading zeros; empty part files add
    no rows."""
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Quotes are doubled inside quoted fields, so backslashes, commas and line breaks need no escape.
_EXACT_CSV = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_exact_csv(df: DataFrame, path: str) -> None:
    """CSV files with a header from which `read_exact_csv` gets every character
    back; nulls are written as empty fields."""
    df.write.options(**_EXACT_CSV, quoteAll="true", nullValue="", emptyValue="").csv(path)


def read_exact_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of `write_exact_csv` files under their schema; a text that was null
    comes back empty."""
    return spark.read.options(**_EXACT_CSV, mode="FAILFAST").schema(schema).csv(path).fillna("")
