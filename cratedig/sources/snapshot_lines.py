"""Snapshot lines as JSON records.

Collector runs append JSON-lines files. Their lines arrive as a table
(`file`, `line_no`, `line`, ...). `parse_lines` classifies every line and
parses the good ones once into a VARIANT object, so later jobs read typed
fields without re-parsing text:

* ``blank``: empty or only whitespace;
* ``bad``: anything that is not exactly one JSON object (cut off, trailing
  text, two objects on one line, single quotes, a non-object value);
* ``ok``: one JSON object. NaN and Infinity are read as numbers and a
  repeated key keeps its last value.

How a line is checked for being exactly one value is described in
`parse_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.session import ensure_json_semantics

_PARSE_OPTIONS = {"allowSingleQuotes": "false"}
# A string holding one NUL character. A line can only spell it with the escape
# below, so lines without that text cannot forge it.
_SENTINEL = "\u0000"
_SENTINEL_TEXT = "\\u0000"


def spread(df: DataFrame) -> DataFrame:
    """Give a narrow input at least one partition per core before CPU-heavy
    work. A few large files (or one row group) scan as a handful of tasks;
    a many-file input on a cluster already has enough and is left as is. A stream
    is always spread, since a batch may be one large file."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _parse(text: Column, to: str = "variant") -> Column:
    return F.from_json(text, to, _PARSE_OPTIONS)


def parse_lines(lines: DataFrame, line_col: str = "line", fields: Sequence[str] | None = None) -> DataFrame:
    """Add `status` and `rec` (the parsed object, NULL unless status is ok).
    With `fields`, `rec` is a struct of only these top-level fields, each a
    VARIANT; the other fields are checked but not built.

    Spark's JSON-to-VARIANT parser stops after the first complete value and
    ignores what follows. A line L is therefore parsed as the array
    ``[L,"\u0000"]``: it is exactly one JSON value only when the array has
    two elements and the second is that sentinel, and it is an object when L
    starts with ``{``. A line that itself contains the escape ``\u0000``
    could forge the sentinel, so such lines are checked by parsing both
    ``[L]`` and ``{"v":L}`` instead (trailing text breaks one of the two).
    With `fields` every element is an object, so the sentinel is the value of
    the first field in an object of its own.

    Both steps run as one-row generators: the optimizer cannot inline a
    generator's output into later expressions, so each line is parsed once
    however many fields are read from it afterwards.
    """
    ensure_json_semantics(lines.sparkSession)
    lines = spread(lines)
    line = F.col(line_col)
    blank = line.isNull() | line.rlike(r"(?U)^\s*$")
    if fields:
        to = f"array<struct<{', '.join(f'`{name}`: variant' for name in fields)}>>"
        sentinel = f'{{"{fields[0]}":"{_SENTINEL_TEXT}"}}'
        item = lambda arr, i: F.get(arr, F.lit(i))
        text = lambda value: F.try_variant_get(value[fields[0]], "$", "string")
    else:
        to, sentinel = "variant", f'"{_SENTINEL_TEXT}"'
        item = lambda arr, i: F.try_variant_get(arr, f"$[{i}]", "variant")
        text = lambda value: F.try_variant_get(value, "$", "string")
    starts_object = line.rlike(r"^[ \t\r\n]*\{")
    forgeable = line.contains(_SENTINEL_TEXT)
    with_sentinel = _parse(F.concat(F.lit("["), line, F.lit(f",{sentinel}]")), to)
    in_array = _parse(F.concat(F.lit("["), line, F.lit("]")), to)
    in_object = _parse(F.concat(F.lit('{"v":'), line, F.lit("}")))
    parsed = F.when(~forgeable, with_sentinel).when(in_object.isNotNull(), in_array)
    stage = lines.select("*", F.inline(F.array(F.struct(
        blank.alias("_blank"), starts_object.alias("_object"), forgeable.alias("_forgeable"), parsed.alias("_arr")))))
    arr = F.col("_arr")
    one_value = F.col("_forgeable") | ((text(item(arr, 1)) == _SENTINEL) & item(arr, 2).isNull())
    ok = ~F.col("_blank") & F.col("_object") & arr.isNotNull() & one_value
    status = F.when(F.col("_blank"), "blank").when(ok, "ok").otherwise("bad")
    once = F.array(F.struct(status.alias("status"), F.when(status == "ok", item(arr, 0)).alias("rec")))
    return stage.select(*[F.col(c) for c in lines.columns], F.inline(once))


def parsed_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Only the lines that are exactly one JSON object, with their `rec`."""
    return parse_lines(lines, line_col).filter(F.col("status") == "ok")


def record_type(rec: Column) -> Column:
    """`_type` when it is a string, 'corpus' when absent, NULL for other types."""
    from cratedig.functions.records import field_type, str_field

    t = field_type(rec, "_type")
    return F.when(t.isNull(), "corpus").when(t == "STRING", str_field(rec, "_type"))


def classify_lines(corpus_lines: DataFrame) -> DataFrame:
    """One row per line: file, line_no, status, record_type, key_count.

    Bad lines keep their text unchanged in `line` beside the flag.
    """
    parsed = parse_lines(corpus_lines)
    rec = F.col("rec")
    return parsed.select(
        "file",
        "line_no",
        "status",
        F.when(F.col("status") == "ok", record_type(rec)).alias("record_type"),
        F.when(F.col("status") == "ok", F.size(rec.cast("map<string,variant>")).cast("bigint")).alias(
            "key_count"
        ),
        "line",
    )


def latest_snapshot(df: DataFrame, col: str = "snapshot") -> DataFrame:
    """Rows of the snapshot value that sorts last as text.

    The maximum is a one-row aggregate, so the semi-join broadcasts a single
    value and the fact side is not shuffled.
    """
    newest = df.agg(F.max(col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(col) == F.col("_newest"), "left_semi")
