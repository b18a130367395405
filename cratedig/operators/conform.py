"""Track records in the form that the corpus record contract demands.

Collector runs of different ages name fields differently and write numbers and
flags as text. Each contract field takes the first usable value of its own key
and its stand-ins; a record that still lacks a required field is incomplete.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions import records as R
from cratedig.operators.contracts import RECORD_BOUNDS, RECORD_TYPES, REQUIRED_KEYS
from cratedig.sources.snapshot_lines import parse_lines, record_type

#: Where else the value of a text field may stand, in order of preference.
STAND_INS = {
    "track_name": ("title",),
    "artist_name": ("primary_artist",),
    "isrc": ("track_isrc", "external_ids.isrc"),
    "album_release_precision": ("album_release_date_precision",),
}


def _read(seen: Column, to: str) -> Column:
    return F.try_variant_get(seen["value"], "$", to)


def _text(seen: Column) -> Column:
    return F.when(seen["type"] == "STRING", F.nullif(_read(seen, "string"), F.lit("")))


def _whole(seen: Column) -> Column:
    """A whole 64-bit number, also one written as 1.0, 1e2 or a text of digits."""
    type_name, text, double = seen["type"], _read(seen, "string"), _read(seen, "double")
    return (
        F.when(type_name.isin(*R.INTEGER_TYPES), _read(seen, "bigint"))
        .when(type_name == "STRING", F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint")))
        .when(type_name == "DOUBLE", F.when((double == F.floor(double)) & (F.abs(double) < 2.0**63), double.try_cast("bigint")))
        .when(R.is_number_type(type_name), F.nullif(F.regexp_extract(text, r"\A(-?[0-9]+)(?:\.0*)?\z", 1), F.lit("")).try_cast("bigint"))
    )


def _flag(seen: Column) -> Column:
    text = _read(seen, "string")
    as_text = F.when(text.rlike(r"\A(?i:true|false)\z"), text.rlike("^[tT]"))
    return F.when(seen["type"] == "BOOLEAN", _read(seen, "boolean")).when(seen["type"] == "STRING", as_text)


def _texts(seen: Column) -> Column:
    """A list that holds nothing but text; it may be empty. Its items come from
    the line: a VARIANT list is converted item by item, at many times the cost."""
    items = F.col("_lists")["available_markets"]
    return F.when(seen["type"].isin("ARRAY<STRING>", "ARRAY<VOID>") & F.forall(items, lambda item: item.isNotNull()), items)


_READERS = {"string": _text, "integer": _whole, "boolean": _flag, "array": _texts}


def _sources(key: str) -> tuple[str, ...]:
    """Every place in a record that the field `key` may be read from."""
    return (key, *STAND_INS.get(key, ()), *{"duration_ms": ("duration",), "n_markets": ("available_markets",)}.get(key, ()))


def _field(seen: dict[str, Column], key: str) -> Column:
    read = _READERS[RECORD_TYPES[key][0]]
    value = F.coalesce(*(read(seen[name]) for name in (key, *STAND_INS.get(key, ()))))
    if key == "duration_ms":
        value = F.coalesce(value, F.try_multiply(_whole(seen["duration"]), F.lit(1000)))
    low, high = RECORD_BOUNDS.get(key, (None, None))
    if low is not None:
        value = F.when(value >= low, value)
    if high is not None:
        value = F.when(value <= high, value)
    if key == "n_markets":
        value = F.coalesce(F.size(_texts(seen["available_markets"])).cast("bigint"), value)
    return value.alias(key)


def _once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add columns by a one-row generator, which keeps the optimizer from
    repeating their expressions wherever the columns are used."""
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def conform_lines(corpus_lines: DataFrame, keys: Collection[str] = RECORD_TYPES) -> DataFrame:
    """Every line with its `status` and `record_type`, and for track records the
    contract's fields `keys` and `missing`, the required ones among them without
    a usable value.

    The lines are read once and nothing is shuffled, so promotion and
    quarantine can both be written from one pass. A record is taken apart once
    and the type of each value found once, whatever number of fields use it."""
    parsed = parse_lines(corpus_lines).withColumn("record_type", F.when(F.col("status") == "ok", record_type(F.col("rec"))))
    names = list(dict.fromkeys(name for key in keys for name in _sources(key)))
    members = dict.fromkeys(name.split(".")[0] for name in names)
    opened = _once(parsed, F.try_variant_get("rec", "$", f"struct<{', '.join(f'{name}: variant' for name in members)}>").alias("_members"))
    opened = opened.withColumn("_lists", F.from_json("line", "struct<available_markets: array<string>>"))
    values = []
    for name in names:
        member, _, inner = name.partition(".")
        value = F.col("_members")[member]
        values.append(F.try_variant_get(value, f"$.{inner}", "variant") if inner else value)
    typed = F.transform(F.array(*values), lambda value: F.struct(value.alias("value"), F.schema_of_variant(value).alias("type")))
    seen = {name: F.col("_seen")[i] for i, name in enumerate(names)}
    fields = _once(opened, typed.alias("_seen")).select("*", *(_field(seen, key) for key in keys)).drop("rec", "_members", "_lists", "_seen")
    missing = F.array_compact(F.array(*(F.when(F.col(key).isNull(), key) for key in sorted(REQUIRED_KEYS) if key in keys)))
    return fields.withColumn("missing", missing)


def _track_records(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("record_type").isin("track_row", "corpus"))


def conform_records(corpus_lines: DataFrame, keys: Collection[str] = RECORD_TYPES) -> DataFrame:
    """One row for each track record: file, line_no, the contract's fields `keys`
    and `missing`."""
    return _track_records(conform_lines(corpus_lines, keys)).select("file", "line_no", *keys, "missing")


def complete_records(conformed: DataFrame) -> DataFrame:
    """The records that meet the contract, with their snapshot day."""
    return _track_records(conformed).where(F.size("missing") == 0).select("snapshot", *RECORD_TYPES)


def quarantined_lines(conformed: DataFrame) -> DataFrame:
    """Lines that can't be promoted, unchanged, with the reason: `bad line`, or
    the required fields that are missing."""
    incomplete = F.col("record_type").isin("track_row", "corpus") & (F.size("missing") > 0)
    reason = F.when(F.col("status") == "bad", "bad line").when(incomplete, F.concat(F.lit("missing "), F.array_join("missing", ", ")))
    return conformed.select("snapshot", "file", "line_no", reason.alias("reason"), "line").where("reason is not null")
