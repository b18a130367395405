"""Gated promotion of a snapshot day.

Every file of the day is validated against the record contract in one job;
only the number of invalid files reaches the driver. When all files are
valid the checksum manifest is written (also on a dry run), and the files are
published only when confirmed and not a dry run. When any file is invalid
nothing is written at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.operators.contracts import validate_records
from cratedig.operators.monitoring import content_checksums
from cratedig.sources.sinks import write_jsonl
from cratedig.sources.snapshot_lines import parse_lines


def day_lines(corpus_lines: DataFrame, day: Column | str) -> DataFrame:
    d = F.lit(day) if isinstance(day, str) else day
    return corpus_lines.filter(F.col("snapshot") == d)


def file_validity(lines: DataFrame) -> DataFrame:
    """Per file: number of invalid non-blank lines (bad JSON or a contract
    violation)."""
    parsed = parse_lines(lines).filter(F.col("status") != "blank")
    bad = parsed.filter(F.col("status") == "bad").select("file", "line_no")
    violating = validate_records(parsed.filter(F.col("status") == "ok")).select("file", "line_no")
    invalid = bad.union(violating).distinct().groupBy("file").agg(F.count(F.lit(1)).alias("invalid_lines"))
    files = parsed.select("file").union(lines.select("file")).distinct()
    return files.join(invalid, "file", "left").select(
        "file", F.coalesce("invalid_lines", F.lit(0)).alias("invalid_lines")
    )


def promotion_manifest(corpus_lines: DataFrame, day: Column | str) -> DataFrame:
    """The checksum manifest of day `day` if every file is valid, else no rows.

    The gate is a scalar subquery (count of invalid files), so the manifest is
    one lazy plan; nothing is collected to decide it.
    """
    lines = day_lines(corpus_lines, day)
    invalid_files = file_validity(lines).select(F.count_if(F.col("invalid_lines") > 0)).scalar()
    sums = content_checksums(lines)
    return sums.filter(invalid_files == 0).select("file", "sha256", "size_bytes")


def promote_snapshot(
    corpus_lines: DataFrame,
    day: str,
    manifest_path: str,
    publish_path: str,
    confirm: bool = False,
    dry_run: bool = True,
) -> dict:
    """Validate, then write the manifest and (when confirmed) publish.

    Returns a small verdict: files, invalid_files, manifest_written, published.
    """
    lines = day_lines(corpus_lines, day)
    validity = file_validity(lines).persist()
    try:
        files = validity.count()
        invalid = validity.filter(F.col("invalid_lines") > 0).count()
    finally:
        validity.unpersist()
    verdict = {"files": files, "invalid_files": invalid, "manifest_written": False, "published": False}
    if invalid > 0:
        return verdict
    write_jsonl(content_checksums(lines), manifest_path)
    verdict["manifest_written"] = True
    if confirm and not dry_run:
        out = lines.select(F.url_encode("file").alias("source_file"), "line_no", "line")
        (
            out.repartition("source_file")
            .sortWithinPartitions("source_file", "line_no")
            .select("source_file", "line")
            .write.mode("errorifexists")
            .partitionBy("source_file")
            .text(publish_path)
        )
        verdict["published"] = True
    return verdict
