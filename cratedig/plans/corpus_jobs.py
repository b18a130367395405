"""Jobs over raw snapshot lines: parsing, deduplication and corpus selection.

Each job takes the session and the folder holding the landed tables and
returns a DataFrame; parameters carry the defaults of a nightly run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions import records as R
from cratedig.operators import corpus as C
from cratedig.operators import dedup as D
from cratedig.operators import ordering as O
from cratedig.operators import trends as TR
from cratedig.operators.releases import release_year_prefix
from cratedig.sources.sinks import replace_dataset, write_csv, write_jsonl
from cratedig.sources.snapshot_lines import classify_lines, latest_snapshot, parse_lines, parsed_records
from cratedig.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def _seeds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "seeds")


def parse_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot line with its status (ok, bad, blank), record type and
    key count; bad lines keep their text in `line`."""
    return classify_lines(_lines(spark, root)).select("file", "line_no", "status", "record_type", "key_count", "line")


def dedup_snapshot_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """First line per record key across all files in file-name order. With
    `out`, the kept lines (file, line_no, record_key, line) replace the
    dataset there only after a complete, non-empty write."""
    lines = _lines(spark, root)
    kept = D.dedup_global(D.line_keys(lines))
    if out:
        replace_dataset(kept.join(lines.select("file", "line_no", "line"), ["file", "line_no"]), out)
    return kept


def dedup_per_file(spark: SparkSession, root: str) -> DataFrame:
    """First line per record key within each file."""
    return D.dedup_per_file(D.line_keys(_lines(spark, root)))


def dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """Total, kept, dropped and percent dropped per file and overall."""
    return D.dedup_report(D.line_keys(_lines(spark, root)))


def new_records_vs_history(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """Lines of snapshot `day` (default: the newest) with a never-seen key."""
    lines = _lines(spark, root)
    d = day if day is not None else lines.select(F.max("snapshot")).scalar()
    return D.new_records(D.line_keys(lines), d)


def score_corpus(spark: SparkSession, root: str, min_score: int = 2) -> DataFrame:
    """Accepted records with their four signals."""
    recs = parsed_records(_lines(spark, root))
    return C.score_corpus(recs, _seeds(spark, root), min_score).select(
        "file", "line_no", "country_score", "isrc_score", "pt_hint", "seed_match", "accept_in_brcorpus"
    )


def strict_portuguese(spark: SparkSession, root: str) -> DataFrame:
    """Records with a Portuguese marker word and no Spanish marker word."""
    return C.strict_portuguese(parsed_records(_lines(spark, root))).select("file", "line_no")


def spanish_leak_audit(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First raw lines holding a strong Spanish word."""
    return C.spanish_leak_audit(_lines(spark, root), n)


def sanitized_sample(spark: SparkSession, root: str, n: int = 200, out: str | None = None) -> DataFrame:
    """First records without identifying and working keys; with `out`, the
    sanitized records are written there as JSON lines."""
    sample = C.sanitized_sample(parsed_records(_lines(spark, root)), n)
    if out:
        sample.select("record").write.mode("overwrite").text(out)
    return sample.select("file", "line_no", "kept_keys")


def corpus_funnel(spark: SparkSession, root: str, min_score: int = 2) -> DataFrame:
    """Lines read, parsed, accepted and strictly kept."""
    return C.corpus_funnel(parse_lines(_lines(spark, root)), _seeds(spark, root), min_score)


def corpus_diff(spark: SparkSession, root: str, min_score: int = 2) -> DataFrame:
    """Track-id multiset difference between the accepted corpus and its strict subset."""
    accepted = C.score_corpus(parsed_records(_lines(spark, root)), _seeds(spark, root), min_score)
    return C.corpus_diff(accepted)


def seed_match_flags(spark: SparkSession, root: str) -> DataFrame:
    """Records flagged by an exact, case-insensitive seed artist match."""
    return C.seed_match_flags(parsed_records(_lines(spark, root)), _seeds(spark, root))


def latest_snapshot_lines(spark: SparkSession, root: str) -> DataFrame:
    """All lines of the newest snapshot, blank and bad ones included."""
    return latest_snapshot(_lines(spark, root)).select("file", "line_no", "snapshot")


def merge_parts_by_track(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Union of snapshot parts in file-name order, first record per track id,
    ranked for release; with `out`, written as CSV."""
    recs = parsed_records(_lines(spark, root))
    rec = F.col("rec")
    rtype = R.field_type(rec, "_type")
    tracks = recs.filter(rtype.isNull() | (R.str_field(rec, "_type") == "track_row"))
    tracks = tracks.select(
        "file",
        "line_no",
        R.str_field(rec, "track_id").alias("track_id"),
        R.json_text(rec, "track_name").alias("track_name"),
        R.int_field(rec, "track_popularity").alias("popularity"),
        F.substring(R.str_field(rec, "album_release_date"), 1, 4).try_cast("bigint").alias("release_year"),
    )
    first = tracks.groupBy(F.col("track_id").alias("_tid")).agg(
        F.min(F.struct("file", "line_no", "track_id", "track_name", "popularity", "release_year")).alias("f")
    ).select("f.*")
    order = [
        F.col("release_year").asc_nulls_last(),
        F.col("popularity").desc_nulls_last(),
        F.col("track_name").asc_nulls_last(),
        F.col("file").asc(),
        F.col("line_no").asc(),
    ]
    ranked = O.global_rank(first, order).select(
        "rank", "file", "line_no", "track_id", "track_name", "popularity", "release_year"
    )
    if out:
        write_csv(ranked.orderBy("rank"), out)
    return ranked


def title_terms_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of strict-corpus titles per release year."""
    return TR.title_terms_by_year(C.strict_portuguese(parsed_records(_lines(spark, root))))


def term_trend_model(spark: SparkSession, root: str) -> DataFrame:
    """Negative-binomial trend of each title term's yearly count."""
    return TR.term_trend_model(title_terms_by_year(spark, root))


def term_break_detection(spark: SparkSession, root: str) -> DataFrame:
    """The year where each title term's share shifts most."""
    return TR.term_break_detection(title_terms_by_year(spark, root))


def _accepted_unique(spark: SparkSession, root: str, min_score: int, carry: list[str] | None = None) -> DataFrame:
    """Deduplicated, accepted records in one pass over the lines.

    Signals, release year and the strict flag are computed on every parsed
    line and carried through the first-line-per-key aggregation, so the
    lines are parsed once and never joined back to themselves. `carry`
    names the columns a job needs after the aggregation (all by default):
    the first line is decided by (file, line_no) alone, so a job that only
    counts leaves the line text out of the shuffle.
    """
    keyed = D.keyed_lines(_lines(spark, root)).filter(F.col("status") == "ok")
    rec = F.col("rec")
    scored = C.with_signals(keyed, _seeds(spark, root), min_score).select(
        "file", "line_no", "record_key", "line", "country_score", "isrc_score", "pt_hint", "seed_match",
        "accept_in_brcorpus",
        release_year_prefix(R.str_field(rec, "album_release_date")).alias("release_year"),
        C.is_strict_portuguese(rec).alias("strict"),
    )
    payload = ["file", "line_no"] + [
        c for c in scored.columns
        if c not in ("record_key", "file", "line_no") and (carry is None or c in carry or c == "accept_in_brcorpus")
    ]
    first = scored.groupBy("record_key").agg(F.min(F.struct(*payload)).alias("f"))
    return first.select("record_key", "f.*").filter(F.col("accept_in_brcorpus") == 1)


def corpus_tracks_by_release_year(spark: SparkSession, root: str, min_score: int = 2) -> DataFrame:
    """Deduplicated, accepted corpus records per release year (first four
    characters of album_release_date, else -1)."""
    acc = _accepted_unique(spark, root, min_score, carry=["release_year"])
    return acc.groupBy("release_year").agg(F.count(F.lit(1)).alias("n_records"))


def curate_corpus(
    spark: SparkSession, root: str, min_score: int = 2, sample_n: int = 200, out: str | None = None
) -> DataFrame:
    """Snapshot lines to the curated corpus: parse, drop duplicate recordings,
    score, keep the strict Portuguese subset. With `out`, the accepted corpus,
    the strict subset and a sanitized sample are written under it."""
    acc = _accepted_unique(spark, root, min_score)
    strict = acc.filter(F.col("strict"))
    result = strict.select(
        "file", "line_no", "record_key", "country_score", "isrc_score", "pt_hint", "seed_match",
        "accept_in_brcorpus", "line",
    )
    if out:
        write_jsonl(acc.select("file", "line_no", "record_key", "line"), f"{out}/accepted")
        write_jsonl(result, f"{out}/strict")
        sample_source = parse_lines(result.select("file", "line_no", "line"))
        C.sanitized_sample(sample_source, sample_n).select("record").write.mode("overwrite").text(f"{out}/sample")
    return result


# SQL of the expected result (DuckDB, over views named after the landed tables).

LATEST_SNAPSHOT_LINES_SQL = """
SELECT file, line_no, snapshot FROM corpus_lines
WHERE snapshot = (SELECT max(snapshot) FROM corpus_lines)
"""
