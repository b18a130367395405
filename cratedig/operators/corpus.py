"""Selecting a Brazilian corpus from snapshot records.

Scoring adds four 0/1 signals (country, ISRC prefix, a Portuguese hint in the
title, an exact seed artist) and accepts a record whose sum reaches a
minimum. The strict filter then keeps titles with a Portuguese marker word
and no Spanish marker word. All signals are column expressions evaluated in
one pass over the parsed records; the seed list is an equi-join whose side
is chosen at run time by adaptive execution (broadcast when it is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions import records as R
from cratedig.functions.numbers import exact_record, written_json, written_text
from cratedig.functions.text import trim_all, word_hit

# Portuguese function words that hint at a Portuguese title when found
# between spaces (corpus scoring).
PT_HINT_WORDS = (
    "de", "da", "do", "das", "dos", "pra", "pro", "na", "no", "em",
    "não", "nao", "você", "voce", "que", "com", "sem", "por", "uma", "um",
)
# Accented letters that also hint at Portuguese.
PT_HINT_CHARS = "ãõçáéíóúàêô"

# Portuguese marker words of the strict filter.
PT_STRICT_WORDS = (
    "não", "nao", "você", "voce", "pra", "pro", "cadê", "cade", "aí", "ai",
    "favela", "rebola", "rebolar", "bumbum", "novinha", "senta", "sentadinha",
    "rabetão", "rabetao", "baile", "mandela", "funk", "proibidão", "proibidao",
    "brega", "putaria", "safada", "que", "com", "sem", "de", "do", "da", "no",
    "na", "dos", "das",
)
# Spanish marker words that veto a title in the strict filter.
ES_STRICT_WORDS = (
    "cómo", "como", "estás", "estan", "mí", "mi", "corazón", "tú", "tu",
    "canción", "llorar", "besame", "besáme", "te", "porqué", "porque",
    "mañana", "siempre", "nunca",
)
# Strong Spanish words searched in raw lines by the leak audit.
ES_LEAK_WORDS = ("cómo", "canción", "corazón", "mañana")

# Fields removed from a shared sample: identifiers and working columns.
SAMPLE_DROPPED_FIELDS = (
    "artist_id", "album_id", "track_id", "isrc", "album_upc", "album_upc_str",
    "ts", "ingestion_ts", "country_score", "isrc_score", "pt_strict", "es_strict",
)


def seed_names(seeds: DataFrame) -> DataFrame:
    """Lower-cased seed names: every seed line trimmed, non-empty; accents kept."""
    name = F.lower(trim_all(F.col("line")))
    return seeds.select(name.alias("seed_lc")).filter(F.col("seed_lc") != "").distinct()


def title_text(rec: Column) -> Column:
    """track_name (else title, else '') + ' ' + album_name (else '')."""
    track = F.coalesce(R.first_loose_text(rec, "track_name", "title"), F.lit(""))
    album = F.coalesce(R.loose_text(rec, "album_name"), F.lit(""))
    return F.concat(track, F.lit(" "), album)


def artist_name_lc(rec: Column) -> Column:
    return F.lower(R.first_loose_text(rec, "artist_name", "primary_artist"))


def with_signals(records: DataFrame, seeds: DataFrame, min_score: int = 2) -> DataFrame:
    """Add country_score, isrc_score, pt_hint, seed_match and accept_in_brcorpus."""
    rec = F.col("rec")
    country = F.upper(R.first_loose_text(rec, "artist_country_primary", "artist_country"))
    isrc = F.upper(R.loose_text(rec, "isrc"))
    padded = F.concat(F.lit(" "), F.lower(title_text(rec)), F.lit(" "))
    pt = word_hit(padded, PT_HINT_WORDS) | padded.rlike(f"[{PT_HINT_CHARS}]")
    scored = records.withColumn("_artist_lc", artist_name_lc(rec))
    names = seed_names(seeds)
    scored = scored.join(names, scored["_artist_lc"] == names["seed_lc"], "left")
    scored = scored.select(
        *[c for c in records.columns],
        F.coalesce((country == "BR").cast("bigint"), F.lit(0)).alias("country_score"),
        F.coalesce(isrc.startswith("BR").cast("bigint"), F.lit(0)).alias("isrc_score"),
        pt.cast("bigint").alias("pt_hint"),
        F.col("seed_lc").isNotNull().cast("bigint").alias("seed_match"),
    )
    total = F.col("country_score") + F.col("isrc_score") + F.col("pt_hint") + F.col("seed_match")
    return scored.withColumn("accept_in_brcorpus", (total >= min_score).cast("bigint"))


def score_corpus(records: DataFrame, seeds: DataFrame, min_score: int = 2) -> DataFrame:
    """Records whose signals reach `min_score`."""
    return with_signals(records, seeds, min_score).filter(F.col("accept_in_brcorpus") == 1)


def strict_title(rec: Column) -> Column:
    """Lower-cased title, whitespace squeezed, trimmed, padded with one space."""
    s = F.lower(title_text(rec))
    s = F.regexp_replace(F.regexp_replace(s, r"(?U)\s+", " "), r"^ | $", "")
    return F.concat(F.lit(" "), s, F.lit(" "))


def is_strict_portuguese(rec: Column) -> Column:
    t = strict_title(rec)
    return word_hit(t, PT_STRICT_WORDS) & ~word_hit(t, ES_STRICT_WORDS)


def strict_portuguese(records: DataFrame) -> DataFrame:
    """Records with a Portuguese marker word and no Spanish marker word."""
    return records.filter(is_strict_portuguese(F.col("rec")))


def spanish_leak_audit(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` raw lines, by (file, line_no), holding a strong Spanish word.

    A top-k: each task keeps its first n matches, so only n rows per task reach
    the final sort.
    """
    words = "|".join(ES_LEAK_WORDS)
    hit = F.col("line").rlike(f"(?iu) (?:{words}) ")
    return lines.filter(hit).select("file", "line_no").orderBy("file", "line_no").limit(n)


def sanitized_sample(records: DataFrame, n: int = 200) -> DataFrame:
    """The first `n` records by (file, line_no) without identifying or working keys.

    Returns file, line_no, kept_keys (sorted) and `record`, the sanitized JSON
    object text with every number as it was written.
    """
    first = records.orderBy("file", "line_no").limit(n)
    as_map = exact_record(F.col("line")).cast("map<string,variant>")
    dropped = F.array(*[F.lit(k) for k in SAMPLE_DROPPED_FIELDS])
    kept = F.map_filter(as_map, lambda k, v: ~F.array_contains(dropped, k))
    return first.select(
        "file",
        "line_no",
        F.array_sort(F.map_keys(kept)).alias("kept_keys"),
        written_json(F.to_json(F.to_variant_object(kept))).alias("record"),
    )


def corpus_funnel(parsed_lines: DataFrame, seeds: DataFrame, min_score: int = 2) -> DataFrame:
    """One row: lines read, parsed, accepted into the corpus, kept strictly."""
    non_blank = parsed_lines.filter(F.col("status") != "blank")
    signals = with_signals(non_blank, seeds, min_score)
    ok = F.col("status") == "ok"
    accepted = ok & (F.col("accept_in_brcorpus") == 1)
    strict = accepted & is_strict_portuguese(F.col("rec"))
    return signals.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(ok).alias("parsed"),
        F.count_if(accepted).alias("accepted"),
        F.count_if(F.coalesce(strict, F.lit(False))).alias("strict"),
    )


def corpus_diff(accepted: DataFrame) -> DataFrame:
    """Multiset difference of track ids between the accepted corpus and its
    strict subset, both ways. Ids that are no strings count as their JSON text.

    The subset is a filter of the full corpus, so both counts come from one
    grouped pass instead of two `exceptAll` shuffles.
    """
    counted = accepted.groupBy(written_text(F.col("rec"), F.col("line"), "track_id").alias("track_id")).agg(
        F.count(F.lit(1)).alias("a"),
        F.count_if(is_strict_portuguese(F.col("rec"))).alias("b"),
    )
    side = F.when(F.col("a") > F.col("b"), "full_only").otherwise("subset_only")
    return counted.filter(F.col("a") != F.col("b")).select(
        "track_id", side.alias("side"), F.abs(F.col("a") - F.col("b")).alias("n")
    )


def seed_match_flags(records: DataFrame, seeds: DataFrame) -> DataFrame:
    """Records with a non-empty string artist name, flagged when it equals a
    seed ignoring case only (not trimmed, accents kept)."""
    rec = F.col("rec")
    name = F.coalesce(R.nonempty_str(rec, "artist_name"), R.nonempty_str(rec, "primary_artist"))
    named = records.select("file", "line_no", F.lower(name).alias("_name_lc")).filter(
        F.col("_name_lc").isNotNull()
    )
    names = seed_names(seeds)
    joined = named.join(names, named["_name_lc"] == names["seed_lc"], "left")
    return joined.select("file", "line_no", F.col("seed_lc").isNotNull().alias("seed_match"))
