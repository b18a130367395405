"""Jobs over landed lyrics: cleaned lines, the dated corpus, how well it stands
for the catalog, and how its words change."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.operators import lyrics as L
from cratedig.operators.catalog import flatten_tracks
from cratedig.operators.rates import fit_rate_trend, yearly_rates
from cratedig.session import new_work_dir, stage
from cratedig.sources.sinks import write_csv
from cratedig.sources.tables import read_table

#: Calls to the dance floor, in the imperative.
COMMAND_VERBS = ("senta", "rebola", "vem", "vai", "dança")


def prepare_lyric_lines(spark: SparkSession, root: str) -> DataFrame:
    """The Portuguese lines of each track's lyric, without repeats."""
    lines = L.lyric_lines(read_table(spark, root, "lyrics"))
    return lines.select("track_id", "line_no", F.size("words").cast("bigint").alias("words"), "pt_share")


def write_lyrics_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the corpus, write it by release year to `out` (default: a new
    folder in the shared working folder) and read it back, lyrics included."""
    tables = {name: read_table(spark, root, name) for name in ("lyrics", "tracks", "album_tracks", "albums")}
    corpus = L.lyrics_corpus(L.lyric_lines(tables["lyrics"]), flatten_tracks(tables["tracks"]), tables["album_tracks"], tables["albums"])
    path = out or new_work_dir(spark, "lyrics-corpus")
    corpus.write.partitionBy("release_year").parquet(path)
    return spark.read.schema(corpus.schema).parquet(path)


def build_lyrics_corpus(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One cleaned lyric for each recording with its release year. The lyrics
    are written for internal use; the result has their figures only."""
    return write_lyrics_corpus(spark, root, out).select("track_id", "isrc", "release_year", "lines", "words", "distinct_words")


def lyrics_lexical_change(spark: SparkSession, root: str) -> DataFrame:
    """Which words the songs of the later years use more or less than those of
    the earlier ones."""
    return L.lexical_change(write_lyrics_corpus(spark, root))


def lyrics_corpus_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How well the lyrics corpus stands for the catalog, by release year and
    origin, with the weights that correct for it."""
    tracks = flatten_tracks(read_table(spark, root, "tracks"))
    return L.corpus_coverage(write_lyrics_corpus(spark, root), tracks, read_table(spark, root, "album_tracks"), read_table(spark, root, "albums"))


def command_verbs_by_year(spark: SparkSession, root: str, verbs: tuple[str, ...] = COMMAND_VERBS, out: str | None = None) -> DataFrame:
    """How often the songs of each year use command verbs, as counted and by a
    negative-binomial model over single songs.

    With `out`, the yearly figures and the model (yearly change `b` of the log
    rate with its standard error, dispersion `d`) are written there; both hold
    totals only, never lyrics."""
    counted = stage(L.word_uses(write_lyrics_corpus(spark, root), verbs))
    trend = fit_rate_trend(counted)
    years = yearly_rates(counted, trend).withColumnRenamed("uses", "commands")
    if out:
        write_csv(years.orderBy("release_year"), f"{out}/years")
        model = spark.createDataFrame([astuple(trend)] if trend else [], "a double, b double, b_error double, d double")
        write_csv(model, f"{out}/model")
    return years
