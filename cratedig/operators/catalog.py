"""Assembling the catalog from landed service responses.

Artists, albums, album tracks and tracks arrive as one row per fetch or
listing. The jobs here flatten them, keep the latest fetch of each entity,
resolve seed names to artists and expand artists to their track rows. All of
it is equi-joins and map-side-combined aggregations on entity ids.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cratedig.functions.records import nonempty_str, str_field
from cratedig.functions.text import normalize_name, trim_all
from cratedig.operators.ordering import latest_per_key, ordered_slice
from cratedig.sources.snapshot_lines import parsed_records

DEFAULT_GROUPS = ("album", "single", "compilation")


# --- seeds -----------------------------------------------------------------

def read_seed_names(seeds: DataFrame) -> DataFrame:
    """Trimmed, non-empty seed lines that do not start with '#', in file order.
    Case, accents and repeats are kept."""
    seed = trim_all(F.col("line"))
    return seeds.select("seed_file", "line_no", seed.alias("seed")).filter(
        (F.col("seed") != "") & ~F.col("seed").startswith("#")
    )


def distinct_seeds(seeds: DataFrame) -> DataFrame:
    return read_seed_names(seeds).select("seed").distinct()


def slice_seeds(seeds: DataFrame, offset: int = 0, limit: int | None = None, resume_at: int = 0) -> DataFrame:
    """Seeds at positions from max(offset, resume_at), at most `limit` of them,
    positions counted from 0 in (seed_file, line_no) order."""
    names = read_seed_names(seeds)
    start = max(offset, resume_at)
    out = ordered_slice(names, [F.col("seed_file"), F.col("line_no")], start, limit)
    return out.select("position", "seed_file", "line_no", "seed")


# --- latest fetches ----------------------------------------------------------

def latest_artists(artists: DataFrame) -> DataFrame:
    """Latest fetch per artist id; ties: greater popularity (null lowest), then
    greater follower total."""
    return latest_per_key(
        artists, "id", [F.col("fetched_at"), F.col("popularity"), F.col("followers.total")]
    )


def latest_tracks(tracks: DataFrame) -> DataFrame:
    """Latest fetch per track id; ties: greater popularity (null lowest)."""
    return latest_per_key(tracks, "id", [F.col("fetched_at"), F.col("popularity")])


def joined_genres(genres: Column) -> Column:
    return F.coalesce(F.array_join(genres, ", "), F.lit(""))


def flatten_artists(artists: DataFrame, market: str = "BR", ts: int | None = None) -> DataFrame:
    """Flat artist rows from the latest fetch of each artist, with run stamps."""
    latest = latest_artists(artists)
    return latest.select(
        F.col("id").alias("artist_id"),
        F.col("name").alias("artist_name"),
        F.col("followers.total").alias("followers"),
        "popularity",
        joined_genres(F.col("genres")).alias("genres"),
        F.lit(market).alias("market"),
        run_stamp(artists, ts).alias("ts"),
    )


def run_stamp(df: DataFrame, ts: int | None, col: str = "fetched_at") -> Column:
    """The run stamp in epoch seconds: `ts` when given, else the latest `col`
    of the input as a scalar subquery, so reruns over the same data repeat."""
    if ts is not None:
        return F.lit(int(ts)).cast("bigint")
    return df.select(F.unix_timestamp(F.max(col)).cast("bigint")).scalar()


def market_features(markets: Column, home: str) -> tuple[Column, Column, Column]:
    """(holds home, length, first element); a null array acts as empty."""
    arr = F.coalesce(markets, F.array().cast("array<string>"))
    return F.array_contains(arr, home), F.size(arr).cast("bigint"), F.get(arr, 0)


def flatten_tracks(tracks: DataFrame, home: str = "BR") -> DataFrame:
    """Flat track rows with ISRC and market features from the latest fetch."""
    latest = latest_tracks(tracks)
    in_home, n_markets, first = market_features(F.col("available_markets"), home)
    return latest.select(
        F.col("id").alias("track_id"),
        F.col("name").alias("track_name"),
        F.col("album.id").alias("album_id"),
        "duration_ms",
        "explicit",
        "track_number",
        "disc_number",
        "popularity",
        "preview_url",
        F.col("external_ids.isrc").alias("isrc"),
        in_home.alias("available_in_home"),
        n_markets.alias("n_markets"),
        first.alias("first_market"),
        F.col("external_urls.web").alias("track_url"),
    )


# --- albums ------------------------------------------------------------------

def _year_prefix(date: Column) -> Column:
    return F.substring_index(date, "-", 1).try_cast("bigint")


def albums_in_year_window(
    albums: DataFrame,
    groups=DEFAULT_GROUPS,
    start: int = 2005,
    end: int = 2025,
    market: str | None = None,
) -> DataFrame:
    """Listings of the chosen groups whose release year lies in [start, end],
    optionally sold in `market`; one row per (artist_id, album id) with the
    smallest album_group when listings differ."""
    year = _year_prefix(F.col("release_date"))
    cond = F.col("album_group").isin(*groups) & year.between(start, end)
    if market is not None:
        cond = cond & F.array_contains(F.coalesce("available_markets", F.array()), market)
    kept = albums.filter(cond).withColumn("release_year", year)
    best = kept.groupBy("artist_id", F.col("id").alias("album_id")).agg(
        F.min(F.struct("album_group", "name", "album_type", "release_date", "release_year")).alias("b")
    )
    return best.select(
        "artist_id",
        "album_id",
        F.col("b.album_group").alias("album_group"),
        F.col("b.name").alias("album_name"),
        F.col("b.album_type").alias("album_type"),
        F.col("b.release_date").alias("release_date"),
        F.col("b.release_year").alias("release_year"),
    )


def first_album_listing(albums: DataFrame) -> DataFrame:
    """The earliest listing of each album per artist; ties: smallest group."""
    best = albums.groupBy("artist_id", F.col("id").alias("album_id")).agg(
        F.min(F.struct("fetched_at", "album_group", "name")).alias("b")
    )
    return best.select(
        "artist_id",
        "album_id",
        F.col("b.album_group").alias("album_group"),
        F.col("b.name").alias("album_name"),
        F.col("b.fetched_at").alias("fetched_at"),
    )


def album_details(albums: DataFrame) -> DataFrame:
    """Album attributes by album id, from its latest listing."""
    return latest_per_key(albums.withColumnRenamed("id", "album_id"), "album_id", [F.col("fetched_at")])


def track_lookup(tracks: DataFrame) -> DataFrame:
    """ISRC and popularity of each track's latest fetch."""
    return latest_tracks(tracks).select(
        F.col("id").alias("track_id"),
        F.col("external_ids.isrc").alias("track_isrc"),
        F.col("popularity").alias("track_popularity"),
    )


def enrich_album_tracks(album_tracks: DataFrame, tracks: DataFrame) -> DataFrame:
    """Distinct (album_id, track id) rows with ISRC and popularity of the
    track's latest fetch; misses stay NULL and the row count is unchanged."""
    rows = album_tracks.groupBy("album_id", F.col("id").alias("track_id")).agg(
        F.min("name").alias("track_name")
    )
    return rows.join(track_lookup(tracks), "track_id", "left").select(
        "album_id", "track_id", "track_name", "track_isrc", "track_popularity"
    )


# --- resolution ----------------------------------------------------------------

def _lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length by the bit-parallel method (one pass
    over `b`, word operations on a bit set over `a`)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


@F.pandas_udf(T.LongType())
def lcs_length(a: pd.Series, b: pd.Series) -> pd.Series:
    """Arrow-batched longest-common-subsequence length of two string columns."""
    return pd.Series([_lcs_length(x or "", y or "") for x, y in zip(a, b)], dtype="int64")


def name_similarity(a: Column, b: Column) -> Column:
    """200 * LCS / (len a + len b) over already-normalized names; 0 when both
    are empty. This is the indel-based ratio of common fuzzy matchers."""
    total = F.length(a) + F.length(b)
    return F.when(total == 0, F.lit(0.0)).otherwise(200.0 * lcs_length(a, b) / total)


def _neg_or_missing(col: Column) -> Column:
    """Sort helper: null or 0 counts as -1."""
    return F.when(col.isNull() | (col == 0), F.lit(-1)).otherwise(col)


def resolve_seed_artists(seeds: DataFrame, search_hits: DataFrame, max_rank: int = 50) -> DataFrame:
    """Best fuzzy-scored search hit per distinct seed.

    Candidates are the seed's own search hits (hit_rank below `max_rank`), so
    each seed's candidate set is bounded by the search depth. Similarity is
    scored once per distinct (seed key, name key) pair.
    """
    seeds_d = distinct_seeds(seeds).withColumn("seed_key", normalize_name(F.col("seed")))
    hits = search_hits.filter(F.col("hit_rank") < max_rank).select(
        F.col("artist_query").alias("seed"),
        "hit_rank",
        "id",
        "name",
        "popularity",
        F.col("followers.total").alias("followers"),
        normalize_name(F.col("name")).alias("name_key"),
    )
    cands = seeds_d.filter(F.col("seed_key") != "").join(hits, "seed")
    pairs = cands.select("seed_key", "name_key").distinct()
    scored_pairs = pairs.withColumn("score", name_similarity(F.col("seed_key"), F.col("name_key")))
    scored = cands.join(scored_pairs, ["seed_key", "name_key"])
    order = F.struct(
        (-F.col("score")).alias("s"),
        (-_neg_or_missing(F.col("popularity"))).alias("p"),
        (-_neg_or_missing(F.col("followers"))).alias("f"),
        F.col("hit_rank").alias("r"),
        F.col("id").alias("i"),
        F.struct("id", "name", "score", "popularity", "followers").alias("row"),
    )
    best = scored.groupBy("seed").agg(F.min(order).alias("b")).select(
        "seed",
        F.col("b.row.id").alias("artist_id"),
        F.col("b.row.name").alias("artist_name"),
        F.col("b.row.score").alias("score"),
        F.col("b.row.popularity").alias("popularity"),
        F.col("b.row.followers").alias("followers"),
    )
    out = seeds_d.select("seed").join(best, "seed", "left")
    return out.select(
        "seed",
        F.coalesce("artist_id", F.lit("")).alias("artist_id"),
        F.coalesce("artist_name", F.lit("")).alias("artist_name"),
        "score",
        "popularity",
        "followers",
    )


def top_search_hit(seeds: DataFrame, search_hits: DataFrame) -> DataFrame:
    """First search hit per distinct seed (lowest hit_rank, then smallest id);
    seeds without hits become 'artist_not_found' warnings."""
    hits = search_hits.select(
        F.col("artist_query").alias("seed"),
        F.struct(
            "hit_rank",
            "id",
            F.struct(
                "name", "popularity", F.col("followers.total").alias("followers"), joined_genres(F.col("genres")).alias("genres")
            ).alias("row"),
        ).alias("h"),
    )
    first = hits.groupBy("seed").agg(F.min("h").alias("h"))
    out = distinct_seeds(seeds).join(first, "seed", "left")
    found = F.col("h").isNotNull()
    return out.select(
        "seed",
        found.alias("found"),
        F.when(~found, F.lit("artist_not_found")).alias("warning"),
        F.col("h.id").alias("artist_id"),
        F.col("h.row.name").alias("artist_name"),
        F.col("h.row.popularity").alias("popularity"),
        F.col("h.row.followers").alias("followers"),
        F.col("h.row.genres").alias("genres"),
    )


# --- expansion -----------------------------------------------------------------

def expand_discography(
    resolved: DataFrame,
    albums: DataFrame,
    album_tracks: DataFrame,
    start: int = 2005,
    end: int = 2025,
    market: str = "BR",
    ingestion_ts: Column | None = None,
) -> DataFrame:
    """Resolved artists to one row per (artist_id, album_id, track_id) of
    their album, single and compilation releases within [start, end]."""
    artists = resolved.filter(F.col("artist_id") != "").groupBy("artist_id").agg(
        F.min("artist_name").alias("artist_name")
    )
    year = _year_prefix(F.col("release_date"))
    listed = albums.filter(F.col("album_group").isin(*DEFAULT_GROUPS) & year.between(start, end))
    listed = listed.groupBy("artist_id", F.col("id").alias("album_id")).agg(
        F.min(
            F.struct(
                F.col("name").alias("album_name"),
                F.col("release_date").alias("album_release_date"),
                F.col("release_date_precision").alias("album_release_precision"),
                F.col("total_tracks").alias("album_total_tracks"),
                "album_type",
            )
        ).alias("a")
    )
    tracks = album_tracks.groupBy("album_id", F.col("id").alias("track_id")).agg(
        F.min(F.struct("track_number", "disc_number", "name", "duration_ms", "explicit")).alias("t")
    )
    rows = artists.join(listed, "artist_id").join(tracks, "album_id")
    return rows.select(
        "artist_id",
        "artist_name",
        "album_id",
        "a.album_name",
        "a.album_release_date",
        "a.album_release_precision",
        "a.album_total_tracks",
        "a.album_type",
        "track_id",
        F.col("t.name").alias("track_name"),
        "t.track_number",
        "t.disc_number",
        "t.duration_ms",
        "t.explicit",
        F.lit(start).cast("bigint").alias("year_window_start"),
        F.lit(end).cast("bigint").alias("year_window_end"),
        F.lit(market).alias("market"),
        (ingestion_ts if ingestion_ts is not None else F.lit(None).cast("bigint")).alias("ingestion_ts"),
    )


def build_track_catalog(
    hits: DataFrame, albums: DataFrame, album_tracks: DataFrame, tracks: DataFrame, home: str = "BR"
) -> DataFrame:
    """Seed artists' album and single tracks with details of each track's
    latest fetch and album attributes looked up by the track's own album."""
    artists = hits.filter(F.col("found")).select("seed", "artist_id")
    listed = albums.filter(F.col("album_group").isin("album", "single")).select(
        "artist_id", F.col("id").alias("listed_album_id")
    ).distinct()
    listed_tracks = album_tracks.select(F.col("album_id").alias("listed_album_id"), F.col("id").alias("track_id")).distinct()
    fetched = latest_tracks(tracks)
    in_home, n_markets, _ = market_features(F.col("available_markets"), home)
    fetched = fetched.select(
        F.col("id").alias("track_id"),
        F.col("album.id").alias("album_id"),
        F.col("name").alias("track_name"),
        "duration_ms",
        "explicit",
        "track_number",
        "disc_number",
        F.col("popularity").alias("track_popularity"),
        "preview_url",
        F.col("external_ids.isrc").alias("isrc"),
        in_home.alias("available_in_BR"),
        n_markets.alias("n_markets"),
    )
    details = album_details(albums).select(
        "album_id",
        F.col("label").alias("album_label"),
        F.col("external_ids.upc").alias("album_upc"),
        F.col("release_date").alias("album_release_date"),
        F.col("release_date_precision").alias("album_release_precision"),
        "album_type",
        F.col("total_tracks").alias("album_total_tracks"),
    )
    pairs = artists.join(listed, "artist_id").join(listed_tracks, "listed_album_id")
    pairs = pairs.select("seed", "artist_id", "track_id").distinct()
    rows = pairs.join(fetched, "track_id").join(details, "album_id", "left")
    return rows.select(
        "seed", "artist_id", "album_id", "track_id", "track_name", "duration_ms", "explicit",
        "track_number", "disc_number", "track_popularity", "preview_url", "isrc", "available_in_BR",
        "n_markets", "album_label", "album_upc", "album_release_date", "album_release_precision",
        "album_type", "album_total_tracks",
    )


AUDIO_FEATURES = (
    "danceability", "energy", "tempo", "key", "mode", "loudness", "time_signature",
    "acousticness", "instrumentalness", "liveness", "speechiness", "valence",
)
ALL_GROUPS = ("album", "single", "appears_on", "compilation")


def build_feature_catalog(
    artist_ids: DataFrame,
    albums: DataFrame,
    album_tracks: DataFrame,
    tracks: DataFrame,
    audio_features: DataFrame,
    market: str | None = "BR",
    groups=ALL_GROUPS,
) -> DataFrame:
    """Every track of every release listed under the given artists (all four
    groups, sold in `market` when one is given), with album details and the
    album's first credited artist from the album's latest fetch, track details
    from the track's latest fetch and its 12 audio features as one struct.
    Missing details or features stay NULL; one row per (listed_artist_id,
    album_id, track_id)."""
    wanted = artist_ids.select(F.col("artist_id").alias("listed_artist_id")).distinct()
    cond = F.col("album_group").isin(*groups)
    if market is not None:
        cond = cond & F.array_contains(F.coalesce("available_markets", F.array()), market)
    listed = albums.filter(cond).select(
        F.col("artist_id").alias("listed_artist_id"), F.col("id").alias("album_id")
    ).distinct()
    details = album_details(albums).select(
        "album_id",
        F.get(F.col("artists"), 0)["id"].alias("artist_id"),
        F.get(F.col("artists"), 0)["name"].alias("artist_name"),
        F.col("name").alias("album_name"),
        F.col("external_ids.upc").alias("album_upc"),
        F.col("label").alias("album_label"),
        "album_type",
        F.col("release_date").alias("album_release_date"),
        F.col("release_date_precision").alias("album_release_date_precision"),
    )
    listed_tracks = album_tracks.groupBy("album_id", F.col("id").alias("track_id")).agg(
        F.min(F.struct("disc_number", "track_number", "name")).alias("t")
    )
    fetched = latest_tracks(tracks).select(
        F.col("id").alias("track_id"),
        F.struct(
            "duration_ms",
            "explicit",
            F.col("external_ids.isrc").alias("isrc"),
            "popularity",
            F.col("external_urls.web").alias("url"),
        ).alias("m"),
    )
    features = audio_features.groupBy(F.col("id").alias("track_id")).agg(
        F.min(F.struct(*AUDIO_FEATURES)).alias("audio_features")
    )
    rows = (
        wanted.join(listed, "listed_artist_id")
        .join(details, "album_id", "left")
        .join(listed_tracks, "album_id")
        .join(fetched, "track_id", "left")
        .join(features, "track_id", "left")
    )
    return rows.select(
        "listed_artist_id",
        "artist_id",
        "artist_name",
        "album_id",
        "album_name",
        "album_upc",
        "album_label",
        "album_type",
        "album_release_date",
        "album_release_date_precision",
        "track_id",
        F.col("t.name").alias("track_name"),
        "t.disc_number",
        "t.track_number",
        "m.duration_ms",
        "m.explicit",
        "m.isrc",
        F.col("m.popularity").alias("track_popularity"),
        F.col("m.url").alias("track_url"),
        "audio_features",
        F.lit(market).cast("string").alias("market"),
    )

cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))


def seed_collection_status(seeds: DataFrame, corpus_lines: DataFrame) -> DataFrame:
    """Per distinct seed: the tracks that the snapshots hold for it, the latest
    snapshot with a track and with a warning, and what is to be done: `missing`
    (no tracks), `retry` (a warning after the last tracks) or `done`."""
    rec = F.col("rec")
    records = parsed_records(corpus_lines).select(
        str_field(rec, "artist_query").alias("seed"), nonempty_str(rec, "track_id").alias("track_id"),
        (str_field(rec, "_type") == "warn").alias("warned"), "snapshot").filter(F.col("seed").isNotNull())
    held = records.groupBy("seed").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.max(F.when(F.col("track_id").isNotNull(), F.col("snapshot"))).alias("last_tracks"),
        F.max(F.when(F.col("warned"), F.col("snapshot"))).alias("last_warning"))
    status = (F.when(F.col("last_tracks").isNull(), "missing")
              .when(F.col("last_warning") > F.col("last_tracks"), "retry").otherwise("done"))
    return read_seed_names(seeds).select("seed").distinct().join(held, "seed", "left").select(
        "seed", F.coalesce("tracks", F.lit(0)).alias("tracks"), "last_tracks", "last_warning", status.alias("status"))
