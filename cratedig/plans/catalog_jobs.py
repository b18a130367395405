"""Jobs over the landed service responses: seeds, artist resolution, albums,
tracks, editions and the assembled discography and snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.functions.text import normalize_title, strip_edition
from cratedig.operators import catalog as C
from cratedig.operators import releases as RL
from cratedig.operators.blocking import resolve_by_names
from cratedig.operators.recordings import link_recordings as linked_tracks
from cratedig.operators.related import related_artists
from cratedig.operators.sampling import stratified_sample
from cratedig.session import new_work_dir, stage
from cratedig.sources.files import read_exact_csv, write_exact_csv
from cratedig.sources.sinks import append_snapshot, write_csv, write_csv_jsonl
from cratedig.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def read_seed_names(spark: SparkSession, root: str) -> DataFrame:
    """Clean seed names in file order."""
    return C.read_seed_names(_t(spark, root, "seeds"))


def slice_seeds(spark: SparkSession, root: str, offset: int = 0, limit: int | None = None, resume_at: int = 0) -> DataFrame:
    """An ordered slice of the seed list for one run."""
    return C.slice_seeds(_t(spark, root, "seeds"), offset, limit, resume_at)


def seed_collection_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What the snapshots hold for each seed; the seeds still to be collected
    are written as a seed list, one name per line, to `out` (default: a new
    folder in the shared working folder)."""
    status = stage(C.seed_collection_status(_t(spark, root, "seeds"), _t(spark, root, "corpus_lines")))
    status.filter(F.col("status") != "done").select("seed").write.text(out or new_work_dir(spark, "seed-list"))
    return status


def release_csv_round_trip(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The release catalog handed over as CSV files, and read back from them."""
    releases, path = dedup_release_tracks(spark, root), out or new_work_dir(spark, "release-csv")
    write_exact_csv(releases, path)
    return read_exact_csv(spark, path, releases.schema)


def resolve_seed_artists(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Best fuzzy-scored artist per seed; with `out`, written as CSV
    (`out`/csv) and JSON lines (`out`/jsonl)."""
    resolved = C.resolve_seed_artists(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))
    if out:
        write_csv_jsonl(resolved, f"{out}/csv", f"{out}/jsonl")
    return resolved


def top_search_hit(spark: SparkSession, root: str) -> DataFrame:
    """First search hit per seed, or an artist-not-found warning."""
    return C.top_search_hit(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))


def flatten_artists(spark: SparkSession, root: str, market: str = "BR", ts: int | None = None) -> DataFrame:
    """Flat artist rows from the latest fetch of each artist."""
    return C.flatten_artists(_t(spark, root, "artists"), market, ts)


def flatten_tracks(spark: SparkSession, root: str, home: str = "BR") -> DataFrame:
    """Flat track rows with ISRC and market features."""
    return C.flatten_tracks(_t(spark, root, "tracks"), home)


def albums_in_year_window(
    spark: SparkSession, root: str, groups=C.DEFAULT_GROUPS, start: int = 2005, end: int = 2025, market: str | None = None
) -> DataFrame:
    """Releases of chosen groups inside an inclusive year window."""
    return C.albums_in_year_window(_t(spark, root, "albums"), groups, start, end, market)


def first_album_listing(spark: SparkSession, root: str) -> DataFrame:
    """First listing of each album in each artist's discography."""
    return C.first_album_listing(_t(spark, root, "albums"))


def expand_discography(
    spark: SparkSession, root: str, start: int = 2005, end: int = 2025, market: str = "BR",
    ingestion_ts: int | None = None, out: str | None = None,
) -> DataFrame:
    """Resolved artists to album-track rows in the year window; with `out`,
    written as CSV with a header (`out`/csv) and JSON lines (`out`/jsonl).
    The ingestion stamp defaults to the latest album fetch time."""
    albums = _t(spark, root, "albums")
    resolved = C.resolve_seed_artists(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))
    rows = C.expand_discography(
        resolved, albums, _t(spark, root, "album_tracks"), start, end, market, C.run_stamp(albums, ingestion_ts)
    )
    if out:
        write_csv_jsonl(rows, f"{out}/csv", f"{out}/jsonl")
    return rows


def build_track_catalog(spark: SparkSession, root: str, home: str = "BR") -> DataFrame:
    """Seed artists' tracks with track details and album label, UPC and date."""
    hits = C.top_search_hit(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))
    return C.build_track_catalog(hits, _t(spark, root, "albums"), _t(spark, root, "album_tracks"), _t(spark, root, "tracks"), home)


def build_feature_catalog(spark: SparkSession, root: str, market: str | None = "BR") -> DataFrame:
    """Found seed artists' full release catalog with album and track details
    and audio features per track."""
    hits = C.top_search_hit(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))
    return C.build_feature_catalog(
        hits.filter(F.col("found")),
        _t(spark, root, "albums"),
        _t(spark, root, "album_tracks"),
        _t(spark, root, "tracks"),
        _t(spark, root, "audio_features"),
        market,
    )

def enrich_album_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Album-track rows with ISRC and popularity of fetched tracks."""
    return C.enrich_album_tracks(_t(spark, root, "album_tracks"), _t(spark, root, "tracks"))


def release_popularity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median track popularity per album."""
    return RL.release_popularity_stats(enrich_album_tracks(spark, root))


def singles_lead_track(spark: SparkSession, root: str) -> DataFrame:
    """Normalized title of each single's track 1."""
    return RL.singles_lead_track(_t(spark, root, "albums"), _t(spark, root, "album_tracks"))


def choose_album_editions(spark: SparkSession, root: str) -> DataFrame:
    """One edition per album or compilation release of an artist."""
    return RL.choose_album_editions(_t(spark, root, "albums"), release_popularity_stats(spark, root))


def choose_single_editions(spark: SparkSession, root: str) -> DataFrame:
    """One single per artist, lead-track title and year."""
    return RL.choose_single_editions(
        _t(spark, root, "albums"), release_popularity_stats(spark, root), singles_lead_track(spark, root)
    )


def dedup_release_tracks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """All tracks of the winning editions; with `out`, written as CSV. Each
    landed table is read once."""
    listings = ("artist_id", "id", "album_group", "name", "album_type", "release_date", "release_date_precision", "total_tracks")
    albums = stage(_t(spark, root, "albums").select(*listings).distinct())
    track_rows = stage(RL.album_track_rows(_t(spark, root, "album_tracks"), C.track_lookup(_t(spark, root, "tracks"))))
    rows = RL.dedup_release_tracks(albums, track_rows)
    if out:
        write_csv(rows, out)
    return rows


def normalize_album_titles(spark: SparkSession, root: str) -> DataFrame:
    """Edition-stripped and normalized album titles."""
    return RL.normalize_album_titles(_t(spark, root, "albums"))


def canonical_names(spark: SparkSession, root: str) -> DataFrame:
    """Canonical identity text and name key of artist and track names."""
    return RL.canonical_names(_t(spark, root, "artists"), _t(spark, root, "tracks"))


def sort_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The release catalog ranked by year, popularity and title."""
    return RL.sort_catalog(dedup_release_tracks(spark, root))


def curate_discography(
    spark: SparkSession, root: str, start: int = 2005, end: int = 2025, market: str = "BR",
    ingestion_ts: int | None = None, out: str | None = None,
) -> DataFrame:
    """Seed names to a deduplicated discography in one plan: resolve artists,
    list their releases in the year window, list and enrich the tracks, keep
    one edition per release and drop identical rows. With `out`, written as
    CSV (`out`/csv) and JSON lines (`out`/jsonl)."""
    albums = _t(spark, root, "albums")
    album_tracks = _t(spark, root, "album_tracks")
    resolved = C.resolve_seed_artists(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))
    rows = C.expand_discography(resolved, albums, album_tracks, start, end, market, C.run_stamp(albums, ingestion_ts))
    rows = stage(rows)
    fetched = _t(spark, root, "tracks").join(rows.select(F.col("track_id").alias("id")).distinct(), "id", "left_semi")
    rows = stage(rows.join(C.track_lookup(fetched), "track_id", "left"))
    stats = RL.release_popularity_stats(rows.select("album_id", "track_popularity"))
    listed = rows.select(
        "artist_id",
        F.col("album_id").alias("id"),
        F.lit("album").alias("album_group"),
        F.col("album_name").alias("name"),
        "album_type",
        F.col("album_release_date").alias("release_date"),
        F.col("album_release_precision").alias("release_date_precision"),
        F.col("album_total_tracks").alias("total_tracks"),
    ).distinct()
    leads = RL.singles_lead_track(listed, rows.select("album_id", F.col("track_id").alias("id"), F.col("track_name").alias("name"), "track_number"))
    winners = RL.winning_releases(RL.choose_album_editions(listed, stats), RL.choose_single_editions(listed, stats, leads))
    curated = rows.join(winners, ["artist_id", "album_id"], "left_semi").select(
        *[c for c in rows.columns],
        RL.release_year_prefix(F.col("album_release_date")).alias("release_year"),
        normalize_title(strip_edition(F.col("album_name"))).alias("norm_album_base"),
    ).distinct()
    if out:
        write_csv_jsonl(curated, f"{out}/csv", f"{out}/jsonl")
    return curated


def link_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Which tracks are the same recording, by ISRC or by artist, title and year."""
    return linked_tracks(flatten_tracks(spark, root), _t(spark, root, "albums"))


def resolve_seed_artists_blocking(spark: SparkSession, root: str, min_score: float = 60.0) -> DataFrame:
    """Most similar artist for each seed from the artists table alone, for
    seeds that the search service had no hits for."""
    return resolve_by_names(_t(spark, root, "seeds"), flatten_artists(spark, root), min_score)


def related_seed_artists(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """The artists most often credited together with each resolved seed artist,
    to widen the seed list."""
    return related_artists(resolve_seed_artists(spark, root), _t(spark, root, "albums"), flatten_artists(spark, root), limit)


def stratified_catalog_sample(spark: SparkSession, root: str, share: float = 0.1, seed: int = 42) -> DataFrame:
    """A sample of the release catalog that keeps the share of each year and
    release type, with weights for estimates."""
    ids = ("artist_id", "album_id", "track_id")
    releases = dedup_release_tracks(spark, root).select(*ids, "release_year", "album_type")
    return stratified_sample(releases, ["release_year", "album_type"], F.concat_ws("|", F.lit(str(seed)), *ids), share)


def collect_catalog_snapshot(
    spark: SparkSession, root: str, market: str = "BR", ts: int | None = None,
    out: str | None = None, snapshot: str | None = None,
) -> DataFrame:
    """Seed names to one tagged snapshot: an `artist_not_found` warning per
    seed without hits, an `artist_meta` row per found artist and a
    `track_row` per catalog track. With `out` and `snapshot`, appended as JSON
    lines to the dated snapshot folder."""
    hits = C.top_search_hit(_t(spark, root, "seeds"), _t(spark, root, "search_hits"))
    albums = _t(spark, root, "albums")
    stamp = C.run_stamp(albums, ts)
    warns = hits.filter(~F.col("found")).select(
        F.lit("warn").alias("_type"), F.col("seed").alias("artist_query"), F.lit(market).alias("market"),
        "warning", stamp.alias("ts"),
    )
    # Details come from the latest fetch of the artist, or from the search hit if it was never fetched.
    details = ("artist_name", "followers", "popularity", "genres")
    latest = C.flatten_artists(_t(spark, root, "artists"), market, ts).select("artist_id", F.struct(*details).alias("latest"))
    found = hits.filter(F.col("found")).select(F.col("seed").alias("artist_query"), "artist_id", F.struct(*details).alias("hit"))
    metas = found.join(latest, "artist_id", "left").withColumn("a", F.coalesce("latest", "hit")).select(
        F.lit("artist_meta").alias("_type"), "artist_query", "artist_id", "a.*", F.lit(market).alias("market"), stamp.alias("ts"),
    )
    tracks = C.build_track_catalog(hits, albums, _t(spark, root, "album_tracks"), _t(spark, root, "tracks"), market)
    track_rows = tracks.select(
        F.lit("track_row").alias("_type"), "artist_id", F.col("seed").alias("artist_query"), "album_id",
        "album_label", "album_release_date", "album_release_precision", "album_type", "album_total_tracks",
        "album_upc", "track_id", "track_name", "duration_ms", "explicit", "track_number", "disc_number",
        "track_popularity", "preview_url", "available_in_BR", "n_markets", "isrc",
        F.lit(market).alias("market"), stamp.alias("ts"),
    )
    tagged = warns.unionByName(metas, allowMissingColumns=True).unionByName(track_rows, allowMissingColumns=True)
    if out and snapshot:
        append_snapshot(tagged, out, snapshot)
    return tagged


# SQL of the expected result (DuckDB, over views named after the landed tables) for the
# jobs whose result plain SQL states directly; the tests compare them.

READ_SEED_NAMES_SQL = r"""
SELECT seed_file, line_no, seed
FROM (SELECT seed_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS seed FROM seeds)
WHERE seed <> '' AND NOT starts_with(seed, '#')
"""

SLICE_SEEDS_SQL = r"""
SELECT row_number() OVER (ORDER BY seed_file, line_no) - 1 AS position, seed_file, line_no, seed
FROM (SELECT seed_file, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS seed FROM seeds)
WHERE seed <> '' AND NOT starts_with(seed, '#')
"""

FLATTEN_TRACKS_SQL = """
SELECT id AS track_id, name AS track_name, album.id AS album_id, duration_ms, explicit,
       track_number, disc_number, popularity, preview_url, external_ids.isrc AS isrc,
       list_contains(coalesce(available_markets, []::VARCHAR[]), 'BR') AS available_in_home,
       len(coalesce(available_markets, []::VARCHAR[])) AS n_markets,
       coalesce(available_markets, []::VARCHAR[])[1] AS first_market,
       external_urls.web AS track_url
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) AS rn
      FROM tracks)
WHERE rn = 1
"""

ALBUMS_IN_YEAR_WINDOW_SQL = """
WITH kept AS (
  SELECT artist_id, id AS album_id, album_group, name AS album_name, album_type, release_date,
         TRY_CAST(split_part(release_date, '-', 1) AS BIGINT) AS release_year
  FROM albums
  WHERE album_group IN ('album', 'single', 'compilation')
    AND TRY_CAST(split_part(release_date, '-', 1) AS BIGINT) BETWEEN 2005 AND 2025
)
SELECT artist_id, album_id, album_group, album_name, album_type, release_date, release_year
FROM (SELECT *, row_number() OVER (PARTITION BY artist_id, album_id
        ORDER BY album_group NULLS FIRST, album_name NULLS FIRST, album_type NULLS FIRST,
                 release_date NULLS FIRST) AS rn FROM kept)
WHERE rn = 1
"""

FIRST_ALBUM_LISTING_SQL = """
SELECT artist_id, album_id, album_group, album_name, fetched_at
FROM (SELECT artist_id, id AS album_id, album_group, name AS album_name, fetched_at,
             row_number() OVER (PARTITION BY artist_id, id
               ORDER BY fetched_at NULLS FIRST, album_group NULLS FIRST, name NULLS FIRST) AS rn
      FROM albums)
WHERE rn = 1
"""

ENRICH_ALBUM_TRACKS_SQL = """
WITH rows AS (SELECT album_id, id AS track_id, min(name) AS track_name FROM album_tracks GROUP BY 1, 2),
latest AS (
  SELECT id, external_ids.isrc AS track_isrc, popularity AS track_popularity
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) AS rn
        FROM tracks)
  WHERE rn = 1)
SELECT r.album_id, r.track_id, r.track_name, l.track_isrc, l.track_popularity
FROM rows r LEFT JOIN latest l ON r.track_id = l.id
"""

RELEASE_POPULARITY_STATS_SQL = """
WITH rows AS (SELECT album_id, id AS track_id FROM album_tracks GROUP BY 1, 2),
latest AS (
  SELECT id, popularity AS track_popularity
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) AS rn
        FROM tracks)
  WHERE rn = 1),
enriched AS (SELECT r.album_id, l.track_popularity FROM rows r LEFT JOIN latest l ON r.track_id = l.id)
SELECT album_id, count(*) AS n_tracks, count(track_popularity) AS n_rated,
       avg(track_popularity) AS mean_popularity, median(track_popularity)::DOUBLE AS median_popularity
FROM enriched GROUP BY album_id
"""

TOP_SEARCH_HIT_SQL = r"""
WITH seeds_d AS (
  SELECT DISTINCT seed
  FROM (SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS seed FROM seeds)
  WHERE seed <> '' AND NOT starts_with(seed, '#')),
first_hit AS (
  SELECT artist_query, id, name, popularity, followers.total AS followers,
         array_to_string(genres, ', ') AS genres
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_query ORDER BY hit_rank, id) AS rn FROM search_hits)
  WHERE rn = 1)
SELECT s.seed, h.id IS NOT NULL AS found,
       CASE WHEN h.id IS NULL THEN 'artist_not_found' END AS warning,
       h.id AS artist_id, h.name AS artist_name, h.popularity, h.followers, h.genres
FROM seeds_d s LEFT JOIN first_hit h ON h.artist_query = s.seed
"""

BUILD_FEATURE_CATALOG_SQL = r"""
WITH found AS (
  SELECT DISTINCT h.id AS listed_artist_id
  FROM (SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS seed FROM seeds) s
  JOIN search_hits h ON h.artist_query = s.seed
  WHERE s.seed <> '' AND NOT starts_with(s.seed, '#')
  QUALIFY row_number() OVER (PARTITION BY s.seed ORDER BY h.hit_rank, h.id) = 1),
listed AS (
  SELECT DISTINCT artist_id AS listed_artist_id, id AS album_id FROM albums
  WHERE album_group IN ('album', 'single', 'appears_on', 'compilation')
    AND list_contains(coalesce(available_markets, []), 'BR')),
details AS (
  SELECT id AS album_id, artists[1].id AS artist_id, artists[1].name AS artist_name, name AS album_name,
         external_ids.upc AS album_upc, label AS album_label, album_type, release_date AS album_release_date,
         release_date_precision AS album_release_date_precision
  FROM albums
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, artist_id DESC NULLS LAST,
    album_group DESC NULLS LAST, name DESC NULLS LAST, album_type DESC NULLS LAST, label DESC NULLS LAST,
    release_date DESC NULLS LAST, release_date_precision DESC NULLS LAST, total_tracks DESC NULLS LAST,
    external_ids DESC NULLS LAST, artists DESC NULLS LAST, available_markets DESC NULLS LAST) = 1),
album_rows AS (
  SELECT album_id, id AS track_id, name AS track_name, disc_number, track_number FROM album_tracks
  QUALIFY row_number() OVER (PARTITION BY album_id, id
    ORDER BY disc_number NULLS FIRST, track_number NULLS FIRST, name NULLS FIRST) = 1),
latest AS (
  SELECT id AS track_id, duration_ms, explicit, external_ids.isrc AS isrc, popularity AS track_popularity,
         external_urls.web AS track_url
  FROM tracks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) = 1),
features AS (
  SELECT id AS track_id,
         {'danceability': danceability, 'energy': energy, 'tempo': tempo, 'key': key, 'mode': mode,
          'loudness': loudness, 'time_signature': time_signature, 'acousticness': acousticness,
          'instrumentalness': instrumentalness, 'liveness': liveness, 'speechiness': speechiness,
          'valence': valence} AS audio_features
  FROM audio_features
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY danceability NULLS FIRST, energy NULLS FIRST,
    tempo NULLS FIRST, key NULLS FIRST, mode NULLS FIRST, loudness NULLS FIRST, time_signature NULLS FIRST,
    acousticness NULLS FIRST, instrumentalness NULLS FIRST, liveness NULLS FIRST, speechiness NULLS FIRST,
    valence NULLS FIRST) = 1)
SELECT f.listed_artist_id, d.artist_id, d.artist_name, l.album_id, d.album_name, d.album_upc, d.album_label,
       d.album_type, d.album_release_date, d.album_release_date_precision, r.track_id, r.track_name,
       r.disc_number, r.track_number, t.duration_ms, t.explicit, t.isrc, t.track_popularity, t.track_url,
       a.audio_features, 'BR' AS market
FROM found f
JOIN listed l USING (listed_artist_id)
LEFT JOIN details d ON d.album_id = l.album_id
JOIN album_rows r ON r.album_id = l.album_id
LEFT JOIN latest t ON t.track_id = r.track_id
LEFT JOIN features a ON a.track_id = r.track_id
"""

FLATTEN_ARTISTS_SQL = """
SELECT id AS artist_id, name AS artist_name, followers.total AS followers, popularity,
       coalesce(array_to_string(genres, ', '), '') AS genres, 'BR' AS market,
       (SELECT epoch(max(fetched_at))::BIGINT FROM artists) AS ts
FROM artists
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, popularity DESC NULLS LAST,
  followers.total DESC NULLS LAST, name DESC NULLS LAST, genres DESC NULLS LAST) = 1
"""

BUILD_TRACK_CATALOG_SQL = r"""
WITH found AS (
  SELECT s.seed, h.id AS artist_id
  FROM (SELECT DISTINCT regexp_replace(line, '^\s+|\s+$', '', 'g') AS seed FROM seeds) s
  JOIN search_hits h ON h.artist_query = s.seed
  WHERE s.seed <> '' AND NOT starts_with(s.seed, '#')
  QUALIFY row_number() OVER (PARTITION BY s.seed ORDER BY h.hit_rank, h.id) = 1),
pairs AS (
  SELECT DISTINCT f.seed, f.artist_id, t.id AS track_id
  FROM found f
  JOIN albums a ON a.artist_id = f.artist_id AND a.album_group IN ('album', 'single')
  JOIN album_tracks t ON t.album_id = a.id),
latest AS (
  SELECT * FROM tracks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, popularity DESC NULLS LAST) = 1),
details AS (
  SELECT * FROM albums
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, artist_id DESC NULLS LAST,
    album_group DESC NULLS LAST, name DESC NULLS LAST, album_type DESC NULLS LAST, label DESC NULLS LAST,
    release_date DESC NULLS LAST, release_date_precision DESC NULLS LAST, total_tracks DESC NULLS LAST,
    external_ids DESC NULLS LAST, artists DESC NULLS LAST, available_markets DESC NULLS LAST) = 1)
SELECT p.seed, p.artist_id, l.album.id AS album_id, p.track_id, l.name AS track_name, l.duration_ms, l.explicit,
       l.track_number, l.disc_number, l.popularity AS track_popularity, l.preview_url,
       l.external_ids.isrc AS isrc, list_contains(coalesce(l.available_markets, []), 'BR') AS available_in_BR,
       len(coalesce(l.available_markets, []))::BIGINT AS n_markets,
       d.label AS album_label, d.external_ids.upc AS album_upc, d.release_date AS album_release_date,
       d.release_date_precision AS album_release_precision, d.album_type, d.total_tracks AS album_total_tracks
FROM pairs p
JOIN latest l ON l.id = p.track_id
LEFT JOIN details d ON d.id = l.album.id
"""
