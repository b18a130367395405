"""From raw lyrics to a dated corpus of Portuguese songs, and how its words change.

Lyrics arrive as fetched from lyric sites: repeated refrains, lines in other
languages, several versions of one text. Cleaning works line by line; a line is
judged by its own marker words, or by those of the whole lyric where it has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cratedig.operators.corpus import ES_STRICT_WORDS, PT_STRICT_WORDS
from cratedig.operators.recordings import four_digit_year


def words_of(text: Column) -> Column:
    """Lower-case words: runs of letters and digits, accents kept."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda word: word != "")


def _marker_count(words: Column, markers: tuple[str, ...]) -> Column:
    return F.size(F.filter(words, lambda word: word.isin(*markers)))


def _share(portuguese: Column, spanish: Column) -> Column:
    return F.try_divide(portuguese, portuguese + spanish)


def best_lyrics(lyrics: DataFrame) -> DataFrame:
    """One text for each track: the latest fetch that holds a word; ties by
    source, then text."""
    worded = lyrics.where(F.col("text").rlike(r"[\p{L}\p{Nd}]"))
    latest = F.min(F.struct((-F.unix_micros("fetched_at")).alias("age"), "source", "text"))
    return worded.groupBy("track_id").agg(latest.alias("best")).select("track_id", "best.text")


def lyric_lines(lyrics: DataFrame, min_share: float = 0.65, min_words: int = 50) -> DataFrame:
    """The Portuguese lines of each track's lyric: track_id, line_no, words (a
    list) and pt_share, the Portuguese share of its marker words.

    Lines below `min_share` go, then later lines with the same words, then
    lyrics with fewer than `min_words` words left. Everything after the choice
    of a text stays in the partition of its track."""
    lines = best_lyrics(lyrics).select("track_id", F.transform(F.split("text", "\n", -1), lambda line, i: F.struct(
        (i + 1).cast("bigint").alias("line_no"), words_of(line).alias("words"))).alias("lines"))
    marked = F.transform("lines", lambda line: F.struct(
        line["line_no"].alias("line_no"), line["words"].alias("words"), _marker_count(line["words"], PT_STRICT_WORDS).alias("pt"),
        _marker_count(line["words"], ES_STRICT_WORDS).alias("es")))
    total = lambda name: F.aggregate(f"lines.{name}", F.lit(0), lambda a, b: a + b)
    judged = lines.select("track_id", marked.alias("lines")).select("track_id", "lines", _share(total("pt"), total("es")).alias("whole"))
    each = judged.select("track_id", "whole", F.explode("lines").alias("line")).where(F.size("line.words") > 0)
    share = F.coalesce(_share(F.col("line.pt"), F.col("line.es")), "whole", F.lit(0.0))
    kept = each.select("track_id", "line.line_no", "line.words", share.alias("pt_share")).where(F.col("pt_share") >= min_share)
    first = kept.groupBy("track_id", "words").agg(F.min("line_no").alias("line_no"), F.min("pt_share").alias("pt_share"))
    left = F.sum(F.size("words")).over(Window.partitionBy("track_id"))
    return first.withColumn("_left", left).where(F.col("_left") >= min_words).select("track_id", "line_no", "words", "pt_share")


def recording_of(tracks: DataFrame, isrcs: DataFrame) -> DataFrame:
    """`tracks` (track_id, ...) with `isrc`, in capitals or null, and
    `recording`, which tracks with the same ISRC share."""
    known = isrcs.select("track_id", F.upper(F.nullif("isrc", F.lit(""))).alias("isrc"))
    return tracks.join(known, "track_id", "left").withColumn(
        "recording", F.struct("isrc", F.when(F.col("isrc").isNull(), F.col("track_id")).alias("track_id")))


def release_years(recorded: DataFrame, album_tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """(recording, release_year): the earliest year of any album that lists a
    track of the recording; recordings without one are left out."""
    dated = albums.select(F.col("id").alias("album_id"), four_digit_year(F.col("release_date")).cast("bigint").alias("year"))
    dated = dated.groupBy("album_id").agg(F.min("year").alias("year")).where("year is not null")
    listed = album_tracks.select("album_id", F.col("id").alias("track_id")).distinct()
    first = listed.join(dated, "album_id").groupBy("track_id").agg(F.min("year").alias("year"))
    return recorded.join(first, "track_id").groupBy("recording").agg(F.min("year").alias("release_year"))


def lyrics_corpus(lines: DataFrame, isrcs: DataFrame, album_tracks: DataFrame, albums: DataFrame, start: int = 2005, end: int = 2025) -> DataFrame:
    """One song for each recording released in [start, end], from its track
    with the most words, then the smallest id, with the counts of its lines,
    words and distinct words, and its words line by line in `lyric`."""
    songs = lines.groupBy("track_id").agg(F.sort_array(F.collect_list(F.struct("line_no", "words"))).alias("l"))  # the lines of one text
    words = F.flatten("l.words")
    songs = songs.select("track_id", F.size("l").cast("bigint").alias("lines"), F.size(words).cast("bigint").alias("words"),
                         F.size(F.array_distinct(words)).cast("bigint").alias("distinct_words"), F.col("l.words").alias("lyric"))
    recorded = recording_of(songs.select("track_id", "words"), isrcs)
    chosen = recorded.groupBy("recording").agg(F.min(F.struct((-F.col("words")).alias("n"), "track_id")).alias("best"))
    years = release_years(recorded, album_tracks, albums).where(F.col("release_year").between(start, end))
    picked = chosen.join(years, "recording").select("best.track_id", "recording.isrc", "release_year")
    return picked.join(songs, "track_id").select("track_id", "isrc", "release_year", "lines", "words", "distinct_words", "lyric")


def _likelihood(n: Column, expected: Column) -> Column:
    return F.when(n == 0, 0.0).otherwise(n * F.ln(n / expected))


def lexical_change(corpus: DataFrame, late_from: int = 2015) -> DataFrame:
    """For every word, how often the songs before `late_from` and those from
    then on use it, per 1,000 words too, and the log-likelihood of the
    difference. Only totals leave this step, no text."""
    late = F.col("release_year") >= late_from
    used = corpus.select("track_id", late.alias("late"), F.explode(F.flatten("lyric")).alias("word"))
    in_song = used.groupBy("track_id", "late", "word").agg(F.count(F.lit(1)).alias("n"))
    when = lambda late, value: F.coalesce(F.sum(F.when(F.col("late") == late, value)), F.lit(0)).cast("bigint")
    counts = in_song.groupBy("word").agg(
        when(False, F.col("n")).alias("n_early"), when(True, F.col("n")).alias("n_late"),
        when(False, F.lit(1)).alias("songs_early"), when(True, F.lit(1)).alias("songs_late"))
    totals = corpus.withColumn("late", late).agg(when(False, F.col("words")).alias("early"), when(True, F.col("words")).alias("late"))
    placed = counts.withColumns({"early": totals.select("early").scalar(), "late": totals.select("late").scalar()})
    share = (F.col("n_early") + F.col("n_late")) / (F.col("early") + F.col("late"))
    score = 2 * (_likelihood(F.col("n_early"), F.col("early") * share) + _likelihood(F.col("n_late"), F.col("late") * share))
    return placed.select(
        "word", "n_early", "n_late", "songs_early", "songs_late", F.try_divide(1000 * F.col("n_early"), "early").alias("rate_early"),
        F.try_divide(1000 * F.col("n_late"), "late").alias("rate_late"), (F.round(score, 3) + 0.0).alias("log_likelihood"))


def corpus_coverage(corpus: DataFrame, isrcs: DataFrame, album_tracks: DataFrame, albums: DataFrame, start: int = 2005, end: int = 2025) -> DataFrame:
    """For each release year and origin (Brazilian by ISRC or not), how many of
    the catalog's recordings have a song in `corpus`, and the weight that gives
    the corpus the catalog's shares."""
    tracks = isrcs.select("track_id").union(album_tracks.select(F.col("id").alias("track_id"))).distinct()
    recorded = recording_of(tracks, isrcs)
    sung = recorded.join(corpus.select("track_id"), "track_id", "left_semi").select("recording").distinct().withColumn("sung", F.lit(1))
    years = release_years(recorded, album_tracks, albums).where(F.col("release_year").between(start, end))
    origin = F.coalesce(F.startswith(F.col("recording.isrc"), F.lit("BR")), F.lit(False))
    groups = years.join(sung, "recording", "left").groupBy("release_year", origin.alias("brazilian")).agg(
        F.count(F.lit(1)).alias("recordings"), F.count("sung").alias("in_corpus"))
    every = Window.partitionBy()  # two rows a year
    share = F.col("recordings") / F.sum("recordings").over(every)
    return groups.select("*", (F.col("in_corpus") / F.col("recordings")).alias("coverage"),
                         F.try_divide(share, F.try_divide("in_corpus", F.sum("in_corpus").over(every))).alias("weight"))


def word_uses(corpus: DataFrame, chosen: tuple[str, ...]) -> DataFrame:
    """(release_year, words, uses, songs): how many songs of a year have that
    many words and that many uses of the chosen ones. No text is left in it."""
    uses = F.size(F.filter(F.flatten("lyric"), lambda word: word.isin(*chosen))).cast("bigint")
    return corpus.groupBy("release_year", "words", uses.alias("uses")).agg(F.count(F.lit(1)).alias("songs"))
