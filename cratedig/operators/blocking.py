"""Resolving seed names against the artists table itself.

Where the search service gave no hits, every artist is a possible match. An
index from words to names keeps the comparison small: only names that share a
telling word with the seed are scored, and only those of a length that can
still reach the least similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cratedig.functions.text import normalize_name
from cratedig.operators.catalog import distinct_seeds, name_similarity

#: Words that too many artist names hold to tell them apart.
COMMON_NAME_WORDS = ("mc", "dj", "os", "do", "bonde", "trio", "banda")

#: A word with more than this share of all index entries is dealt to several
#: tasks. At most 1 / _HOT_SHARE words can have it, which bounds their table.
_HOT_SHARE = 0.001


def telling_words(name_key: Column) -> Column:
    """Distinct words of a normalized name without the common ones."""
    return F.array_except(F.array_distinct(F.split(name_key, " ")), F.array(*map(F.lit, ("", *COMMON_NAME_WORDS))))


def _descending(value: Column) -> Column:
    """Sorts large values first, and null or 0 as if they were -1."""
    return -F.when(value != 0, value).otherwise(-1)


def _hot_words(index: DataFrame, share: float) -> DataFrame:
    """(word, parts) for words with more than `share` of all entries: the
    number of parts that keeps each within the share."""
    counts = index.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    limit = F.greatest(counts.select(F.sum("n") * share).scalar(), F.lit(1.0))
    return counts.where(F.col("n") > limit).select("word", F.ceil(F.col("n") / limit).cast("int").alias("parts"))


def candidate_names(seed_keys: DataFrame, name_keys: DataFrame, min_score: float, hot_share: float = _HOT_SHARE) -> DataFrame:
    """Pairs (seed_key, name_key) of normalized names that share a telling word
    and whose lengths allow a similarity of `min_score`; each pair once.

    Similarity is 200 L / (a + b) for names of a and b characters with L in
    common, and L is at most the shorter length."""
    index = name_keys.select("name_key", telling_words(F.col("name_key")).alias("name_words"))
    index = index.select("*", F.explode("name_words").alias("word"))
    asked = seed_keys.select("seed_key", telling_words(F.col("seed_key")).alias("seed_words")).select("*", F.explode("seed_words").alias("word"))
    hot = F.broadcast(_hot_words(index, hot_share))
    # Names with a hot word are dealt over its parts by their text; seeds with it go to every part.
    index = index.join(hot, "word", "left").withColumn("part", F.coalesce(F.pmod(F.xxhash64("name_key"), "parts"), F.lit(0)).cast("int"))
    asked = asked.join(hot, "word", "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    a, b = F.length("seed_key"), F.length("name_key")
    long_enough = 200 * F.least(a, b) >= min_score * (a + b)
    # A pair with several words in common is taken at the first of them.
    once = F.col("word") == F.array_min(F.array_intersect("seed_words", "name_words"))
    pairs = asked.drop("parts").join(index.drop("parts"), ["word", "part"])
    return pairs.where(long_enough & once).select("seed_key", "name_key")


def resolve_by_names(seeds: DataFrame, artists: DataFrame, min_score: float = 60.0) -> DataFrame:
    """The most similar artist for each distinct seed, from flat artist rows.

    Equal scores are decided by popularity, then followers (null or 0 lowest),
    then the smallest id. A seed without a candidate has an empty id and name.
    Names that are equal once normalized are scored once: the best artist of
    each is chosen before any comparison."""
    named = distinct_seeds(seeds).withColumn("seed_key", normalize_name(F.col("seed")))
    rank = F.struct(_descending(F.col("popularity")).alias("p"), _descending(F.col("followers")).alias("f"), "artist_id", "artist_name", "popularity", "followers")
    best = artists.groupBy(normalize_name(F.col("artist_name")).alias("name_key")).agg(F.min(rank).alias("artist"))
    pairs = candidate_names(named.select("seed_key").distinct(), best.select("name_key"), min_score)
    scored = pairs.withColumn("score", name_similarity(F.col("seed_key"), F.col("name_key"))).where(F.col("score") >= min_score)
    order = F.struct((-F.col("score")).alias("s"), "artist")
    found = scored.join(best, "name_key").groupBy("seed_key").agg(F.min(order).alias("best"))
    text = lambda name: F.coalesce(f"best.artist.{name}", F.lit("")).alias(name)
    return named.join(found, "seed_key", "left").select(
        "seed", text("artist_id"), text("artist_name"), (-F.col("best.s")).alias("score"), "best.artist.popularity", "best.artist.followers")
