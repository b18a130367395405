"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns
documents again; the last returns token sequences. `run` writes every stage's
result to the shared working folder and reads it back, so a lost executor
repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.decontaminate import cut_leaks, find_leaks
from cratedig.llm.packing import pack_documents
from cratedig.llm.pii import replace_personal_data
from cratedig.llm.simhash import group_near_duplicates
from cratedig.llm.tokens import default_tokenizer
from cratedig.llm.toxicity import held_out, score_toxicity, train_toxicity
from cratedig.session import new_work_dir


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).where(F.col("toxicity.score") < model.flag_at).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id, then by
    a hash of the text. Texts are grouped whatever their ids, so rows without an
    id or with a repeated one count like any other."""
    keyed = docs.withColumn("_key", F.xxhash64("text"))
    groups = group_near_duplicates(keyed, doc_id="_key").select(F.col("doc_id").alias("_key"), "component_id").distinct()
    texts = keyed.groupBy("_key").agg(F.min("doc_id").alias("id"))
    first = texts.join(groups, "_key").groupBy("component_id").agg(F.min(F.struct(F.isnull("id").alias("no_id"), "id", "_key")).alias("first"))
    first = first.select("first.id", F.col("first._key").alias("first_key"))
    kept = keyed.join(first, (F.col("_key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    return kept.dropDuplicates(["_key", "doc_id"]).select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that a benchmark item has."""
    return _with_length(cut_leaks(find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))), docs.columns)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by surrogates."""
    return _with_length(replace_personal_data(docs, key="corpus"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 token ids."""
    return pack_documents(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal data", replace_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
