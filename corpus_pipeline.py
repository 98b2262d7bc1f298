"""Turn raw documents into training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import decontamination, jaccard_join, line_dedup, packing, toxicity
from fleetspark.llm.queries import END_TOKEN, TOXIC_FROM
from fleetspark.llm.rows import document_key
from fleetspark.session import new_workdir, ship_package
from fleetspark.sources.tables import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, by a model fitted on all labels."""
    ship_package(spark)
    keyed = docs.withColumn("key", document_key("doc_id", "text"))
    model = toxicity.fit_toxicity(docs, load(spark, data_dir, "labels"))
    toxic = toxicity.score_toxicity(keyed, model, "key").where(F.col("score") >= TOXIC_FROM).select("key").distinct()
    return keyed.join(toxic.hint("shuffle_hash"), "key", "left_anti").select(COLUMNS)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; n_chars is that of the text that stays."""
    return line_dedup.drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with at least 75 % similar five-word shingles."""
    ship_package(spark)
    return jaccard_join.keep_one_of_each(docs).select(COLUMNS)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    ship_package(spark)
    return decontamination.drop_leaks(docs, load(spark, data_dir, "benchmark")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into training sequences of power-of-two length, with their token ids."""
    ship_package(spark)
    return packing.pack_by_powers_of_two(docs, packing.tokenizer_file("word_bpe_49k.json"), END_TOKEN)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written as Parquet and read again."""
    folder = new_workdir(spark, "corpus")
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
