"""Named corpus queries: each takes (spark, data_dir) and applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import (decontamination, jaccard_join, language_model, lexical_search, license_scan, line_dedup, packing, quality,
                            suffix_dedup, toxicity, warc)
from fleetspark.session import new_workdir, ship_package
from fleetspark.sources.tables import load

#: Token that closes each packed document.
END_TOKEN = 2
#: Scores from which on a document counts as toxic, or as good.
TOXIC_FROM, GOOD_FROM = 0.7, 0.3


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return load(spark, data_dir, "documents").select("doc_id", "text")


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as line counts and the digest of what stays."""
    out = line_dedup.drop_common_lines(documents(spark, data_dir))
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut into power-of-two training sequences of at most 4,096 tokens."""
    out = packing.pack_by_powers_of_two(
        documents(spark, data_dir), packing.tokenizer_file("word_bpe_49k.json"), END_TOKEN)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                      "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of at least 75 % similarity between their five-word shingle sets."""
    return jaccard_join.link_similar(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the bytes of any 400-byte string that also starts elsewhere in the corpus."""
    out = suffix_dedup.drop_repeated_passages(documents(spark, data_dir))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _checksum_fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one third of the labels is held out from training to measure the scores."""
    docs, held_out = documents(spark, data_dir), _checksum_fold(3) == 1
    model = toxicity.fit_toxicity(docs, load(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fifth of the labels is held out from training to measure the scores."""
    docs, held_out = documents(spark, data_dir), _checksum_fold(5) == 0
    model = quality.fit_quality(docs, load(spark, data_dir, "labels").where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to compressed web archives and described from what the archives hold."""
    ship_package(spark)
    folder = new_workdir(spark, "archives")
    index = warc.write_archives(load(spark, data_dir, "pages"), folder)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = warc.read_archives(index.select("archive").distinct().repartition(tasks, "archive"), folder)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(load(spark, data_dir, "documents").select("doc_id", "text"))


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names or units."""
    return decontamination.find_leaks(documents(spark, data_dir), load(spark, data_dir, "benchmark"))


def documents_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that fit each benchmark question best, by shared terms."""
    return lexical_search.rank_documents(documents(spark, data_dir), load(spark, data_dir, "benchmark"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; one tenth of them is held out from training to measure the model."""
    docs, held_out = documents(spark, data_dir), _checksum_fold(10) == 0
    model = language_model.fit_language_model(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
