"""The operators with their production parameters, over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import (decontamination, language, licenses, line_rules, mixing,
                            near_duplicates, ngram_join, personal_data, quality_model, repeats, token_files,
                            whitening)
from tablewatch.session import new_work_dir, prepare

#: Vocabulary file in the folder that TOKENIZER_DIR names, and the id that ends a text.
VOCABULARY = "word_bpe_49k.json"
END_ID = 2
PIECES = "piece_bpe_32k.model"


def vocabulary_file(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/documents.parquet")


def mix_targets(sizes: dict) -> dict:
    """Sources weigh 3, 1 and 2 in turn and share one and a half times all words; none
    is taken more than twice."""
    return mixing.target_sizes(sizes, lambda rank: (3, 1, 2)[rank % 3], 1.5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix by source weights takes."""
    return mixing.mix(mixing.word_counts(_documents(spark, folder)), mix_targets)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(_documents(spark, folder),
                                      spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that repeat anywhere."""
    left = repeats.remove_repeats(_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents, held_out = _documents(spark, folder), language.held_out(2, 4)
    pieces = language.vocabulary(vocabulary_file(PIECES))
    learnt = language.train(documents.where(~held_out), pieces)
    return language.predict(documents, learnt[0], pieces, learnt[1]).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from two thirds of the labels."""
    documents, held_out = _documents(spark, folder), language.held_out(1, 3)
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    return quality_model.score(documents, quality_model.train(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids; place, length and checksum of each, as read back."""
    path = new_work_dir(spark, "token-ids")
    token_files.write_tokens(_documents(spark, folder), path, vocabulary_file(), END_ID)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_scan(_documents(spark, folder))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.span_digest(personal_data.find_personal_data(_documents(spark, folder)))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_documents(spark, folder))


def prose_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold enough prose, with the counts behind it."""
    report = line_rules.line_report(_documents(spark, folder))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", (~F.col("enough")).alias("base_failed"), "kept",
                         "lost_share")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight directions in which they vary most, at equal variance."""
    return whitening.whiten(prepare(spark).read.parquet(f"{folder}/embeddings.parquet"), 8,
                            steps=1024, offset=100_000)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document, where those with alike word n-grams are linked."""
    return ngram_join.linked_documents(_documents(spark, folder))
