"""From raw documents to token files: reject and clean, keep one of each group of near
duplicates, drop benchmark leaks, mix the sources, and write token ids.

Every stage takes (spark, docs, folder) and returns a DataFrame. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewatch.llm import decontamination, line_rules, mixing, near_duplicates, queries, token_files
from tablewatch.session import new_work_dir, prepare


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with enough prose, without the lines that aren't."""
    return line_rules.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix by source weights takes them, in random order."""
    return mixing.mixed_documents(docs, queries.mix_targets)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, written to files in the order of the mix; place, length and
    checksum of each."""
    path = new_work_dir(spark, "corpus-tokens")
    token_files.write_tokens(docs, path, queries.vocabulary_file(), queries.END_ID, by_id=False)
    return token_files.token_checksums(token_files.read_tokens(spark, path))


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written and read again."""
    docs, path = prepare(spark).read.parquet(f"{folder}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
