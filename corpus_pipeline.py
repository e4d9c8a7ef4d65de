"""A corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one reads.
``run`` stores every stage's rows as Parquet under the shared checkpoint folder and
goes on from there, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.llm import decontamination, language_id, near_duplicates, quality_rules
from cohortflow.llm.queries import token_digests
from cohortflow.sources.storage import new_run_dir
from cohortflow.sources.tables import table_path


#: Bytes of texts that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20


def _in_small_batches(spark: SparkSession) -> None:
    """Bound what an executor holds of long texts, in the JVM and in its Python workers.

    This is a setting of the session. It changes no result.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def identified_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is recognised."""
    _in_small_batches(spark)
    return language_id.keep_identified(docs, language_id.train(docs))


def quality_checked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _in_small_batches(spark)
    return near_duplicates.keep_one_of_each(docs)


def benchmark_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents without benchmark passages."""
    _in_small_batches(spark)
    return decontamination.keep_uncontaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left, decode it again and return digests of both."""
    _in_small_batches(spark)
    return token_digests(docs)


STAGES = [
    ("language ID", identified_languages),
    ("quality rules", quality_checked),
    ("near duplicates", near_duplicates_removed),
    ("benchmark decontamination", benchmark_removed),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{i}")
        docs = spark.read.parquet(f"{folder}/stage-{i}")
    return docs
