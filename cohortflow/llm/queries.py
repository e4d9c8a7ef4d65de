"""The corpus operators applied to a folder of tables, with production settings.

Every function takes ``(spark, data_dir)`` and reads whole tables
``<data_dir>/<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    bpe,
    decontamination,
    filter_audit,
    html_extraction,
    language_id,
    license_scan,
    near_duplicates,
    quality_model,
    quality_rules,
    sharding,
    token_files,
)
from cohortflow.llm.sampling import held_out
from cohortflow.sources.storage import new_run_dir
from cohortflow.sources.tables import table_path

SHARDS = tuple(f"shard-{i:04d}" for i in range(256))
#: Id that ends each document in token files.
END_OF_DOCUMENT = 2


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    found = license_scan.scan(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licences").alias("n_licences"), "licences")


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; the rest measures accuracy."""
    documents = _read(spark, data_dir, "documents")
    test = held_out("doc_id", 5, 0)
    model = language_id.train(documents.where(~test))
    return language_id.predict(documents, model).select("doc_id", test.alias("held_out"), "lang_pred", "score")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels; the rest measures accuracy."""
    documents, test = _read(spark, data_dir, "documents"), held_out("doc_id", 3, 1)
    model = quality_model.train(documents, _read(spark, data_dir, "labels").where(~test), metadata=("n_chars",))
    return quality_model.score(documents, model).select("doc_id", test.alias("held_out"), "score", "predicted")


def place_on_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document."""
    return sharding.place(_read(spark, data_dir, "documents"), SHARDS)


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and list where each document stands."""
    folder = new_run_dir(spark, "token-files")
    token_files.write_token_files(_read(spark, data_dir, "documents"), folder, bpe.default_tokenizer(), END_OF_DOCUMENT)
    stored = token_files.read_token_files(spark, folder)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_extraction.extract_text(_read(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(_read(spark, data_dir, "documents"))


def token_digests(documents: DataFrame) -> DataFrame:
    encoded = bpe.encode_and_decode(documents, bpe.default_tokenizer())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    verdicts = quality_rules.quality_verdicts(_read(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *quality_rules.COUNT_NAMES, "base_failed", "kept", "distance")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose word pairs overlap by 80 % or more."""
    return near_duplicates.near_duplicates(_read(spark, data_dir, "documents"), near_duplicates.Settings(words=2))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    found = decontamination.contamination(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


#: Letters of the audited filters in reports.
FILTER_LETTERS = {"short": "A", "repetitive": "B", "capitals": "C", "symbols": "D", "copy": "E"}


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove per language, in every order of applying them."""
    found = filter_audit.audit(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"), tuple(FILTER_LETTERS))
    letters = F.create_map(*[F.lit(x) for pair in FILTER_LETTERS.items() for x in pair])
    order = F.array_join(F.transform("order", lambda name: letters[name]), "")
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return found.select("part", order.alias("filter_order"), "step", *counts)
