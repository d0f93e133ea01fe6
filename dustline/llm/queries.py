"""Queries that apply each operator to a full corpus table. Every query takes ``(spark, data_dir)``."""

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lower, lpad

from dustline.llm import corpus, quality_rules
from dustline.llm.decontamination import find_leaks
from dustline.llm.mixing import assign_round_robin_weights, plan_mix
from dustline.llm.quality_classifier import quality_score
from dustline.llm.sharding import write_shards
from dustline.llm.simhash import near_duplicate_groups
from dustline.llm.text import flatten_lists
from dustline.llm.toxicity import toxicity_report
from dustline.llm.url_filter import evaluate_url_rules, build_rule_table
from dustline.llm.warc import read_records_by_url, write_archives
from dustline.session import new_work_dir


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    score = quality_score(spark, corpus.train_quality_model(spark, data_dir))
    docs = corpus.table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", corpus.is_held_out("quality").alias("held_out"), score.alias("score")
    )
    return scored_df.selectExpr("*", "int(score >= 0.5) AS predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and passage statistics, from a model trained without held-out labels."""
    report = toxicity_report(spark, corpus.train_toxicity_model(spark, data_dir))
    docs = corpus.table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id", corpus.is_held_out("toxic").alias("held_out"), report.alias("report")
    )
    return scored_df.selectExpr(
        "doc_id",
        "held_out",
        "report.score",
        "int(report.score >= 0.5) AS predicted",
        "size(report.passages) AS n_passages",
        "array_min(report.passages.p_value) AS least_p_value",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return a manifest of their contents."""
    docs = corpus.table(spark, data_dir, "documents")
    return write_shards(
        docs, new_work_dir(spark, "shards"), corpus.NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids, read them back, and return each document's offset, token count and checksum."""
    tokens_df = corpus.tokenized(corpus.table(spark, data_dir, "documents"))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", _checksum("token_ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that quote a benchmark item, with the matching item and passage."""
    return find_leaks(
        corpus.table(spark, data_dir, "documents"),
        corpus.table(spark, data_dir, "benchmark"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default source mix takes from each document."""
    docs = corpus.table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, corpus.SOURCE_WEIGHTS))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, based on its own URL or its alias URLs."""
    verdicts_df = evaluate_url_rules(
        corpus.table(spark, data_dir, "pages"),
        build_rule_table(spark, corpus.URL_RULES),
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "alias_rule"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up each URL in the capture index, and return the matching records' metadata."""
    pages = corpus.table(spark, data_dir, "pages")
    path = new_work_dir(spark, "archives")
    write_archives(pages, path, corpus.CRAWL_TIME)
    return read_records_by_url(pages, path).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails the base checks, and whether it passes all rules."""
    docs = corpus.table(spark, data_dir, "documents")
    report = quality_rules.rule_report(
        quality_rules.order_rules(docs), quality_rules.BASIC_METRICS
    )
    metrics_df = docs.select("doc_id", report.alias("report")).select(
        "doc_id", "report.*"
    )
    return metrics_df.selectExpr(
        "* EXCEPT (rejected_by)",
        "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
        "rejected_by IS NULL AS kept",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups_df = near_duplicate_groups(corpus.table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _checksum(column: str) -> Column:
    """Compute the CRC-32 of a list of ids, encoded as little-endian unsigned 32-bit integers."""

    @arrow_udf("bigint")
    def crc32(id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return pa.array(
            [
                zlib.crc32(ids[start:end].astype("<u4"))
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32(column)
