"""Corpus table loading and configuration for the standard corpus jobs."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dustline.llm.quality_classifier import QualityModel, fit_quality_model
from dustline.llm.token_files import read_token_files, write_token_files
from dustline.llm.toxicity import ToxicityModel, fit_toxicity_model
from dustline.paths import escape_glob
from dustline.session import SMALL_ARROW_BATCHES, new_work_dir

# Per label: (number of folds the ids are hashed into, fold held out from training).
HOLDOUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}
NUM_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Pages have no timestamp, so a fixed crawl time is used.
CRAWL_TIME = datetime(2024, 1, 1, tzinfo=UTC)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``.

    Rows are large, so this also configures small Arrow batches unless the session already sets a size.
    """
    for key, value in SMALL_ARROW_BATCHES.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out(label: str) -> Column:
    """Return true if ``doc_id`` is in the holdout fold for this label. Null ids are never held out."""
    num_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return expr(f"crc32(binary(string(doc_id))) % {num_folds} <=> {holdout_fold}")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return fit_quality_model(*_load_training_set(spark, data_dir, "quality"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity_model(*_load_training_set(spark, data_dir, "toxic"))


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write token files to a new directory in shared storage and read them back.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = new_work_dir(docs.sparkSession, "tokens")
    write_token_files(
        docs,
        path,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
        EOS_TOKEN_ID,
    )
    return read_token_files(docs.sparkSession, path)


def _load_training_set(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    docs, labels = (
        table(spark, data_dir, name).filter(~is_held_out(label))
        for name in ("documents", "labels")
    )
    return docs, labels.select("doc_id", col(label).alias("label"))
