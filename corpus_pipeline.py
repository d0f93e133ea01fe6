"""Corpus pipeline: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last preserve the columns of ``docs``. Null text is treated as empty, a null id or source is
treated as a regular value, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from dustline.llm import corpus
from dustline.llm.decontamination import drop_contaminated
from dustline.llm.mixing import assign_round_robin_weights, mix_sources
from dustline.llm.quality_classifier import filter_by_quality
from dustline.llm.simhash import drop_near_duplicates
from dustline.session import new_work_dir, scratch_tables
from dustline.sources.tables import read_table


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus labels. Keep all if there are no labels."""
    return filter_by_quality(docs, corpus.train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id from each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps an item in the corpus benchmark."""
    return drop_contaminated(docs, corpus.table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of the word count.

    Upsampled copies keep their id. One text per source may be truncated, so ``n_chars`` is recomputed.
    """
    mixed = mix_sources(docs, assign_round_robin_weights(docs, corpus.SOURCE_WEIGHTS))
    return mixed.withColumns(
        {
            name: length("text").cast(dtype)
            for name, dtype in docs.dtypes
            if name == "n_chars"
        }
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` for every row."""
    return corpus.tokenized(docs).select("doc_id", "start", "n_tokens", "token_ids")


STAGES = [
    ("quality_classifier", classify_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in shared storage, so losing an executor never recomputes an
    earlier stage. Only the final output is retained.
    """
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = corpus.table(spark, sf_dir, "documents")
    path = new_work_dir(spark, final_name)
    with scratch_tables(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        result = final_stage(spark, docs, sf_dir)
        result.write.parquet(path)
    return read_table(spark, path, result.schema)
