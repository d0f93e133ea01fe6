"""Mix data sources by target weight, with exact word budgets.

Each source's budget is split into full epochs and a remainder. To fill the remainder, documents are
range-partitioned and sorted by hash, then selected until their cumulative word count reaches the budget.
Only word counts and hashes are shuffled. The result is one cutoff per source, which is applied to the
documents in their existing partitions. The implementation uses only DataFrame expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)

from dustline.functions.sql import pushdown_barrier, exprs, literal
from dustline.llm.columns import unique_column_name
from dustline.llm.prefix_sums import with_prefix_sum
from dustline.llm.text import NOT_SPACE, SPACE
from dustline.operators.joins import materialize_lookup, prepare_lookup
from dustline.session import checkpoint_dataframe

# Wrap the source in a struct to get a null-safe join and grouping key.
_SOURCE_KEY_SQL = "struct(source AS name)"
_WORD_COUNT_SQL = (
    f"bigint(regexp_count(coalesce(text, ''), {literal(NOT_SPACE + '+')}))"
)
_WORD_END_PATTERN = f"(?<={NOT_SPACE})(?={SPACE})"


@dataclass(frozen=True)
class MixBudget:
    """Budget for a mix: ``share`` times the corpus word count, using each document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source`` and ``weight``, assigning weights round-robin to sources in code point order, nulls last."""
    sources = checkpoint_dataframe(docs.select("source").distinct()).selectExpr(
        "*", "source IS NULL AS is_null", "1 AS one"
    )
    weight = array(*(lit(float(w)) for w in weights))[col("before") % len(weights)]
    return with_prefix_sum(sources, "one", ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` for every document.

    Sizes are word counts, with words delimited by ASCII whitespace. ``weights`` has columns ``source`` and
    ``weight``; sources without a positive weight are allocated nothing. Any budget that a source cannot fill
    within ``max_epochs`` is redistributed to the others by weight. ``taken`` is the number of words allocated
    to the document, including repeats, and sums to the rounded ``target`` for each source.
    """
    sizes_df = checkpoint_dataframe(
        docs.selectExpr(
            "doc_id",
            "source",
            f"{_sampling_key_sql(budget)} AS key",
            f"{_WORD_COUNT_SQL} AS size",
        )
    )
    return _with_allocation(sizes_df, "key", "size", weights, budget, "take").select(
        "doc_id", "source", "take.*"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Build the mix described by ``plan_mix``, with the columns of ``docs`` and one row per document occurrence.

    At most one row per source is truncated, at the word boundary where the budget is reached.
    Documents with no words contribute nothing and are dropped.
    """
    allocation_col = unique_column_name(docs, "take")
    offset_col = unique_column_name(docs, "used")
    size = col(allocation_col)["size"]
    allocated_words = col(allocation_col)["taken"]
    epoch_offsets = explode(
        when(allocated_words > 0, sequence(lit(0), allocated_words - 1, size))
    )
    remaining = allocated_words - col(offset_col)
    return (
        _with_allocation(
            docs,
            _sampling_key_sql(budget),
            _WORD_COUNT_SQL,
            weights,
            budget,
            allocation_col,
        )
        .withColumn(offset_col, epoch_offsets)
        .withColumn(
            "text",
            when(remaining < size, _truncate_words(remaining.cast("int"))).otherwise(
                col("text")
            ),
        )
        .drop(allocation_col, offset_col)
    )


def _sampling_key_sql(budget: MixBudget) -> str:
    return f"xxhash64({budget.seed}, doc_id, text)"


def _with_allocation(
    docs: DataFrame,
    key_sql: str,
    size_sql: str,
    weights: DataFrame,
    budget: MixBudget,
    output_col: str,
) -> DataFrame:
    """Add each document's allocation as the struct ``output_col``, given SQL expressions for its key and size."""
    size_col, cutoff_col, offset_col = (
        unique_column_name(docs, name) for name in ("own", "cut", "before")
    )
    cutoffs = _compute_source_cutoffs(
        docs.selectExpr(
            f"{_SOURCE_KEY_SQL} AS origin", f"{key_sql} AS key", f"{size_sql} AS size"
        ),
        weights,
        budget,
    )
    joined_df = docs.join(
        materialize_lookup(cutoffs.select(struct("*").alias(cutoff_col))),
        expr(f"{_SOURCE_KEY_SQL} = {cutoff_col}.origin"),
    )

    def filter_with_size(condition: Column) -> DataFrame:
        return joined_df.filter(condition).select(
            "*", pushdown_barrier(**{size_col: expr(size_sql)})
        )

    def add_allocation(df: DataFrame, partial_epoch_sql: str) -> DataFrame:
        taken_sql = f"{cutoff_col}.epochs * {size_col} + {partial_epoch_sql}"
        struct_sql = f"struct({size_col} AS size, {cutoff_col}.source_size, {cutoff_col}.target, {taken_sql} AS taken)"
        return df.withColumn(output_col, expr(struct_sql)).drop(
            size_col, cutoff_col, offset_col
        )

    is_at_cutoff = expr(f"{key_sql} <=> {cutoff_col}.key")
    offsets_df = _with_cutoff_offsets(
        filter_with_size(is_at_cutoff),
        col(cutoff_col)["origin"],
        col(size_col),
        offset_col,
    )
    at_cutoff_df = add_allocation(
        offsets_df, f"least({size_col}, greatest({cutoff_col}.room - {offset_col}, 0))"
    )
    return add_allocation(
        filter_with_size(~is_at_cutoff),
        f"IF({key_sql} < {cutoff_col}.key, {size_col}, 0)",
    ).union(at_cutoff_df)


def _with_cutoff_offsets(
    df: DataFrame, source_key: Column, size: Column, output_col: str
) -> DataFrame:
    """Order the rows at each source's cutoff and add the word count of the preceding rows as ``output_col``.

    Rows tie at a cutoff only if they have the same id and text, but the number of such duplicates is unbounded.
    """
    row_id = monotonically_increasing_id()
    indexed_df = checkpoint_dataframe(
        df.select(struct("*"), source_key, size, row_id).toDF(
            "row", "origin", "size", "place"
        )
    )
    return with_prefix_sum(indexed_df, "size", ["place"], ["origin"]).select(
        "row.*", col("before").alias(output_col)
    )


def _compute_source_cutoffs(
    sizes_df: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Compute each source's full ``epochs``, partial-epoch cutoff ``key``, and budget left at that key (``room``)."""
    sizes_df = checkpoint_dataframe(
        sizes_df.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    )
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)").groupBy(
        expr(f"{_SOURCE_KEY_SQL} AS origin")
    )
    sources = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.agg(expr("double(max(weight)) AS weight")), "origin", "left"
        )
    )
    quotas = _with_targets(checkpoint_dataframe(sources), budget).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS remainder",
    )
    # Join before range partitioning so a large source can be split; otherwise the next join keeps it in one partition.
    partial_epoch_df = sizes_df.join(
        prepare_lookup(quotas.filter("remainder > 0").select("origin", "remainder")),
        "origin",
    )
    cutoffs = (
        with_prefix_sum(partial_epoch_df, "size", ["key"], ["origin"])
        .filter("before < remainder AND remainder <= before + size")
        .selectExpr("origin", "key", "remainder - before AS room")
    )
    return quotas.join(cutoffs, "origin", "left")


def _with_targets(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    capacity = col("source_size") * budget.max_epochs
    words_per_weight, prev_num_exhausted = 0.0, -1
    while True:
        flagged_df = sources.withColumn(
            "is_exhausted", col("weight") * words_per_weight > capacity
        )
        total_words, num_exhausted, exhausted_words, active_weight = flagged_df.agg(
            *exprs(
                "coalesce(sum(source_size), 0)",
                "count_if(is_exhausted)",
                "coalesce(sum(source_size) FILTER (WHERE is_exhausted), 0)",
                "double(sum(CAST(weight AS decimal(38, 18))) FILTER (WHERE NOT is_exhausted))",
            )
        ).first()
        if num_exhausted <= prev_num_exhausted or not active_weight:
            return sources.withColumn(
                "target", least(zeroifnull("weight") * words_per_weight, capacity)
            )
        words_per_weight = (
            budget.share * total_words - budget.max_epochs * exhausted_words
        ) / active_weight
        prev_num_exhausted = num_exhausted


def _truncate_words(num_words: Column) -> Column:
    return array_join(
        F.slice(split("text", lit(_WORD_END_PATTERN), num_words + 1), 1, num_words), ""
    )
