"""Deduplication and insert-only merges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dustline.operators.joins import disable_broadcast
from dustline.schema import READING_KEY

FILE_ORDER = ("file_name", "record_no")
FETCH_ORDER = ("landed_at", "file_name", "series_no", "row_no")
NEWEST_FIRST = ("landed_at DESC", "file_name DESC", "record_no DESC")


def dedup_first(
    df: DataFrame, order: Sequence[str] = FILE_ORDER, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Keep the first row per ``key`` by ``order``, even if a later row has fewer nulls.

    Spark also applies this rank limit before the shuffle, so heavily duplicated keys do not cause skew.
    """
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)})"
    )
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def deduplicate_points(points: DataFrame, *columns: str) -> DataFrame:
    """Return ``point_id`` and ``columns`` once per point, relying on redeliveries being exact duplicates."""
    return points.selectExpr("point_id", *columns).distinct()


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, key: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``."""
    return incoming.join(
        disable_broadcast(existing.select(*key)), list(key), "left_anti"
    )


def merge_keep_existing(
    existing: DataFrame, incoming: DataFrame, order: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Keep all existing readings and append the first incoming reading for each new device and timestamp."""
    new_rows = find_new_rows(dedup_first(incoming, order), existing)
    return existing.unionByName(new_rows, allowMissingColumns=True)
