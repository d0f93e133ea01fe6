"""Small corpora. All prose here is made up for the tests."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_generated_data_dir, write_parquet

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"
BENCHMARK_SCHEMA = "item_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"
SCHEMAS = {
    "documents": f"{DOCUMENT_SCHEMA}, lang string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": BENCHMARK_SCHEMA,
    "pages": PAGE_SCHEMA,
}

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
_CLASHING_NAMES = (
    *(
        "score",
        "label",
        "size",
        "key",
        "count",
        "weight",
        "take",
        "Cut",
        "own",
        "used",
        "route",
        "piece",
        "identity",
    ),
    *(
        "fingerprint",
        "component",
        "part",
        "verdict",
        "host",
        "payload",
        "before",
        "origin",
        "a.b",
        "x`y",
    ),
)


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words from a seed. Shorter words repeat more often."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  spaced \n\n out\ttext  \n",
    "École İstanbul ΟΔΟΣ straße e\u0301 \u0301x 漢字かな 😀😀 no\u00a0break\u2028line \x00nul \x1cfile it's <|endoftext|>",
    "x" * 70_000,
    "same line\nsame line\n\n\nsame line\r\n \n \nlast",
    "ha " * 300,
    generate_text("long", 120_000),
]
EDGE_CASE_DOCUMENTS = [
    *((doc_id, text, "odd") for doc_id, text in enumerate(EDGE_CASE_TEXTS, 1_000)),
    *[(2_000, generate_text("repeated", 40), "odd")] * 3,
    (2_000, generate_text("same id", 40), None),
    (None, generate_text("no id", 40), None),
    (None, None, None),
    (-(2**63), generate_text("lowest id", 40), ""),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operators' internal columns or contain dots or backticks."""
    return df.select("*", *(lit(name).alias(name) for name in _CLASHING_NAMES))


def preserves_clashing_columns(df: DataFrame) -> bool:
    table = df.toArrow()
    return all(set(table[name].to_pylist()) == {name} for name in _CLASHING_NAMES)


def read_generated_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_generated_data_dir(scale)}/{table}.parquet").to_pylist()


def write_corpus(data_dir: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write the corpus tables as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
