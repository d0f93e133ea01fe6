"""Jobs that write files produce the same output when tasks fail midway and are retried."""

import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame

from dustline.llm import corpus
from dustline.llm.sharding import write_shards
from dustline.llm.warc import read_records_by_url, write_archives
from dustline.session import CHECKPOINT_DIR_SETTING, build_session, new_work_dir
from tests.llm.support import create_documents_df, generate_text
from tests.support import collect_sorted_rows

NUM_ROWS = 120


def fail_first_attempt(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Wrap ``df`` so that each task's first attempt yields one batch, writes a marker file and fails."""

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise OSError("a failure that is made up for the test")

    marker_dir.mkdir()
    return df.mapInArrow(inject_failure, df.schema)


def sharded(docs: DataFrame) -> DataFrame:
    return write_shards(docs, new_work_dir(docs.sparkSession, "shards"), shards=3)


def archived(docs: DataFrame) -> DataFrame:
    pages = docs.selectExpr(
        "doc_id AS page_id", "'http://site.example/' || doc_id AS url", "text AS html"
    )
    path = new_work_dir(docs.sparkSession, "archives")
    write_archives(pages, path, corpus.CRAWL_TIME, max_file_bytes=2_000)
    return read_records_by_url(pages, path)


def assert_retries_match_clean_runs(work_dir: Path) -> None:
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    spark = build_session("local[2,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    if not spark.conf.get(CHECKPOINT_DIR_SETTING, None):
        spark.sparkContext.setCheckpointDir(str(work_dir / "shared"))
    input_df = create_documents_df(
        spark, [(i, generate_text(i % 90, 30), "s") for i in range(NUM_ROWS)]
    )
    input_df.repartition(2).write.parquet(str(work_dir / "documents"))
    docs = spark.read.parquet(str(work_dir / "documents"))
    for job in (sharded, archived, corpus.tokenized):
        marker_dir = work_dir / job.__name__
        actual = collect_sorted_rows(job(fail_first_attempt(docs, marker_dir)))
        assert (
            any(marker_dir.iterdir())
            and len(actual) == NUM_ROWS
            and actual == collect_sorted_rows(job(docs))
        ), job.__name__


def test_task_retries_do_not_change_shards_archives_or_token_files(tmp_path):
    """Run in a subprocess because the shared Spark session never retries tasks."""
    subprocess.run(
        [sys.executable, "-m", __name__, tmp_path],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=300,
    )


if __name__ == "__main__":
    assert_retries_match_clean_runs(Path(sys.argv[1]))
