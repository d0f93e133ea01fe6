"""Start checkpointed ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dustline.session import overridden

# Spark disables adaptive query execution for stateful streams, but micro-batch writes are ordinary batch jobs.
_BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true"}


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    state_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, checkpointing progress under ``state_dir``.

    With a trigger ``interval`` such as ``"10 minutes"``, the query runs until stopped. Otherwise it processes
    the available data and terminates. In both cases it resumes from the last checkpoint in ``state_dir``.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with overridden(batch_df.sparkSession, _BATCH_SETTINGS):
            process_batch(batch_df)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{state_dir}/progress").start()
