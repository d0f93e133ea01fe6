from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dustline.operators.series import SLICE_ROWS_SETTING
from dustline.session import CHECKPOINT_DIR_SETTING, build_session, overridden

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "2g",
        "spark.ui.showConsoleProgress": "false",
        # With thousands of tiny jobs, plan descriptions, GC and code cache cleanup dominate the runtime.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that exercises large-scale code paths on small data, in a non-default time zone."""
    settings = {
        SLICE_ROWS_SETTING: "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    with overridden(spark, settings):
        yield spark


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    from tests.awkward_study import write_edge_case_study

    return write_edge_case_study(tmp_path_factory.mktemp("awkward"))
