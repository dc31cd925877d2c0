import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from offblock.session import build_session
from tests.awkward import write_edge_case_tables
from tests.building import write_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone that observes DST, since results must not depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # Most generated code runs once on a few rows, so the optimizing JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def executed(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every collect, count and Parquet write that the test runs."""
    plans = []
    explain = spark._jvm.PythonSQLUtils.explainString

    def patch_action(cls: type, method_name: str) -> None:
        original_action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            plans.append(explain(df._jdf.queryExecution(), "formatted"))
            return original_action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(type(spark.range(0)), "collect")
    patch_action(type(spark.range(0)), "count")
    patch_action(DataFrameWriter, "parquet")
    return plans
