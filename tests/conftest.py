import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from forecourt.session import build_session
from forecourt.sources.scratch import scratch_scope


@pytest.fixture(scope="session")
def session(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Tests run thousands of tiny stages, which do not benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset with DST to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
    }
    spark = build_session("local[4]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture
def spark(session):
    with scratch_scope(session):
        yield session


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing and auto-broadcast so tiny tables execute like large ones."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Provide a function returning the physical plans of a result and all Parquet writes so far."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    def get_plans(result: DataFrame) -> str:
        plans = [
            df._jdf.queryExecution().executedPlan() for df in (*written_dfs, result)
        ]
        return "\n".join(plan.toString() for plan in plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return get_plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        message = (
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
        pytest.fail(message, pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(
    scope="session", params=os.environ.get("TEST_DATA_SETS", "sf0.01,odd").split(",")
)
def data_dir(request, data_root) -> str:
    folder = data_root / request.param
    if request.param == "odd" and not folder.exists():
        pytest.skip("the data set with extra nulls and repeats is not installed")
    return str(folder)
