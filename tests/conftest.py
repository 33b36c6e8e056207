import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelmine.plans import budgets
from tests.support import made_up_tables
from tests.support.plans import assert_scalable

pytest.register_assert_rewrite("tests.support.comparison")

# Reduce the planning, compilation and memory cleanup overhead that dominates small jobs.
_FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config(map=_FAST_STARTUP_CONF)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def checked_plans() -> Iterator[None]:
    """Fail any test that writes Parquet with a query plan that would not scale."""
    original_write = DataFrameWriter.parquet

    def checked_write(
        writer: DataFrameWriter, *args: object, **options: object
    ) -> None:
        assert_scalable(writer._df)
        original_write(writer, *args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


@pytest.fixture(scope="session")
def tables_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(tables_dir: str) -> str:
    return f"{tables_dir}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir(tables_dir: str) -> str:
    return f"{tables_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(
        tmp_path_factory.mktemp("odd"), made_up_tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, object]], None]]:
    """Set Spark config keys that are otherwise unset, for the duration of one test."""
    changed_keys = []

    def set_conf(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            changed_keys.append(key)
            spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def shrink(configure: Callable[[dict[str, object]], None]) -> Callable[..., None]:
    """Lower budgets by name so that small inputs exercise the code paths for large ones."""

    def set_budgets(**limits: int) -> None:
        configure(
            {getattr(budgets, name).setting: limit for name, limit in limits.items()}
        )

    return set_budgets
