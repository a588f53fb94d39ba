import os
import tempfile

import duckdb
import pytest

from epiclime.session import build_session

TABLES = ("case_records", "weather_daily", "weather_points", "weather_payloads")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="epiclime-test-")
    session = build_session(
        master="local[4]",
        app_name="epiclime-tests",
        shuffle_partitions=4,
        **{"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf_dir("odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with the input tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con
