import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fitwright import get_spark
from tests.awkward_rows import EDGE_CASE_VALUES, write_edge_case_tables
from tests.support import settings_of


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = get_spark("fitwright-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(data_root, tmp_path_factory) -> str:
    """Return the path to a copy of the smallest tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_tables(tiny_tables, tmp_path_factory) -> str:
    """Return the path to empty tables. Static code lists and model weights stay populated."""
    output_dir = tmp_path_factory.mktemp("empty")
    for path in Path(tiny_tables).glob("*.parquet"):
        if path.stem in EDGE_CASE_VALUES:
            pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
        else:
            shutil.copyfile(path, output_dir / path.name)
    return str(output_dir)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small datasets still span multiple partitions."""
    with settings_of(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield
