"""Helpers for building small tables and comparing results."""

import csv
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_stored_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table's rows without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_stored_tensors(data_dir: str, model_name: str) -> dict[str, np.ndarray]:
    """Read a saved network's tensors in double precision without Spark."""
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["shape"])
        for row in read_stored_rows(data_dir, "model_weights")
        if row["model_name"] == model_name
    }


def write_as_csv(
    data_dir: str, table_name: str, output_dir: Path, encoding: str = "utf-8"
) -> str:
    """Write a table to a single CSV file with CRLF line endings to mimic an external export."""
    rows = read_stored_rows(data_dir, table_name)
    with open(
        output_dir / f"{table_name}.csv", "w", encoding=encoding, newline=""
    ) as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)
    return file.name


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_rows_read(spark, work) -> list[int]:
    """Run `work` and return the number of rows each of its stages read from files."""
    sc, tag = spark.sparkContext, uuid4().hex
    sc.addJobTag(tag)
    try:
        work()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    ]


@contextmanager
def settings_of(spark, settings: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running_ahead(request, work):
    """Submit `work(**params)` for the module's selected tests and yield futures keyed by test ID.

    Jobs on small tables mostly wait for Spark, so running them concurrently is much faster.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {test.nodeid: pool.submit(work, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def started_jobs(spark, tables: str, jobs, folders):
    """Run jobs concurrently and yield a function that waits for a job's result and output path."""

    def run_job(job, output_dir: Path):
        return job(spark, tables, str(output_dir)), output_dir

    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = {
            job: pool.submit(run_job, job, folders.mktemp("output")) for job in jobs
        }
        yield lambda job: futures[job].result()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    non_list_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_columns = [
        field.name for field in non_list_fields if not _is_float(field.type)
    ]
    sort_keys = [(name, "ascending") for name in sort_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_column(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null() == expected.is_null(), f"{name} has nulls in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual) == pc.list_value_length(expected), name
        _assert_same_column(actual.flatten(), expected.flatten(), name)
        return
    assert actual.type == expected.type, name
    if _is_float(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=1e-10,
            err_msg=name,
        )
    else:
        assert actual.to_pylist() == expected.to_pylist(), name


def _is_float(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type)
