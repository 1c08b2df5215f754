"""End-to-end jobs, organized into one package per type of dataset.

Each job takes a SparkSession and a `source`, resolved by `fitwright.sources.tables`, and returns
its main result. Jobs that write results also take an `output` directory, which defaults to a new
directory on shared storage.

If a job can be expressed in SQL, `<job name>.sql` next to its module holds the equivalent DuckDB
query. Jobs never run these files; the tests use them as independent reference implementations.
"""

from collections.abc import Callable
from importlib.resources import files


def sql_definition(job: Callable) -> str | None:
    """Return the contents of the job's reference SQL file, or None if there is none."""
    if not (package := job.__module__.rpartition(".")[0]):
        return None
    sql_file = files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
