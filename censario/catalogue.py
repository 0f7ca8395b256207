"""Registry of the jobs that run on an input directory, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from censario.plans.dashboard import queries as dashboard
from censario.plans.demography import queries as demography
from censario.plans.exchange import queries as exchange
from censario.plans.history import queries as history
from censario.plans.loading import queries as loading
from censario.plans.models import queries as models
from censario.plans.quality import queries as quality
from censario.streaming import queries as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    name: job
    for module in (
        loading,
        exchange,
        dashboard,
        quality,
        history,
        demography,
        models,
        streaming,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB query that computes the job's expected result, or None if it has none."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
