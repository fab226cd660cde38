"""Jobs for the music service. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

"Clean rows" are deduplicated play counts with non-null ids and a positive count. Jobs that write data accept
an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. If a job can be expressed
in plain SQL, ``sql/`` contains the equivalent DuckDB query under the job's name.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pkgutil import iter_modules

from pyspark.sql import DataFrame


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: this package's public functions whose first parameters are ``spark, data_dir``."""
    return {
        name: func
        for module in iter_modules(__path__, f"{__name__}.")
        for name, func in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def load_job_sql() -> dict[str, str]:
    """Load the SQL queries in ``sql/``, keyed by job name."""
    sql_files = sorted((files(__name__) / "sql").iterdir(), key=lambda file: file.name)
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
