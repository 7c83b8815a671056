"""Discovery and execution of built-in jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from kentro import queries
from kentro.sinks.files import require_path_absent

BuiltinJob = Callable[..., DataFrame]


def discover_builtin_jobs() -> dict[str, BuiltinJob]:
    """Return the public functions in ``kentro.queries`` by name, skipping ``*_sql`` modules."""
    module_names = (
        module_info.name
        for module_info in pkgutil.iter_modules(queries.__path__, "kentro.queries.")
    )
    return {
        name: job
        for module_name in module_names
        if not module_name.endswith("_sql")
        for name, job in get_module_jobs(importlib.import_module(module_name)).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, BuiltinJob]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def get_job_summary(job: BuiltinJob) -> str:
    return inspect.getdoc(job).partition("\n")[0]


def run_and_save_job(
    spark: SparkSession, job: BuiltinJob, data_dir: str, output_dir: str
) -> DataFrame:
    """Run a job, save its result under ``output_dir`` and return the result read back from storage.

    ``output_dir`` must not already exist. The result is written to the Parquet table ``result``,
    and any other job output to ``files``.
    """
    require_path_absent(spark, output_dir)
    writes_files = "output" in inspect.signature(job).parameters
    result_df = (
        job(spark, data_dir, f"{output_dir}/files")
        if writes_files
        else job(spark, data_dir)
    )
    result_df.write.parquet(f"{output_dir}/result")
    return spark.read.schema(result_df.schema).parquet(f"{output_dir}/result")
