"""Writing a job's outputs: every result table goes to a new folder, and the job's report is read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from facetry.session import new_output_dir
from facetry.sources.tables import table_path


def publish(spark: SparkSession, job: str, tables: dict[str, DataFrame], report: DataFrame,
            out_dir: str | None = None) -> DataFrame:
    """Write ``tables`` and ``report`` as Parquet under a new folder and return the report as written.

    The folder is new for every run, so the input snapshot is never overwritten and a rerun never mixes
    with an earlier one. Returning the report read back from storage means the caller sees exactly what
    was persisted.
    """
    folder = out_dir or new_output_dir(spark, job)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
    report_path = table_path(folder, "report")
    report.write.mode("errorifexists").parquet(report_path)
    return spark.read.schema(report.schema).parquet(report_path)
