"""Run parameterised SQL against DataFrames registered as temporary views."""

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyhex.functions.clock import as_utc


def run_statement(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register ``tables`` as session-scoped temporary views and run a SQL statement.

    Spark binds ``:name`` markers to ``parameters``; values are never interpolated into the SQL.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    bind_values = {
        name: as_utc(value) if isinstance(value, datetime) else value
        for name, value in (parameters or {}).items()
    }
    return spark.sql(statement, args=bind_values)
