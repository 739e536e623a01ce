"""Primary key and foreign key constraint checks, run after the data is written."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from skyhex.functions.json_text import key_as_json
from skyhex.operators.keyed import with_match_flag
from skyhex.tables import Table


def rule_names(table: Table) -> list[str]:
    return ["null_key", "repeated_key"] + (["orphan"] if table.parent else [])


def find_violations(
    table: Table, df: DataFrame, parent_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per offending key (as a JSON string) and rule, with ``n_violations``.

    ``null_key`` counts rows with a null in a key column, ``repeated_key`` counts duplicates after
    the first row of a non-null key, and ``orphan`` counts rows whose foreign key has no match in
    ``parent_df``.
    """
    key_counts = df.groupBy(*table.key).count()
    n_rows = col("count")
    violations = {
        "null_key": when(~_complete(table.key), n_rows),
        "repeated_key": when(_complete(table.key), n_rows - 1),
    }
    if table.parent:
        key_counts = with_match_flag(
            key_counts, parent_df, table.parent.key, "has_parent"
        )
        violations["orphan"] = when(
            _complete(table.parent.key) & ~col("has_parent"), n_rows
        )
    return (
        key_counts.withColumns(violations)
        .unpivot(list(table.key), rule_names(table), "rule_name", "n_violations")
        .filter(col("n_violations") > 0)
        .select(
            lit(table.name).alias("table_name"),
            "rule_name",
            key_as_json(table.key).alias("offending_key"),
            "n_violations",
        )
    )


def count_rows_per_rule(table: Table, df: DataFrame) -> DataFrame:
    """Return one row per rule of the table, with the number of rows checked as ``n_rows``."""
    return df.agg(count("*").alias("n_rows")).select(
        lit(table.name).alias("table_name"),
        explode(lit(rule_names(table))).alias("rule_name"),
        "n_rows",
    )


def summary(rules: DataFrame, violations: DataFrame) -> DataFrame:
    """Join :func:`count_rows_per_rule` with the per-rule totals from :func:`find_violations`."""
    join_keys = ["table_name", "rule_name"]
    totals = violations.groupBy(join_keys).agg(
        F.sum("n_violations").alias("n_violations")
    )
    return rules.join(totals, join_keys, "left").fillna({"n_violations": 0})


def _complete(columns: tuple[str, ...]) -> Column:
    return sum(col(name).isNull().cast("int") for name in columns) == 0
