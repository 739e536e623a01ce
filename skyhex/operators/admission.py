"""Validate incoming rows against not-null, foreign key and unique constraints."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from skyhex.operators.keyed import lookup_join, with_match_flag
from skyhex.session import checkpoint, checkpoint_and_measure
from skyhex.tables import Constraints

ACCEPTED = "accepted"


class BatchRejectedError(ValueError):
    """Raised when an all-or-nothing batch contains rows that violate a constraint."""

    def __init__(self, table_name: str, n_rejected: int) -> None:
        super().__init__(
            f"{n_rejected} rows break the rules of {table_name}, so none was stored."
        )


class ValidationResult(NamedTuple):
    """Input rows with their sequence number (``offered_as``) and validation ``verdict``."""

    rows: DataFrame
    n_refused: int

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(col("verdict") == ACCEPTED).drop(
            "offered_as", "verdict"
        )

    @property
    def refused(self) -> DataFrame:
        return self.rows.filter(col("verdict") != ACCEPTED)


def validate_rows(
    df: DataFrame,
    rules: Constraints,
    existing: DataFrame,
    parents: DataFrame | None = None,
    *,
    order: str | None = None,
    replacing: Sequence[str] = (),
) -> ValidationResult:
    """Validate each row against ``rules`` and assign the first verdict that applies.

    ``null_value``
        A required column is null.
    ``orphan``
        The foreign key has no match in ``parents``.
    ``repeated_key``
        The unique key duplicates that of an ``existing`` row, or of an accepted row that sorts
        earlier by ``order``. Ties are broken by a content hash. Keys containing a null never
        conflict.
    ``accepted``
        No constraint is violated.

    For upserts, ``replacing`` names the merge key columns: a row does not conflict with existing
    rows that match it on those columns. Only keys are shuffled, using partial aggregation.
    """
    sort_key = struct(
        (col(order) if order else lit(None)).cast("bigint").alias("offered_as"),
        xxhash64(*df.columns).alias("content"),
        monotonically_increasing_id().alias("number"),
    )
    incoming = checkpoint(
        df.drop("offered_as", "verdict").withColumn("_place", sort_key)
    )

    checked = incoming
    verdict = when(~_complete(rules.required), "null_value")
    if rules.parent:
        checked = with_match_flag(checked, parents, rules.parent.key, "_has_parent")
        verdict = verdict.when(
            _complete(rules.parent.key) & ~col("_has_parent"), "orphan"
        )
    checked = checked.withColumn("verdict", verdict)
    if rules.unique:
        checked = _flag_duplicates(checked, existing, rules.unique, replacing)

    rejected, counts = checkpoint_and_measure(
        checked.dropna(subset="verdict").select("_place", "verdict"), n=count("*")
    )
    verdicts = incoming.join(rejected, "_place", "left").fillna({"verdict": ACCEPTED})
    return ValidationResult(
        verdicts.select("*", "_place.offered_as").drop("_place"), counts["n"]
    )


def _flag_duplicates(
    df: DataFrame, existing: DataFrame, key: Sequence[str], replacing: Sequence[str]
) -> DataFrame:
    if replacing:
        df = with_match_flag(df, existing, sorted({*key, *replacing}), "_holds_key")
    else:
        df = df.withColumn("_holds_key", lit(False))
    # An update that keeps its unique key is only deduplicated against versions of the same row.
    dedup_group = when(col("_holds_key"), struct(lit(0), *replacing))
    df = with_match_flag(
        df.withColumn("_rivalry", dedup_group), existing, key, "_is_taken"
    )

    is_eligible = col("verdict").isNull() & _complete(key)
    earliest = (
        df.filter(is_eligible)
        .groupBy(*key, "_rivalry")
        .agg(F.min("_place").alias("_first"))
    )
    is_dup = (col("_is_taken") & ~col("_holds_key")) | (col("_place") != col("_first"))
    verdict = coalesce("verdict", when(is_eligible & is_dup, "repeated_key"))
    return lookup_join(df, earliest, [*key, "_rivalry"]).withColumn("verdict", verdict)


def _complete(columns: Sequence[str]) -> Column:
    return reduce(operator.and_, map(isnotnull, columns), lit(True))
