"""Profile JSON payloads to detect upstream schema drift that would otherwise surface as nulls.

Each payload is reduced to its *shape*: the sorted paths and types of its values. Shapes have low
cardinality, so they are pre-aggregated per task, and only distinct shapes are shuffled and exploded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    split,
    when,
    zeroifnull,
)

from skyhex.functions import clock
from skyhex.functions.json_text import parse_json_strict
from skyhex.session import checkpoint

_PATH_TYPE_KEY = ["path", "json_type"]

# Direct children of the nodes in the traversal frontier (``walk.open``).
_CHILD_NODES_SQL = """
    flatten(transform(walk.open, node -> coalesce(
        transform(map_entries(try_cast(node.value AS map<string, variant>)),
                  member -> named_struct('path', node.path || '.' || member.key,
                                         'value', member.value)),
        transform(try_cast(node.value AS array<variant>),
                  element -> named_struct('path', node.path || '[*]', 'value', element)),
        array())))
"""
_JSON_TYPE_SQL = """
    CASE left(schema_of_variant(node.value), 3)
        WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' WHEN 'STR' THEN 'string'
        WHEN 'BOO' THEN 'boolean' WHEN 'VOI' THEN 'null' ELSE 'number' END
"""
# Breadth-first traversal. The number of opening brackets is an upper bound on nesting depth.
_JSON_SHAPE_SQL = f"""
    aggregate(
        sequence(0, regexp_count(text, '[\\\\[{{]')),
        named_struct('open', array(named_struct('path', '$', 'value', root)),
                     'seen', CAST(array() AS array<string>)),
        (walk, level) -> if(size(walk.open) = 0, walk, named_struct(
            'open', {_CHILD_NODES_SQL},
            'seen', concat(walk.seen, transform(walk.open, node -> {_JSON_TYPE_SQL} || ' ' || node.path)))),
        walk -> sort_array(walk.seen))
"""


def profile_payload_schema(
    df: DataFrame, payload: str = "payload", time: str = "fetched_at"
) -> DataFrame:
    """Return one row per UTC date, ``path`` and ``json_type`` found in the payloads at any depth.

    Paths start at ``$`` and use ``.key`` for object members and ``[*]`` for array elements. For
    duplicate keys, the last value is used. A payload that is not a valid JSON object yields only
    ``$`` with type ``unreadable``. Rows with a null timestamp are dropped.

    ``n_docs`` counts the rows containing the path and type, ``share`` is their fraction of the
    date's rows, and ``n_values`` counts all occurrences. ``change`` is ``appeared`` or ``vanished``
    (with zero counts) relative to the previous date that has data.
    """
    payloads = df.dropna(subset=time).select(
        clock.utc_date(time).alias("dt"), col(payload).alias("text")
    )
    shapes = checkpoint(
        _with_json_shape(payloads).groupBy("dt", "shape").agg(count("*").alias("n"))
    )

    # There is only one row per date, so a single-partition window is safe.
    date_window = Window.partitionBy(col("dt").isNull()).orderBy("dt")
    dates = (
        shapes.groupBy("dt")
        .agg(F.sum("n").alias("n_rows"))
        .withColumns(
            {
                "before": lag("dt").over(date_window),
                "after": lead("dt").over(date_window),
            }
        )
    )
    actual = _count_path_types(shapes).join(dates, "dt")
    expected = actual.select(
        col("after").alias("dt"), *_PATH_TYPE_KEY, lit(True).alias("known")
    ).dropna()
    change = when(isnull("n_docs"), "vanished").when(
        isnotnull("before") & isnull("known"), "appeared"
    )
    return actual.join(expected, ["dt", *_PATH_TYPE_KEY], "full").select(
        "dt",
        *_PATH_TYPE_KEY,
        *(zeroifnull(name).alias(name) for name in ("n_docs", "n_values")),
        zeroifnull(col("n_docs") / col("n_rows")).alias("share"),
        change.alias("change"),
    )


def _with_json_shape(payloads: DataFrame) -> DataFrame:
    root = when(
        col("text").rlike(r"\A[ \t\r\n]*\{"), parse_json_strict("text", "variant")
    )
    shape = when(isnull("root"), lit(["unreadable $"])).otherwise(expr(_JSON_SHAPE_SQL))
    return payloads.withColumn("root", root).withColumn("shape", shape)


def _count_path_types(shapes: DataFrame) -> DataFrame:
    def explode_entries(entries: Column | str, **counts: Column) -> DataFrame:
        return shapes.withColumns(counts).select(
            "dt", explode(entries).alias("entry"), *counts
        )

    n = col("n")
    zero = lit(0)
    parts = split("entry", " ", 2)
    value_counts = explode_entries("shape", n_docs=zero, n_values=n)
    doc_counts = explode_entries(array_distinct("shape"), n_docs=n, n_values=zero)
    return (
        value_counts.union(doc_counts)
        .groupBy("dt", parts[1].alias("path"), parts[0].alias("json_type"))
        .agg(*(F.sum(name).alias(name) for name in ("n_docs", "n_values")))
    )
