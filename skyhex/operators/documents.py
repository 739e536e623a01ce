"""Apply a user-defined Python function to whole documents."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Document = dict[str, Any]
DocumentFunction = Callable[[Document], Document | None]


def map_documents(
    documents: DataFrame, function: DocumentFunction, schema: StructType | None = None
) -> DataFrame:
    """Apply ``function`` to each row as a dict, dropping rows for which it returns ``None``.

    Rows are sent to Python in Arrow batches, which preserve nulls, NaN and 64-bit integers.
    ``schema`` is the output schema and defaults to the input schema. ``DataFrame.transform`` is
    much faster when the logic can be written as column expressions.
    """
    schema = schema or documents.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = map(function, batch.to_pylist())
            output_documents = [
                document for document in results if document is not None
            ]
            yield pa.RecordBatch.from_pylist(output_documents, schema=arrow_schema)

    return documents.mapInArrow(map_batches, schema)
