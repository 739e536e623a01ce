"""Parquet datasets with Hive-style ``column=value`` partitioning on arbitrary columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, md5, regexp_replace, substring, when
from pyspark.sql.types import StructField, StructType

from skyhex.functions.json_text import value_as_text
from skyhex.sources.files import HadoopFileSystem

# Partition values that need no encoding. Spark escapes reserved path characters itself.
_SAFE_PARTITION_VALUE_PATTERN = r"\A[\x20-\x5E\x60-\x7D][\x20-\x7D]{0,59}\z"


class ColumnPartitionedDataset:
    """A fixed-schema dataset partitioned on the ``by`` columns, or unpartitioned if there are none.

    Directory names cannot represent every value: Spark maps null and the empty string to the same
    partition, and file systems restrict length and characters. Unsafe values are encoded with a
    ``~<hash>`` suffix, and all original values are stored in the files as ``<column>__value``.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, by: Sequence[str]
    ) -> None:
        if len(set(by).intersection(schema.names)) < len(by):
            raise ValueError(
                f"Choose different columns among {schema.names}, not {list(by)}."
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self._stored_names = {name: f"{name}__value" for name in by}

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        stored_names = self._stored_names
        output_df = df.select(*self.schema.names).withColumnsRenamed(stored_names)
        if stored_names:
            partition_cols = {
                name: _encode_partition_value(stored_name)
                for name, stored_name in stored_names.items()
            }
            output_df = output_df.withColumns(partition_cols).hint(
                "rebalance", *stored_names
            )
        writer = output_df.write.partitionBy(*stored_names).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.path)

    def read(self) -> DataFrame:
        """Read all rows with their original values. A missing dataset reads as empty."""
        if not HadoopFileSystem(self.spark).exists(self.path):
            return self.spark.createDataFrame([], self.schema)
        stored_names = self._stored_names
        stored_fields = [
            StructField(stored_names.get(f.name, f.name), f.dataType)
            for f in self.schema
        ]
        reader = self.spark.read.schema(StructType(stored_fields)).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path).toDF(*self.schema.names)


def _encode_partition_value(column: str) -> Column:
    text = value_as_text(column)
    prefix = regexp_replace(substring(text, 1, 20), "[^A-Za-z0-9]", "")
    return when(text.rlike(_SAFE_PARTITION_VALUE_PATTERN), text).otherwise(
        concat(prefix, lit("~"), md5(text))
    )
