"""A stored Parquet table whose partitions are replaced.

Plain Parquet has no merge, and Spark cannot overwrite a table that the same job
reads.  New content of the affected partitions is therefore checkpointed first, and
Spark's dynamic partition overwrite then puts it in place; other partitions are not
touched.  The first content of a table cannot come from the table and is written at once.

A job that stops before the overwrite leaves the table as it was.  One that stops while
Spark swaps folders can leave a partition out, so tables hold only what can be derived
again: their owners make them again from their sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


class StoredTable:
    """A Parquet table at ``root/table``, optionally partitioned.

    ``partition_by`` names one or more partition columns.  A partitioned table
    takes ``key``, a column that is never null in real rows: replacing a
    partition with no rows writes one row whose ``key`` is null, so the emptied
    partition is still replaced, and ``read`` hides it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        partition_by: str | list[str] | None = None,
        key: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        if isinstance(partition_by, str):
            partition_by = [partition_by]
        self.partition_by = list(partition_by or [])
        self.key = key
        self.path = f"{self.root}/table"

    def _written(self) -> DataFrame | None:
        """All rows of the table, or ``None`` before the first write."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
            return None

    def _staged(self, rows: DataFrame) -> DataFrame:
        """``rows`` in a form that can overwrite the table even if they were read from it."""
        return rows if self._written() is None else rows.checkpoint()

    def read(self) -> DataFrame:
        """The table, or an empty frame of its schema before the first write."""
        df = self._written()
        if df is None:
            return self.spark.createDataFrame([], self.schema)
        if self.key:
            df = df.where(F.col(self.key).isNotNull())
        return df.select(*self.schema.fieldNames())

    def _markers(self, partitions: list) -> DataFrame:
        """One row without a key for each of ``partitions``."""
        values = [p if isinstance(p, tuple) else (p,) for p in partitions]
        named = self.spark.createDataFrame(values, T.StructType([self.schema[c] for c in self.partition_by]))
        return named.select(
            *[
                F.col(f.name) if f.name in self.partition_by else F.lit(None).cast(f.dataType).alias(f.name)
                for f in self.schema
            ]
        )

    def replace(self, df: DataFrame, partitions: list | None = None) -> None:
        """Replaces the listed partitions (values, or tuples of values for
        several partition columns), and any other partition present in ``df``,
        with ``df``'s rows; an unpartitioned table is replaced whole."""
        rows = df.select(*self.schema.fieldNames())
        if not self.partition_by:
            self._staged(rows).write.mode("overwrite").parquet(self.path)
            return
        if partitions:
            rows = rows.unionByName(self._markers(partitions))
        # One writer per partition where the data is small, several where it is
        # large: adaptive execution sizes the files.
        rows = self._staged(rows.hint("rebalance", *self.partition_by))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.partition_by).parquet(self.path)
