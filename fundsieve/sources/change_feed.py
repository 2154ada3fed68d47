"""Change feed of a stream's micro-batches, stored as a Parquet table partitioned by ``delivery``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from fundsieve.errors import VerificationError
from fundsieve.schemas import BIGINT, record
from fundsieve.sources.filesystem import Folder


class ChangeFeed:
    """The ``changes`` table in ``folder``, which any Parquet reader can consume.

    A dynamic partition overwrite writes each micro-batch to a staging directory and renames it into
    place. Like the stream's checkpoint, the feed therefore requires storage with atomic renames.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._path = f"{folder}/changes"
        self._schema = schema

    def record(self, rows: DataFrame, delivery: int) -> None:
        """Write a micro-batch idempotently. A replay verifies the row count and writes nothing."""
        if Folder(self._spark, self._partition(delivery)).exists():
            replayed_count = rows.count()
            stored_count = self.of_delivery(delivery).count()
            if replayed_count != stored_count:
                raise VerificationError(
                    f"delivery {delivery} has {stored_count} of {replayed_count} rows"
                )
            return
        (
            rows.select(*self._schema.names, lit(delivery).alias("delivery"))
            .write.partitionBy("delivery")
            .save(self._path, "parquet", "overwrite", partitionOverwriteMode="dynamic")
        )

    def of_delivery(self, delivery: int) -> DataFrame:
        """Read one micro-batch's partition without listing the other partitions."""
        return self._load(self._partition(delivery), self._schema)

    def read(self, after: int = -1) -> DataFrame:
        """Read the changes whose ``delivery`` is greater than ``after``."""
        changes_df = self._load(self._path, record(*self._schema, delivery=BIGINT))
        return changes_df.filter(col("delivery") > after)

    def latest(self, *key: str) -> DataFrame:
        """Return the latest row for each key, as determined by ``delivery``."""
        latest_row = max_by(struct(*self._schema.names), "delivery").alias("row")
        return self.read().groupBy(*key).agg(latest_row).select("row.*")

    def _partition(self, delivery: int) -> str:
        return f"{self._path}/delivery={delivery}"

    def _load(self, path: str, schema: StructType) -> DataFrame:
        paths = [path] if Folder(self._spark, path).exists() else []
        return self._spark.read.schema(schema).parquet(*paths)
