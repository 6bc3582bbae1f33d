"""Reading the request log as a stream, and the requests of a key so far."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import is_file

LOG_SCHEMA = T.StructType(SCHEMAS["requests"].fields + [T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])


def request_stream_path(spark: SparkSession, source: str) -> str:
    """Stream path of a snapshot's request log (a glob when the log is a single file)."""
    path = os.path.join(source, "requests.parquet")
    return os.path.join(source, "requests.parque[t]") if is_file(spark, path) else path


def run_available(spark: SparkSession, source_path: str, kinds: Sequence[str], checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  max_files_per_trigger: int | None = None, transform: Callable[[DataFrame], DataFrame] = lambda requests: requests) -> None:
    """Hands all requests of some kinds that are there now to ``on_batch``, batch by batch, then stops. Resumes from ``checkpoint``."""
    reader = spark.readStream.schema(SCHEMAS["requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (transform(reader.parquet(source_path).where(F.col("kind").isin(list(kinds)))).writeStream.outputMode("update").foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def same_key(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """A semi or anti join in which null equals null."""
    return left.join(right.select(F.col(key).alias("_other")).distinct(), F.col(key).eqNullSafe(F.col("_other")), how)


class RequestHistory:
    """All requests so far, in buckets by a hash of ``key``. Each batch has its own folders, so a repeated batch replaces itself."""

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 16):
        self.spark, self.folder, self.key, self.buckets = spark, folder, key, buckets

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def append(self, requests: DataFrame, batch_id: int) -> None:
        (requests.withColumn("bucket", self._bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(os.path.join(self.folder, f"batch_id={batch_id}")))

    def of(self, touched: DataFrame) -> DataFrame:
        """The whole history of the keys in ``touched``. The join on the partition column prunes all other buckets."""
        buckets = touched.select(self._bucket().alias("bucket")).distinct()
        history = self.spark.read.schema(LOG_SCHEMA).parquet(self.folder).join(buckets, "bucket", "left_semi").drop("bucket", "batch_id")
        return same_key(history, touched, self.key, "left_semi")
