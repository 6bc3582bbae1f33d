"""Table access and word conventions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.session import new_work_dir

# A word is a run of bytes other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def packed_size(frame: DataFrame, minimum: int = 1) -> int:
    """Partitions for a keyed shuffle: the session's setting, never under ``minimum``."""
    return max(minimum, int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def store(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes a wide intermediate result as Parquet to the shared work folder and reads it from there."""
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
