"""Reading and writing table snapshots.

A snapshot is a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet``). ``Tables`` gives lazy, typed access to one
snapshot, optionally with some tables replaced by DataFrames computed in the
same session, which is how change batches hand their results on.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.sources.schemas import SCHEMAS

# A version folder holds a file of this name until all its tables are written.
INCOMPLETE = "_INCOMPLETE"


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Typed scan of one table; columns added later read as NULL in older files.

    The schema is always the declared one, so a missing file column becomes a
    null column and Parquet filter and column pushdown still apply.
    """
    schema = SCHEMAS[name]
    path = os.path.join(source, f"{name}.parquet")
    # Partition folders (such as the month of a classes version) add no columns.
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def load_jdbc_table(spark: SparkSession, url: str, name: str, properties: Mapping[str, str],
                    bounds: tuple[int, int] | None = None, num_partitions: int | None = None,
                    source_table: str | None = None) -> DataFrame:
    """Typed read of one table from a live relational database.

    With ``bounds`` (lowest and highest ``id``) and ``num_partitions``, the read
    is split into that many parallel range queries on ``id``; without them it is
    a single query. Columns are cast to the declared schema, and a column the
    database lacks reads as null, as with Parquet snapshots.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table or name)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if bounds is not None and num_partitions:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1])).option("numPartitions", str(num_partitions)))
    df = reader.load()
    present = {c.lower(): c for c in df.columns}
    return df.select(*[(F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None))
                       .cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the declared schema of ``name``."""
    return spark.createDataFrame([], SCHEMAS[name])


class Tables(Mapping):
    """Lazy, typed access to one snapshot's tables by name.

    ``source`` is a snapshot folder (or None for purely in-memory tables);
    ``frames`` overrides or adds tables. A table missing from both, or whose
    file does not exist, reads as empty with its declared schema. A version whose
    write isn't finished is refused.

    ``activity`` is for runs over a log in which accounts are switched on and off: user_id, stored_active, and
    the orders of the account's accepted toggles (``flips``, ascending). Checks then see an account as it was at each request.
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None, activity: DataFrame | None = None):
        if source is not None and path_exists(spark, os.path.join(source, INCOMPLETE)):
            raise ValueError(f"the write of {source} was stopped before its end")
        self.spark = spark
        self.source = source
        self.activity = activity
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in SCHEMAS:
                raise KeyError(name)
            if self.source is not None and _exists(self.spark, os.path.join(self.source, f"{name}.parquet")):
                self._frames[name] = load_table(self.spark, self.source, name)
            else:
                self._frames[name] = empty_table(self.spark, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new ``Tables`` sharing this one's source, with some tables replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.source, merged, self.activity)

    def payments(self) -> DataFrame:
        """Payments with re-sent copies (rows equal in ``id``) counted once."""
        return self["payments"].dropDuplicates(["id"])


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    return _status(spark, path) is not None


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a dataset folder."""
    st = _status(spark, path)
    return st is not None and st.isFile()


_exists = path_exists


@contextmanager
def being_written(spark: SparkSession, target: str) -> Iterator[None]:
    """Marks a version folder as incomplete until everything in this block is written. Without its end, the mark stays."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(target, INCOMPLETE))
    files = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.create(mark, False).close()
    yield
    files.delete(mark, False)


def write_snapshot(tables: Mapping[str, DataFrame], target: str,
                   names: Iterable[str] | None = None) -> list[str]:
    """Persist tables as a part of a new snapshot version folder (see ``being_written``); never overwrites.

    Each table goes to ``<target>/<name>.parquet``. Writing fails if a table
    already exists there, so an input version is never replaced in place.
    Classes are laid out by date, so date filters skip files.
    """
    written = []
    for name in (names if names is not None else list(tables.keys())):
        df = tables[name]
        path = os.path.join(target, f"{name}.parquet")
        if name == "classes" and "class_date" in df.columns:
            df = df.repartitionByRange("class_date").sortWithinPartitions("class_date")
        df.write.mode("errorifexists").parquet(path)
        written.append(path)
    return written
