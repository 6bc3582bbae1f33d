"""Versions of several tables that become visible all at once.

Data is written first, each attempt to a folder of its own; then one small commit file names what the
version consists of. Readers follow the last commit file, so they never see a version whose write was stopped. A commit
can't be replaced: writing a number again changes nothing, which makes repeated batches harmless.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionStore:
    """Numbered versions of tables under ``root``, each kept in ``buckets`` parts by a hash of its keys.

    ``keys`` gives each table's key columns. A commit replaces only the buckets that it is given, so its cost
    follows the changes and not the tables.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Mapping[str, tuple[str, ...]], buckets: int = 16):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), dict(keys), buckets

    def _file_system(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/commits")
        return jvm, path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def latest(self, before: int | None = None) -> int | None:
        """The last committed number, or the last one before a number."""
        _, path, files = self._file_system()
        if not files.exists(path):
            return None
        names = [f.getPath().getName() for f in files.listStatus(path)]
        numbers = [int(n) for n in names if n.isdigit() and (before is None or int(n) < before)]
        return max(numbers, default=None)

    def committed(self, number: int) -> bool:
        jvm, path, files = self._file_system()
        return files.exists(jvm.org.apache.hadoop.fs.Path(path, f"{number:012d}"))

    def _parts(self, number: int | None) -> dict[str, dict[str, str]]:
        """Table -> bucket -> folder, at a version."""
        if number is None:
            return {}
        return json.loads(self.spark.read.text(f"{self.root}/commits/{number:012d}", wholetext=True).first()[0])

    def bucket(self, table: str) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys[table]), F.lit(self.buckets)).cast("int")

    def read(self, table: str, number: int | None = None, like: DataFrame | None = None) -> DataFrame | None:
        """A table at a version (the last one by default), or only the buckets that hold keys of ``like``.

        None, if no version has such rows.
        """
        parts = self._parts(self.latest() if number is None else number).get(table, {})
        if like is not None:
            # At most as many rows as there are buckets.
            wanted = {str(r.b) for r in like.select(self.bucket(table).alias("b")).distinct().collect()}
            parts = {b: folder for b, folder in parts.items() if b in wanted}
        return self.spark.read.parquet(*sorted(parts.values())) if parts else None

    def commit(self, number: int, tables: Mapping[str, DataFrame]) -> bool:
        """Writes rows as the new content of their buckets and commits them together. False, if the number was taken: then nothing changes."""
        if self.committed(number):
            return False
        parts = self._parts(self.latest(before=number))
        for table, rows in tables.items():
            folder = f"{self.root}/data/{number:012d}-{uuid.uuid4().hex}/{table}.parquet"
            rows.withColumn("_bucket", self.bucket(table)).repartition("_bucket").write.partitionBy("_bucket").parquet(folder)
            jvm, _, files = self._file_system()
            found = [f.getPath().getName() for f in files.listStatus(jvm.org.apache.hadoop.fs.Path(folder))]
            parts.setdefault(table, {}).update({n.partition("=")[2]: f"{folder}/{n}" for n in found if n.startswith("_bucket=")})
        return self._publish(number, json.dumps(parts))

    def _publish(self, number: int, text: str) -> bool:
        jvm, path, files = self._file_system()
        files.mkdirs(path)
        draft = jvm.org.apache.hadoop.fs.Path(path, f"_{uuid.uuid4().hex}")
        stream = files.create(draft)
        stream.write(bytearray(text.encode()))
        stream.close()
        # A rename without overwriting: of two writers of one number, the first wins.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(draft, jvm.org.apache.hadoop.fs.Path(path, f"{number:012d}"), options)
        except Exception:
            files.delete(draft, False)
            if self.committed(number):
                return False
            raise
        return True
