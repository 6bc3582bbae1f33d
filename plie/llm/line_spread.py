"""Remove boilerplate lines: those that many different sites carry.

Each distinct line gets a HyperLogLog sketch of its sites, merged by aggregation, so a
line on millions of pages costs a task one small sketch. Only lines whose estimate
is too close to the threshold to decide get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.llm.corpus import read_table
from plie.session import materialize

# Sketches of 2^12 registers: a relative standard error of 1.04 / 64.
SKETCH_LOG2_REGISTERS = 12
RELATIVE_ERROR = 1.04 / 2 ** (SKETCH_LOG2_REGISTERS / 2)


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first_doc) of the lines that at least ``min_sites`` sites carry.

    ``lines`` has one row per document and line: doc_id, site, line (a 64-bit key).
    """
    # Four standard errors, and at least one site, on either side of the threshold.
    doubt = max(1.0, 4 * RELATIVE_ERROR * min_sites)
    spread = materialize(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_LOG2_REGISTERS))).alias("sites"), F.min("doc_id").alias("first_doc"))
        .where(F.col("sites") >= min_sites - doubt))
    sure, near = spread.where(F.col("sites") > min_sites + doubt), spread.where(F.col("sites") <= min_sites + doubt)
    counted = (lines.select("line", "site").distinct().join(near.select("line", "first_doc"), "line")
               .groupBy("line").agg(F.count(F.lit(1)).alias("sites"), F.min("first_doc").alias("first_doc"))
               .where(F.col("sites") >= min_sites))
    return sure.select("line", "first_doc").unionByName(counted.select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = 10, count: str = "lines_removed") -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus their number in a column named ``count``.

    A line is what stands between newlines; lines are equal if they are so without outer
    spaces. Blank lines never count. A line is boilerplate if at least ``min_sites``
    distinct values of ``site`` carry it (null is one site). The document with the smallest
    doc_id that has it keeps it, so its words stay in the corpus once; all others
    lose it. ``n_chars``, where there is one, is counted anew.

    Every row comes back, also those left with an empty text. A null text stays null,
    a row with a null doc_id stays as it is. Rows that share a doc_id are treated alike. A column of ``docs``
    named as ``count`` is replaced.
    """
    lines = materialize(docs.where("doc_id IS NOT NULL")
                        .select("doc_id", F.xxhash64(F.col(site), F.col(site).isNull()).alias("site"), F.explode(F.split("text", "\n")).alias("line"))
                        .where(F.trim("line") != "").select("doc_id", "site", _line_key(F.col("line")).alias("line")))
    common = boilerplate_lines(lines, min_sites)
    losses = (lines.join(common, "line").where("doc_id > first_doc")
              .groupBy("doc_id").agg(F.collect_set("line").alias("_lost")))
    kept = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_lost", _line_key(line)) | (F.trim(line) == ""))
    removed = F.when(F.col("_lost").isNull(), 0).otherwise(F.size(F.split("text", "\n")) - F.size(kept))
    cleaned = (docs.drop(count).join(losses, "doc_id", "left").withColumn(count, F.coalesce(removed, F.lit(0)))
               .withColumn("text", F.when(F.col(count) > 0, F.array_join(kept, "\n")).otherwise(F.col("text"))))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(count) > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return cleaned.select(*[c for c in docs.columns if c != count], count)


def line_spread(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, folder, "documents"))
