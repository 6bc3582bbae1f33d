"""Order-dependent helpers for applying requests as sets.

``first_within_limit`` ranks rows by request order inside a key, but only as
far as a per-key limit: it is what first-come-first-served seat allocation
needs, and it stays balanced when one key holds a large share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64
# Rows that one task makes of a product.
PRODUCT_ROWS = 4_000_000


def first_within_limit(df: DataFrame, key: str, order: list[str | Column], limit: str,
                       row_id: str = "request_id",
                       salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """``(row_id, rank)`` for rows whose rank by ``order`` within ``key`` is <= ``limit``.

    Two stages keep a hot key from landing in one task. Rows are first ranked
    inside ``(key, salt)`` buckets, keeping each bucket's first ``limit`` rows;
    the survivors (at most ``limit`` x buckets per key) are then ranked per key.
    This is exact: a row among its key's first ``limit`` is among its bucket's
    first ``limit``. Rows with a null or non-positive limit get no rank.
    """
    lim = F.col(limit)
    salted = (df.where(lim.isNotNull() & (lim > 0))
              .withColumn("_salt", F.pmod(F.xxhash64(F.col(row_id)), F.lit(salt_buckets))))
    w1 = Window.partitionBy(key, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= lim)
    w2 = Window.partitionBy(key).orderBy(*order)
    ranked = survivors.withColumn("rank", F.row_number().over(w2)).where(F.col("rank") <= lim)
    return ranked.select(row_id, "rank")


def order_struct(ts: str = "ts", request_id: str = "request_id") -> Column:
    """(ts, request_id) as a comparable struct; requests apply in this order."""
    return F.struct(F.col(ts).alias("ts"), F.col(request_id).alias("request_id"))


def spread_product(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every row of ``left`` paired with every row of ``right``, as an equi-join of blocks.

    For results that are a product by definition (every viewer sees every
    item). Both sides are counted and cut into blocks so that a pair of blocks, the
    key of the join, gives about ``PRODUCT_ROWS`` rows however large the sides are. A
    row is sent once for each block of the other side, and a side that is small makes one block.
    There are as many tasks as pairs of blocks: by the size of its input alone, which is small, a product would go to one task.
    """
    n_left, n_right = left.count(), right.count()
    side = math.isqrt(PRODUCT_ROWS)
    in_right = min(max(1, n_right), max(side, PRODUCT_ROWS // max(1, n_left)))
    left_blocks, right_blocks = -(-n_left * in_right // PRODUCT_ROWS) or 1, -(-n_right // in_right) or 1
    block = lambda frame, n: F.pmod(F.xxhash64(*frame.columns), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return (left.withColumn("_left", block(left, left_blocks)).withColumn("_right", every(right_blocks))
            .repartition(left_blocks * right_blocks, "_left", "_right")
            .join(right.withColumn("_right", block(right, right_blocks)).withColumn("_left", every(left_blocks)), ["_left", "_right"])
            .drop("_left", "_right"))
