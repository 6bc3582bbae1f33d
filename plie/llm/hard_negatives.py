"""Mines hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

How close a negative may come depends on the positive, so each anchor has several windows of scores that
overlap. Their upper limits split the scores into disjoint slots. One pass over all rows keeps the best few of each slot, and a
window's answer is what comes first in its own slot and those below it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plie.llm.corpus import packed_size, read_table
from plie.session import materialize

# Executors get this module's functions with the job and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers that a task holds of its block of rows, and scores that it computes at once.
BLOCK_NUMBERS, SCORES = 1 << 22, 1 << 22
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows; doubles are used where they can hold every sum."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2.0 ** 53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    return left @ right.T


def best_in_slots(scores: np.ndarray, ids: np.ndarray, limits: np.ndarray, least: int, k: int) -> Iterator[tuple[int, int, int]]:
    """(slot, id, score) of the ``k`` highest scores of each slot, ties to the smaller id.

    ``limits`` fall; slot i holds scores from its limit down to just above the next, the last one down to ``least``.
    """
    rows = np.flatnonzero((scores <= limits[0]) & (scores >= least))
    rows = rows[np.lexsort((ids[rows], ~scores[rows]))]
    # ~x falls as x rises and has no overflow.
    starts = np.searchsorted(~scores[rows], ~limits, "left")
    for slot, (start, end) in enumerate(zip(starts, [*starts[1:], len(rows)])):
        for row in rows[start:min(end, start + k)]:
            yield slot, int(ids[row]), int(scores[row])


def slot_winners(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int, blocks: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score) of each anchor's ``k`` best rows in each slot, of its own label or of the others.

    ``anchors`` has limits (falling) and least. Every block of rows waits in one task while all anchors stream past it.
    """
    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, waiting, rows = None, [], None
        for batch in batches:
            for new, part in batch.groupby(["dim", "block"], sort=False):
                if new != key:
                    key, waiting, rows = new, [], None
                own = part[part["limits"].isna()]
                if len(own):
                    waiting.append((own["vec_id"].to_numpy(), own["label"].to_numpy(), np.stack(own["vector"]).astype(np.int64)))
                asked = part[part["limits"].notna()]
                if not len(asked) or not waiting:
                    continue
                if rows is None:
                    rows = [np.concatenate(c) for c in zip(*waiting)]
                ids, labels, data = rows
                found, step = [], max(1, SCORES // len(ids))
                for at in range(0, len(asked), step):
                    some = asked.iloc[at:at + step]
                    scores = inner_products(np.stack(some["vector"]).astype(np.int64), data)
                    for anchor, label, limits, least, own_scores in zip(some["vec_id"], some["label"], some["limits"], some["least"], scores):
                        able = ((labels == label) == same_label) & (ids != anchor)
                        found += [(anchor, *x) for x in best_in_slots(own_scores[able], ids[able], np.asarray(limits, np.int64), int(least), k)]
                yield pd.DataFrame(found, columns=["anchor_id", "slot", "vec_id", "score"])

    columns = ["dim", "block", "vec_id", "label", "vector", "limits", "least"]
    rows = vectors.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "limits": F.lit(None).cast("array<long>"), "least": F.lit(0).cast("long")})
    asked = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = rows.select(columns).unionByName(asked.select(columns)).repartition(max(blocks, packed_size(vectors)), "dim", "block")
    # Null limits come first: a block's rows before its anchors.
    found = dealt.sortWithinPartitions("dim", "block", F.col("limits").isNotNull()).mapInPandas(meet, "anchor_id long, slot int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)) -> DataFrame:
    """The best negatives of each anchor and positive whose score lies between two percentages of the positive's.

    ``vectors`` has vec_id (long), label (int) and vector (array of long); ``anchors`` has the vec_id of the rows to mine for. Scores are inner products, which must
    fit a long; ties go to the smaller vec_id. An anchor's positives are the ``positives`` best other rows of its label. The result has
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null id or label, or a null or empty vector or one with a null element, take no part. Of rows that share an id, the one with the least label and
    vector counts. Rows meet only those of their own dimension. Anchors without positives, and windows without negatives, give no rows.
    """
    low, high = percent
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    vectors = materialize(vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                          .select("vec_id", "row.*", F.size("row.vector").alias("dim")))
    total = vectors.agg(F.count("*").alias("rows"), F.coalesce(F.sum("dim"), F.lit(0)).alias("numbers")).first()
    # As many blocks as memory asks for, and enough to keep all tasks busy.
    blocks = max(1, -(-total.numbers // BLOCK_NUMBERS), min(packed_size(vectors), total.rows // 1024))
    anchors = vectors.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")

    everything = anchors.withColumns({"limits": F.array(F.lit(HIGHEST)), "least": F.lit(LOWEST)})
    nearest = materialize(slot_winners(vectors, everything, True, positives, blocks).groupBy("anchor_id")
                          .agg(F.array_sort(F.collect_list(F.struct("place", F.col("vec_id").alias("id"), "score"))).alias("positives")))
    # Whole-number limits, without products that could overflow.
    upper = f"transform(positives, p -> (p.score - pmod(p.score, 100)) DIV 100 * {high} + pmod(p.score, 100) * {high} DIV 100)"
    lower = f"transform(positives, p -> (p.score - pmod(p.score, 100)) DIV 100 * {low} + (pmod(p.score, 100) * {low} + 99) DIV 100)"
    windows = nearest.select(F.col("anchor_id").alias("vec_id"), F.expr(upper).alias("limits"), F.expr(lower).alias("lower"))
    asked = anchors.join(windows, "vec_id").withColumn("least", F.array_min("lower"))

    slots = (slot_winners(vectors, asked, False, negatives, blocks).groupBy("anchor_id")
             .agg(F.array_sort(F.collect_list(F.struct("slot", "place", F.col("vec_id").alias("id"), "score"))).alias("slots")))
    # Slots fall, and so do the scores in each: what is left from a window's own slot on is in order.
    each = (nearest.join(slots, "anchor_id").select("anchor_id", "slots", F.posexplode("positives").alias("own", "positive"))
            .select("anchor_id", F.col("positive.id").alias("positive_id"), F.col("positive.score").alias("positive_score"),
                    F.posexplode(F.slice(F.filter("slots", lambda x: x["slot"] >= F.col("own")), 1, negatives)).alias("rank", "negative")))
    floor = F.expr(f"(positive_score - pmod(positive_score, 100)) DIV 100 * {low} + (pmod(positive_score, 100) * {low} + 99) DIV 100")
    return (each.where(F.col("negative.score") >= floor)
            .select("anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                    "positive_score", F.col("negative.score").alias("negative_score")))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth of the ``embeddings``, scaled to integers. Every seventh row has the label after its own."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = (read_table(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite)
               .select("vec_id", label.alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
