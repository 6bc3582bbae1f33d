"""Repair of stored tables whose foreign keys name missing rows.

A row whose required key has no parent goes, and with it all rows that need it, down to the last level. An
optional key without a parent becomes null. Tables are searched level by level, parents first; only ids and keys
are shuffled for that, and whole rows are joined with the few that change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.session import materialize
from plie.sources.schemas import FOREIGN_KEYS, NOT_NULL, SNAPSHOT_TABLES
from plie.sources.snapshot import Tables


def parents_first() -> list[list[str]]:
    """The tables with foreign keys in levels: each needs only tables of the levels before it."""
    parents: dict[str, set[str]] = {}
    for child, _, parent in FOREIGN_KEYS:
        parents.setdefault(child, set()).add(parent)
    levels: list[list[str]] = []
    while parents:
        levels.append(sorted(child for child, needed in parents.items() if not needed & parents.keys()))
        parents = {child: needed for child, needed in parents.items() if child not in levels[-1]}
    return levels


def _references(t: Tables, child: str) -> DataFrame:
    """table_name, row_id, column_name, required, parent and missing_id of each key of a table that isn't null."""
    keys = [F.when(F.col(column).isNotNull(),
                   F.struct(F.lit(column).alias("column_name"), F.lit(column in NOT_NULL[child]).alias("required"),
                            F.lit(parent).alias("parent"), F.col(column).alias("missing_id")))
            for table, column, parent in FOREIGN_KEYS if table == child]
    return (t[child].select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"), F.explode(F.array_compact(F.array(*keys))).alias("key"))
            .select("table_name", "row_id", "key.*"))


def orphan_repairs(t: Tables) -> DataFrame:
    """One row per removed row and required key without a remaining parent ('removed'), and per optional key made
    null ('cleared'): table_name, row_id, column_name, missing_id, change. Copies of a row count once."""
    row, found = ["table_name", "row_id"], []
    for level in parents_first():
        references = reduce(DataFrame.unionByName, [_references(t, child) for child in level])
        needed = sorted({parent for child, _, parent in FOREIGN_KEYS if child in level})
        remaining = reduce(DataFrame.unionByName, [t[p].select(F.lit(p).alias("parent"), F.col("id").alias("missing_id")) for p in needed])
        for earlier in found:
            gone = earlier.where("change = 'removed'").select(F.col("table_name").alias("parent"), F.col("row_id").alias("missing_id"))
            remaining = remaining.join(gone, ["parent", "missing_id"], "left_anti")
        orphans = references.join(remaining, ["parent", "missing_id"], "left_anti").distinct()
        # A removed row's optional keys need no change.
        per_row = orphans.groupBy(*row).agg(F.max("required").alias("goes"), F.collect_list(F.struct("column_name", "missing_id", "required")).alias("keys"))
        found.append(materialize(per_row.select(*row, "goes", F.explode("keys").alias("key")).where("key.required = goes")
                                 .select(*row, "key.column_name", "key.missing_id", F.when(F.col("goes"), "removed").otherwise("cleared").alias("change"))))
    return reduce(DataFrame.unionByName, found)


def repaired_tables(t: Tables, repairs: DataFrame) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """All stored tables after the repairs, and the removed rows of each, whole."""
    repaired, removed = {}, {}
    for name in SNAPSHOT_TABLES:
        own = repairs.where(F.col("table_name") == name).withColumnRenamed("row_id", "id")
        gone = own.where("change = 'removed'").select("id").distinct()
        rows = t[name].join(gone, "id", "left_anti")
        optional = [column for child, column, _ in FOREIGN_KEYS if child == name and column not in NOT_NULL[name]]
        if optional:
            cleared = own.where("change = 'cleared'").groupBy("id").agg(F.collect_set("column_name").alias("_cleared"))
            rows = rows.join(cleared, "id", "left").withColumns(
                {c: F.when(~F.coalesce(F.array_contains("_cleared", c), F.lit(False)), F.col(c)) for c in optional})
        repaired[name] = rows.select(*t[name].columns)
        removed[name] = t[name].join(gone, "id", "left_semi").select(*t[name].columns)
    return repaired, removed
