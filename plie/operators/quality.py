"""Integrity checks: declared rules, duplicate keys, orphan keys, counter drift.

Each check is one projection or one aggregation per table, unioned into a
tall result; nothing is collected, and every rule is data from
``plie.sources.schemas``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.sources.schemas import (EMAIL_CHECK_PATTERN, ENUMS, FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL,
                                  SNAPSHOT_TABLES, UNIQUE_KEYS)
from plie.sources.snapshot import Tables

# Table rows whose keys one task compares.
TASK_ROWS = 500_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_checks(table: str) -> list[tuple[str, str, F.Column]]:
    """(rule, column, broken-condition) for every declared rule of ``table``.

    A null passes every rule except not_null, as a SQL CHECK does.
    """
    checks: list[tuple[str, str, F.Column]] = []
    for c in NOT_NULL.get(table, ()):
        checks.append(("not_null", c, F.col(c).isNull()))
    for (tab, c), allowed in ENUMS.items():
        if tab == table:
            checks.append(("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*allowed)))
    if table == "users":
        checks.append(("email_format", "email",
                       F.col("email").isNotNull() & ~F.col("email").rlike("(?i)" + EMAIL_CHECK_PATTERN.replace("$", r"\z"))))
    if table == "instructors":
        checks.append(("rating_range", "rating", (F.col("rating") < 0) | (F.col("rating") > 5)))
    if table == "classes":
        checks.append(("duration_range", "duration_minutes",
                       (F.col("duration_minutes") < 1) | (F.col("duration_minutes") > 240)))
    if table == "payments":
        checks.append(("amount_positive", "amount", F.col("amount") <= 0))
    if table == "announcements":
        checks.append(("price_nonnegative", "price", F.col("price") < 0))
    for (tab, c), n in MAX_LENGTHS.items():
        if tab == table:
            checks.append(("too_long", c, F.length(F.col(c)) > n))
    return checks


def broken_rules(df: DataFrame, table: str) -> DataFrame:
    """``df`` with an ``_broken`` array of (rule, column) structs, empty when the row is valid."""
    tags = [F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name")))
            for rule, c, cond in rule_checks(table)]
    broken = F.array_compact(F.array(*tags)) if tags else F.array()
    return df.withColumn("_broken", broken.cast("array<struct<rule:string,column_name:string>>"))


def valid_tables(t: Tables) -> dict[str, DataFrame]:
    """Every stored table with exact repeats dropped and rule-breaking rows removed."""
    return {name: broken_rules(t[name].dropDuplicates(), name).where(F.size("_broken") == 0).drop("_broken")
            for name in SNAPSHOT_TABLES}


def quarantined_tables(t: Tables) -> dict[str, DataFrame]:
    """The rows that ``valid_tables`` leaves out, whole, with their rules in ``broken_rules``."""
    return {name: broken_rules(t[name].dropDuplicates(), name).where(F.size("_broken") > 0).withColumnRenamed("_broken", "broken_rules")
            for name in SNAPSHOT_TABLES}


def rule_violations(t: Tables) -> DataFrame:
    """One row per (table, row id, broken rule, column) over all stored tables.

    Exact repeats give identical violation rows, which the final ``distinct``
    folds, so this pass needs no full-row de-duplication and reads only the id
    and rule columns of each table.
    """
    violations = []
    for name in SNAPSHOT_TABLES:
        checked = broken_rules(t[name], name)
        violations.append(checked.where(F.size("_broken") > 0)
                          .select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
                                  F.explode("_broken").alias("b"))
                          .select("table_name", "row_id", "b.rule", "b.column_name"))
    return _union(violations).distinct()


def snapshot_violations(t: Tables) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rule violations of every stored table, and the valid rows after dropping exact repeats."""
    return rule_violations(t), valid_tables(t)


def _key_text(cols: tuple[str, ...]) -> F.Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def key_tasks(t: Tables) -> int:
    """Tasks to deal the keys of all stored tables to, so that a task's memory doesn't grow with the tables."""
    return -(-_union([t[name].select(F.lit(name).alias("table_name")) for name in UNIQUE_KEYS]).count() // TASK_ROWS) or 1


def unique_violations(t: Tables, tasks: int | None = None) -> DataFrame:
    """Key values held by more than one row; a key with a null part never collides.

    Every table is scanned once: its keys become (key_columns, key_value)
    entries, and one aggregation over the union of all tables counts them in ``tasks`` parts.
    """
    entries = []
    for table, keys in UNIQUE_KEYS.items():
        tagged = [F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]),
                         F.struct(F.lit(",".join(cols)).alias("key_columns"), _key_text(cols).alias("key_value")))
                  for cols in keys]
        entries.append(t[table].select(F.lit(table).alias("table_name"),
                                       F.explode(F.array_compact(F.array(*tagged))).alias("k"))
                       .select("table_name", "k.key_columns", "k.key_value"))
    key = ["table_name", "key_columns", "key_value"]
    return (_union(entries).repartition(tasks or key_tasks(t), *key).groupBy(*key)
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
            .select(F.lit("duplicate").alias("check"), "table_name", "key_columns", "key_value", "row_count"))


def orphan_keys(t: Tables, tasks: int | None = None) -> DataFrame:
    """Distinct non-null child key values with no parent row, with their child row counts.

    All foreign keys are checked by one anti-join in ``tasks`` parts: child references (one scan
    per child table) tagged with their parent table and counted, against the union of
    parent ids.
    """
    children = []
    for child in sorted({fk[0] for fk in FOREIGN_KEYS}):
        refs = [F.when(F.col(col).isNotNull(),
                       F.struct(F.lit(parent).alias("parent"), F.col(col).alias("value"),
                                F.lit(col).alias("key_columns")))
                for c, col, parent in FOREIGN_KEYS if c == child]
        children.append(t[child].select(F.lit(child).alias("table_name"),
                                        F.explode(F.array_compact(F.array(*refs))).alias("r"))
                        .select("r.parent", "r.value", "table_name", "r.key_columns"))
    parents = _union([t[p].select(F.lit(p).alias("parent"), F.col("id").alias("value"))
                      for p in sorted({fk[2] for fk in FOREIGN_KEYS})])
    link, tasks = ["parent", "value"], tasks or key_tasks(t)
    return (_union(children).repartition(tasks, *link)
            .groupBy(*link, "table_name", "key_columns").agg(F.count(F.lit(1)).alias("row_count"))
            .join(parents.repartition(tasks, *link), link, "left_anti")
            .select(F.lit("orphan").alias("check"), "table_name", "key_columns",
                    F.col("value").cast("string").alias("key_value"), "row_count"))


def integrity_audit(t: Tables) -> DataFrame:
    """Duplicate primary and unique keys, and child keys without a parent."""
    tasks = key_tasks(t)
    return unique_violations(t, tasks).unionByName(orphan_keys(t, tasks))


def counter_drift(t: Tables) -> DataFrame:
    """Stored counters that differ from a recount of the facts (null stored counts as 0)."""
    enr = t["class_enrollments"]
    recounts = [
        ("students.total_classes", t["students"], "total_classes",
         enr.where(F.col("status") == "active").groupBy(F.col("student_id").alias("id"))
         .agg(F.count_distinct("class_id").alias("recount"))),
        ("students.attended_classes", t["students"], "attended_classes",
         t["attendance"].where(F.col("is_present") == F.lit(True)).groupBy(F.col("student_id").alias("id"))
         .agg(F.count_distinct("class_id").alias("recount"))),
        ("classes.current_students", t["classes"], "current_students",
         enr.groupBy(F.col("class_id").alias("id")).agg(F.count(F.lit(1)).alias("recount"))),
        ("dance_groups.current_students", t["dance_groups"], "current_students",
         t["group_members"].where(F.col("status") == "active").groupBy(F.col("group_id").alias("id"))
         .agg(F.count_distinct("student_id").alias("recount"))),
    ]
    out = []
    for name, table, counter, recount in recounts:
        stored = F.coalesce(F.col(counter), F.lit(0)).cast("long")
        rc = F.coalesce(F.col("recount"), F.lit(0)).cast("long")
        out.append(table.select("id", counter).join(recount, "id", "left")
                   .where(stored != rc)
                   .select(F.lit(name).alias("counter"), F.col("id").alias("entity_id"),
                           stored.alias("stored"), rc.alias("recount")))
    return _union(out)
