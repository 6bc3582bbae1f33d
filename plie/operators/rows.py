"""Row inserts and patches for classes, groups, announcements and posts.

Inserts: a falsy value (null, '' or 0) counts as missing and takes the
default; a missing required field rejects the row; the declared rules
(``plie.operators.quality``) then apply, and a new class must not be dated
before its request. Patches: a null field keeps the stored value, so no field
can be cleared; the last non-null value per row and column wins, and only a
rescheduled class is checked against its request date. A class whose group
changes to a non-null group feeds the group auto-enrolment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plie.functions.columns import instant_to_utc, new_id
from plie.operators.deletions import auto_enroll_groups
from plie.operators.enrolment import ChangeResult
from plie.operators.ordering import order_struct
from plie.operators.quality import broken_rules
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables

# Required fields and defaults of a new row, per table.
INSERT_RULES: dict[str, dict] = {
    "classes": {"required": ("class_name", "instructor_id", "class_date", "class_time"),
                "defaults": {"duration_minutes": 60, "max_students": 20, "current_students": 0,
                             "status": "scheduled"}},
    "dance_groups": {"required": ("group_name",),
                     "defaults": {"max_students": 15, "current_students": 0, "status": "active"}},
    "announcements": {"required": ("title", "description", "category", "media_type", "media_url", "created_by"),
                      "defaults": {"registration_enabled": False}},
    "posts": {"required": ("video_url", "created_by"), "defaults": {}},
}
STAMPS = ("created_at", "updated_at")


def _falsy_to_null(c: str, dtype: T.DataType) -> F.Column:
    v = F.col(c)
    if isinstance(dtype, T.StringType):
        return F.when(v != "", v)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.DecimalType)):
        return F.when(v != 0, v)
    return v


def insert_rows(t: Tables, table: str, req: DataFrame) -> ChangeResult:
    """Insert rows into ``table`` from ``req`` (request_id, ts, and any of the table's columns)."""
    schema = SCHEMAS[table]
    rules = INSERT_RULES[table]
    given = set(req.columns)
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(new_id(table, "request_id").alias("id"))
        elif f.name in STAMPS:
            cols.append(F.col("_ts").alias(f.name))
        else:
            v = _falsy_to_null(f.name, f.dataType) if f.name in given else F.lit(None).cast(f.dataType)
            if table == "announcements" and f.name == "media_url":
                img = F.col("image_storage") if "image_storage" in given else F.lit(None).cast("string")
                v = F.coalesce(v, F.when(img != "", img))
            if f.name in rules["defaults"]:
                v = F.coalesce(v, F.lit(rules["defaults"][f.name]).cast(f.dataType))
            cols.append(v.cast(f.dataType).alias(f.name))
    rows = req.withColumn("_ts", instant_to_utc("ts")).select("request_id", "_ts", *cols)
    checked = broken_rules(rows, table)
    missing = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in rules["required"]]
    past = (F.when(F.col("class_date") < F.to_date("_ts"), F.lit("date_in_past"))
            if table == "classes" else F.lit(None).cast("string"))
    first_broken = F.try_element_at(F.col("_broken"), F.lit(1))["rule"]
    decision = F.coalesce(*missing, F.concat(F.lit("invalid_"), first_broken), past,
                          F.lit("inserted"))
    decided = checked.withColumn("decision", decision)
    new_rows = decided.where(F.col("decision") == "inserted").select(*schema.fieldNames())
    return ChangeResult(decided.select("request_id", F.col("id").alias("row_id"), "decision"),
                        {table: t[table].unionByName(new_rows)})


def patch_rows(t: Tables, table: str, patches: DataFrame) -> ChangeResult:
    """Patch ``table`` rows from ``patches`` (request_id, ts, id, and any columns; null keeps).

    For classes, a patch that reschedules (a new date or time) to before its
    request is refused, and classes whose group changes are auto-enrolled.
    """
    base = t[table]
    fields = [c for c in patches.columns if c in base.columns and c not in ("id",) + STAMPS]
    p = patches.join(base.select("id", *[F.col(c).alias(f"_old_{c}") for c in fields if c in
                                         ("class_date", "class_time")]).withColumn("_known", F.lit(True)),
                     "id", "left")
    decision = F.when(F.col("_known").isNull(), F.lit("not_found"))
    if table == "classes" and "class_date" in fields:
        moved = F.col("class_date").isNotNull() & (F.col("class_date") != F.col("_old_class_date"))
        decision = decision.when(moved & (F.col("class_date") < F.to_date(instant_to_utc("ts"))),
                                 F.lit("date_in_past"))
    decided = p.withColumn("decision", decision.otherwise(F.lit("patched")))
    ok = decided.where(F.col("decision") == "patched").withColumn("o", order_struct())
    last = ok.groupBy("id").agg(
        *[F.max_by(F.when(F.col(c).isNotNull(), F.col(c)), F.when(F.col(c).isNotNull(), F.col("o")))
          .alias(f"_new_{c}") for c in fields],
        F.max(instant_to_utc("ts")).alias("_at"))
    merged = base.join(last, "id", "left")
    out = []
    for c in base.columns:
        if c in fields:
            out.append(F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(F.col("_at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    patched = merged.select(*out)
    tables = {table: patched}
    if table == "classes" and "group_id" in fields:
        changed = (merged.where(F.col("_new_group_id").isNotNull()
                                & ~F.col("_new_group_id").eqNullSafe(F.col("group_id")))
                   .select("id", F.col("_new_group_id").alias("group_id"), F.col("_at").alias("at")))
        enrolled = auto_enroll_groups(t.replace(classes=patched), changed)
        tables.update(enrolled.tables)
    return ChangeResult(decided.select("request_id", "id", "decision"), tables)


# Single-column updates: (table, column) -> rule on the new value (None accepts any, null included).
SETTABLE: dict[tuple[str, str], object] = {
    ("instructors", "pay_per_class"): "non_negative",
    ("classes", "song_link"): None,
    ("users", "photo_url"): None,
    ("announcements", "image_storage"): None,
}


def set_values(t: Tables, table: str, column: str, req: DataFrame) -> ChangeResult:
    """Overwrite one column from ``req`` (request_id, ts, id, value); the last request per row wins.

    Null is a valid value (it clears the column) except for pay rates, which
    must be present and non-negative. Unknown rows give 'not_found'.
    """
    rule = SETTABLE[(table, column)]
    base = t[table]
    r = req.join(base.select("id").distinct().withColumn("_known", F.lit(True)), "id", "left")
    bad = (F.col("value").isNull() | (F.col("value") < 0)) if rule == "non_negative" else F.lit(False)
    decided = r.withColumn("decision", F.when(F.col("_known").isNull(), "not_found")
                           .when(bad, "invalid_value").otherwise("applied"))
    last = (decided.where(F.col("decision") == "applied")
            .groupBy("id").agg(F.max_by(F.struct(F.col("value").alias("v")), order_struct()).alias("_new"),
                               F.max(instant_to_utc("ts")).alias("_at")))
    merged = base.join(last, "id", "left")
    dtype = base.schema[column].dataType
    out = [F.when(F.col("_new").isNotNull(), F.col("_new.v").cast(dtype)).otherwise(F.col(c)).alias(c)
           if c == column else F.coalesce("_at", c).alias(c) if c == "updated_at" else F.col(c)
           for c in base.columns]
    return ChangeResult(decided.select("request_id", "id", "decision"), {table: merged.select(*out)})
