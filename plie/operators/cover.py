"""Cover for classes whose instructor no longer works.

Who is free depends only on the time, so the search runs once per distinct time slot, not once per class. If n
instructors are busy in a slot, its best k free ones are among the first k + n of that weekday's ranking;
nobody further down is looked at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plie.operators.insights import hours_between, timed_classes
from plie.sources.snapshot import Tables


def cover_suggestions(t: Tables, as_of: dt.date, k: int = 3) -> DataFrame:
    """Per scheduled class from ``as_of`` on without a working instructor: class_id, place (1 to ``k``), instructor_id.

    Free instructors work that weekday and hold no overlapping class; the best rated come first, ties by smaller id. A class for
    which nobody is free has one row with place 0. Suggestions don't affect each other.
    """
    accounts = t["users"].where(F.col("is_active") & (F.col("role") == "INSTRUCTOR")).select(F.col("id").alias("user_id"))
    working = t["instructors"].join(accounts, "user_id", "left_semi").select(
        F.col("id").alias("instructor_id"), F.coalesce("rating", F.lit(0)).alias("rating"), "available_days")
    classes, slot = timed_classes(t), ["start", "end"]
    open_classes = (classes.where((F.col("status") == "scheduled") & (F.col("class_date") >= F.lit(as_of)))
                    .join(working.select("instructor_id"), "instructor_id", "left_anti")
                    .select("class_id", *slot, F.lower(F.date_format("class_date", "E")).alias("day")))
    slots = open_classes.select(*slot, "day").distinct()

    held = classes.join(working.select("instructor_id"), "instructor_id").select(
        "instructor_id", F.col("start").alias("from"), F.col("end").alias("to"), F.explode(hours_between("start", "end")).alias("hour"))
    busy = (slots.select(*slot, F.explode(hours_between("start", "end")).alias("hour")).join(held, "hour")
            .where((F.col("from") < F.col("end")) & (F.col("start") < F.col("to"))).select(*slot, "instructor_id").distinct())

    days = F.array_distinct(F.transform("available_days", lambda day: F.lower(F.trim(day))))
    # One ranking per weekday: narrow rows, one for each instructor.
    ranked = (working.select("instructor_id", "rating", F.explode(days).alias("day"))
              .withColumn("position", F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rating"), "instructor_id"))).drop("rating"))
    reach = F.lit(k) + F.coalesce("n", F.lit(0)).cast("int")
    free = (slots.join(busy.groupBy(*slot).agg(F.count(F.lit(1)).alias("n")), slot, "left")
            .select(*slot, "day", F.explode(F.sequence(F.lit(1), reach)).alias("position"))
            .join(ranked, ["day", "position"]).join(busy, [*slot, "instructor_id"], "left_anti")
            .withColumn("place", F.row_number().over(Window.partitionBy(*slot).orderBy("position"))).where(F.col("place") <= k))
    return (open_classes.join(free.select(*slot, "place", "instructor_id"), slot, "left")
            .select("class_id", F.coalesce("place", F.lit(0)).alias("place"), "instructor_id"))


# As of 2026-01-05, three suggestions a class.
COVER_SUGGESTIONS_SQL = r"""
WITH c AS (SELECT id, instructor_id, status, class_date, class_date + class_time::TIME AS s,
                  class_date + class_time::TIME + to_minutes(coalesce(duration_minutes, 60)) AS e
           FROM classes WHERE status IS DISTINCT FROM 'cancelled' AND coalesce(duration_minutes, 60) > 0
             AND regexp_full_match(class_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')),
     w AS (SELECT i.id, coalesce(rating, 0) AS rating, available_days
           FROM instructors i JOIN users u ON u.id = i.user_id AND u.is_active AND u.role = 'INSTRUCTOR'),
     d AS (SELECT DISTINCT id, rating, lower(trim(day)) AS day FROM (SELECT id, rating, unnest(available_days) AS day FROM w)),
     x AS (SELECT * FROM c WHERE status = 'scheduled' AND class_date >= DATE '2026-01-05' AND instructor_id NOT IN (SELECT id FROM w)),
     b AS (SELECT DISTINCT x.id AS class_id, c.instructor_id FROM x JOIN c ON c.s < x.e AND x.s < c.e),
     f AS (SELECT x.id AS class_id, d.id AS instructor_id, row_number() OVER (PARTITION BY x.id ORDER BY rating DESC, d.id) AS place
           FROM x JOIN d ON d.day = lower(strftime(x.class_date, '%a'))
           WHERE (x.id, d.id) NOT IN (SELECT (class_id, instructor_id) FROM b))
SELECT x.id AS class_id, CAST(coalesce(place, 0) AS INTEGER) AS place, f.instructor_id
FROM x LEFT JOIN f ON f.class_id = x.id AND place <= 3
"""
