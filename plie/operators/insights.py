"""Operational insights built from the stored facts.

* ``instructor_punctuality``: per instructor and month, how clock-ins fall
  against the class start (academy wall-clock time) and the 15-minute window
  the clock-in rule allows.
* ``class_fill_rates``: per class, active enrolments against seats, flagging
  classes over capacity (the seat counter is not a recount).
* ``monthly_revenue``: per payment month, payment counts and totals by status.
* ``retention_cohorts``: by month of first attended class, the share of students still coming.
* ``schedule_conflicts``: double bookings of instructors and students.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import CLOCK_TIME, local_start_utc, month_year, pct_hundredths
from plie.operators.clock import WINDOW_US, micros_between
from plie.sources.snapshot import Tables


def instructor_punctuality(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Per instructor and month: clock-ins on their own classes, how many fell early, on time
    or late against the 15-minute window, and approximate median and 90th-percentile
    minutes from the start (negative is early). The percentiles are mergeable
    summaries (``percentile_approx``), so a busy instructor needs no single task."""
    classes = t["classes"].select(F.col("id").alias("class_id"), "instructor_id",
                                  month_year("class_date").alias("month_year"),
                                  local_start_utc("class_date", "class_time").alias("start_utc"))
    tags = t["instructor_class_attendance"].select("class_id", "instructor_id", "tag_in_time")
    offset_us = micros_between(F.col("start_utc"), F.col("tag_in_time"))
    minutes = (offset_us / F.lit(60_000_000.0)).alias("minutes")
    rows = tags.join(classes, ["class_id", "instructor_id"]).select("instructor_id", "month_year",
                                                                     offset_us.alias("us"), minutes)
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return (rows.groupBy("instructor_id", "month_year")
            .agg(F.count(F.lit(1)).alias("clock_ins"),
                 F.count_if(F.col("us") < -WINDOW_US).alias("early"),
                 F.count_if(F.abs(F.col("us")) <= WINDOW_US).alias("on_time"),
                 F.count_if(F.col("us") > WINDOW_US).alias("late"),
                 q.alias("q"))
            .select("instructor_id", "month_year", "clock_ins", "early", "on_time", "late",
                    F.round(F.col("q")[0], 2).alias("median_minutes"),
                    F.round(F.col("q")[1], 2).alias("p90_minutes")))


def class_fill_rates(t: Tables) -> DataFrame:
    """Per class: active enrolments, seats, fill percentage (2 places) and an over-capacity flag."""
    active = (t["class_enrollments"].where(F.col("status") == "active")
              .groupBy("class_id").agg(F.count_distinct("student_id").alias("active_enrolments")))
    return (t["classes"].select(F.col("id").alias("class_id"), "instructor_id", "class_date", "status",
                                "max_students", "current_students")
            .join(active, "class_id", "left")
            .withColumn("active_enrolments", F.coalesce("active_enrolments", F.lit(0)))
            .select("class_id", "instructor_id", "class_date", "status", "max_students", "current_students",
                    "active_enrolments",
                    pct_hundredths("active_enrolments", "max_students", "decimal(12,2)", False)
                    .alias("fill_pct"),
                    (F.col("active_enrolments") > F.col("max_students")).alias("over_capacity")))


CLASS_FILL_RATES_SQL = """
WITH a AS (
  SELECT class_id, count(DISTINCT student_id) AS n FROM class_enrollments WHERE status = 'active' GROUP BY class_id
)
SELECT c.id AS class_id, c.instructor_id, c.class_date, c.status, c.max_students, c.current_students,
       coalesce(a.n, 0) AS active_enrolments,
       CAST(CASE WHEN c.max_students > 0
            THEN ((20000 * coalesce(a.n, 0) + c.max_students) // (2 * c.max_students)) / 100.0 END AS DECIMAL(12,2))
         AS fill_pct,
       coalesce(a.n, 0) > c.max_students AS over_capacity
FROM classes c LEFT JOIN a ON a.class_id = c.id
"""


def monthly_revenue(t: Tables) -> DataFrame:
    """Per payment month: counts and sums of completed, pending, failed and refunded payments.

    Re-sent copies of a payment (rows equal in id) count once; payments with no
    date fall under a null month.
    """
    p = t.payments().select(month_year("payment_date").alias("month_year"), "status", "amount")
    zero = F.lit(0).cast("decimal(20,2)")

    def total(status):
        return F.coalesce(F.sum(F.when(F.col("status") == status, F.col("amount"))), zero).cast("decimal(20,2)")

    return (p.groupBy("month_year")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_if(F.col("status") == "completed").alias("completed"),
                 total("completed").alias("completed_amount"),
                 total("pending").alias("pending_amount"),
                 total("failed").alias("failed_amount"),
                 total("refunded").alias("refunded_amount"),
                 F.count_if(F.col("amount") <= 0).alias("non_positive_amounts")))


MONTHLY_REVENUE_SQL = """
SELECT strftime(payment_date, '%Y-%m') AS month_year, count(*) AS payments,
       count(*) FILTER (WHERE status = 'completed') AS completed,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS DECIMAL(20,2)) AS completed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0) AS DECIMAL(20,2)) AS pending_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'failed'), 0) AS DECIMAL(20,2)) AS failed_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(20,2)) AS refunded_amount,
       count(*) FILTER (WHERE amount <= 0) AS non_positive_amounts
FROM (SELECT DISTINCT ON (id) * FROM payments)
GROUP BY strftime(payment_date, '%Y-%m')
"""


def retention_cohorts(t: Tables) -> DataFrame:
    """Per month of first attended class and month since: how many of its students attended, and their share.

    Only present marks of stored classes count. Months in which none of the cohort came have no row.
    """
    month = (F.year("class_date") * 12 + F.month("class_date") - 1).alias("month")
    dates = t["classes"].select(F.col("id").alias("class_id"), month)
    visits = t["attendance"].where("is_present").join(dates, "class_id").select("student_id", "month").distinct()
    cohorts = visits.groupBy("student_id").agg(F.min("month").alias("first"))
    active = (visits.join(cohorts, "student_id").groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_students")))
    sizes = cohorts.groupBy("first").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "first").select(
        month_year(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.pmod("first", F.lit(12)) + 1, F.lit(1))).alias("cohort_month"),
        "months_since", "cohort_size", "active_students", pct_hundredths("active_students", "cohort_size").alias("retention_pct"))


RETENTION_COHORTS_SQL = """
WITH visits AS (SELECT DISTINCT student_id, date_trunc('month', class_date)::DATE AS m
                FROM attendance a JOIN classes c ON c.id = a.class_id WHERE is_present),
     firsts AS (SELECT student_id, min(m) AS f FROM visits GROUP BY 1),
     sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY 1)
SELECT strftime(f, '%Y-%m') AS cohort_month, CAST(date_diff('month', f, m) AS INTEGER) AS months_since,
       any_value(n) AS cohort_size, count(*) AS active_students,
       CAST(floor((20000 * count(*) + any_value(n)) / (2 * any_value(n))) / 100 AS DECIMAL(5,2)) AS retention_pct
FROM visits JOIN firsts USING (student_id) JOIN sizes USING (f)
GROUP BY f, m
"""


def timed_classes(t: Tables) -> DataFrame:
    """class_id, instructor_id, class_date, status, start and end (seconds of local time) of the classes that take up time.

    Cancelled classes and those without a valid start, date or length are left out; a missing length is an hour.
    """
    time = F.split("class_time", ":")
    start = (F.unix_date("class_date").cast("long") * 86400 + time[0].cast("int") * 3600 + time[1].cast("int") * 60 + time[2].cast("int"))
    return (t["classes"].where(F.coalesce("status", F.lit("")) != "cancelled").where(F.col("class_time").rlike(CLOCK_TIME))
            .withColumn("minutes", F.coalesce("duration_minutes", F.lit(60)).cast("long")).where("minutes > 0 and class_date is not null")
            .select(F.col("id").alias("class_id"), "instructor_id", "class_date", "status", start.alias("start"), (start + F.col("minutes") * 60).alias("end")))


def hours_between(start: str, end: str) -> F.Column:
    """The hours that a span of seconds touches, numbered."""
    return F.sequence(F.expr(f"({start}) div 3600"), F.expr(f"({end} - 1) div 3600"))


def schedule_conflicts(t: Tables) -> DataFrame:
    """Overlapping classes that share an instructor or an actively enrolled student, with the seconds of overlap.

    Two classes meet only in the hour in which the later one starts, so a busy person's classes
    spread over many small groups, and each pair is found once.
    """
    classes = timed_classes(t)
    enrolled = t["class_enrollments"].where(F.col("status") == "active").select("class_id", "student_id").distinct()
    held = (classes.select(F.lit("instructor").alias("entity"), F.col("instructor_id").alias("entity_id"), "class_id", "start", "end")
            .unionByName(classes.join(enrolled, "class_id").select(F.lit("student").alias("entity"), F.col("student_id").alias("entity_id"),
                                                                   "class_id", "start", "end")))

    later = held.withColumn("hour", F.expr("start div 3600"))
    running = held.select("entity", "entity_id", F.explode(hours_between("start", "end")).alias("hour"),
                          F.col("class_id").alias("other"), F.col("start").alias("other_start"), F.col("end").alias("other_end"))
    before = (F.col("other_start") < F.col("start")) | ((F.col("other_start") == F.col("start")) & (F.col("other") < F.col("class_id")))
    return (later.join(running, ["entity", "entity_id", "hour"]).where(before & (F.col("start") < F.col("other_end")))
            .select("entity", "entity_id", F.least("class_id", "other").alias("class_id_a"), F.greatest("class_id", "other").alias("class_id_b"),
                    (F.least("end", "other_end") - F.col("start")).alias("overlap_seconds")))


SCHEDULE_CONFLICTS_SQL = r"""
WITH c AS (SELECT id, instructor_id, class_date + class_time::TIME AS s,
                  class_date + class_time::TIME + to_minutes(coalesce(duration_minutes, 60)) AS e
           FROM classes WHERE status IS DISTINCT FROM 'cancelled' AND coalesce(duration_minutes, 60) > 0
             AND regexp_full_match(class_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')),
     held AS (SELECT 'instructor' AS entity, instructor_id AS entity_id, id, s, e FROM c
              UNION SELECT 'student', student_id, c.id, s, e FROM c JOIN class_enrollments n ON n.class_id = c.id AND n.status = 'active')
SELECT entity, entity_id, a.id AS class_id_a, b.id AS class_id_b,
       CAST(epoch(least(a.e, b.e)) - epoch(greatest(a.s, b.s)) AS BIGINT) AS overlap_seconds
FROM held a JOIN held b USING (entity, entity_id)
WHERE a.id < b.id AND a.s < b.e AND b.s < a.e
"""
