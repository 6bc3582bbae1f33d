"""Notices to send: reminders of coming classes and of payments that fall due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import CLOCK_TIME, local_start_utc
from plie.sources.snapshot import Tables

PAYMENT_DAYS = 30


def notification_schedule(t: Tables, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """One unread notice per account and class or payment: user_id, type, related_type, related_id, notify_at (UTC), title, message.

    Students with an active enrolment in a scheduled class hear of it 24 hours before its start. A pending payment
    falls due 30 days after its date, or after the day it was entered. ``start`` (inclusive) and ``end`` (exclusive)
    select by notify_at. Students without a profile or an account get nothing; inactive accounts do.
    """
    accounts = (t["students"].select(F.col("id").alias("student_id"), "user_id")
                .join(t["users"].select(F.col("id").alias("user_id")), "user_id", "left_semi"))
    classes = (t["classes"].where((F.col("status") == "scheduled") & F.col("class_time").rlike(CLOCK_TIME) & F.col("class_date").isNotNull())
               .select(F.col("id").alias("related_id"), (local_start_utc("class_date", "class_time") - F.expr("INTERVAL '24' HOUR")).alias("notify_at"),
                       F.concat(F.lit("Your class "), "class_name").alias("title"),
                       F.format_string("It starts on %s at %s.", F.col("class_date").cast("string"), F.substring("class_time", 1, 5)).alias("message")))
    enrolled = t["class_enrollments"].where("status = 'active'").select(F.col("class_id").alias("related_id"), "student_id")
    due = F.date_add(F.coalesce("payment_date", F.to_date("created_at")), PAYMENT_DAYS)
    payments = (t.payments().where("status = 'pending'")
                .select("student_id", F.col("id").alias("related_id"), due.cast("timestamp_ntz").alias("notify_at"), F.lit("Payment due").alias("title"),
                        F.format_string("Your payment of %s falls due on %s.", F.col("amount").cast("string"), due.cast("string")).alias("message")))

    def notices(rows: DataFrame, kind: str, about: str) -> DataFrame:
        return rows.join(accounts, "student_id").select("user_id", F.lit(kind).alias("type"), F.lit(about).alias("related_type"), "related_id",
                                                        "notify_at", F.coalesce("title", F.lit("Your class")).alias("title"), "message")

    found = notices(enrolled.join(classes, "related_id"), "attendance", "class").unionByName(notices(payments, "payment", "payment"))
    found = found.where(F.col("notify_at").isNotNull())
    if start is not None:
        found = found.where(F.col("notify_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        found = found.where(F.col("notify_at") < F.lit(end).cast("timestamp_ntz"))
    return found.dropDuplicates(["user_id", "type", "related_id"])


NOTIFICATION_SCHEDULE_SQL = r"""
WITH a AS (SELECT s.id AS student_id, s.user_id FROM students s JOIN users u ON u.id = s.user_id),
     c AS (SELECT id, (class_date + class_time::TIME) AT TIME ZONE 'Europe/Dublin' AT TIME ZONE 'UTC' - INTERVAL 24 HOUR AS notify_at
           FROM classes WHERE status = 'scheduled' AND regexp_full_match(class_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
SELECT DISTINCT user_id, 'attendance' AS type, 'class' AS related_type, c.id AS related_id, notify_at
FROM c JOIN class_enrollments e ON e.class_id = c.id AND e.status = 'active' JOIN a USING (student_id)
UNION ALL
SELECT DISTINCT user_id, 'payment', 'payment', p.id, CAST(coalesce(payment_date, created_at::DATE) + 30 AS TIMESTAMP)
FROM payments p JOIN a USING (student_id) WHERE p.status = 'pending' AND coalesce(payment_date, created_at::DATE) IS NOT NULL
"""
