"""Everything stored about a person, as one document per account.

Each table is grouped by account on its own before the join, so lists don't multiply each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.sources.snapshot import Tables

ACCOUNT = ("name", "email", "role", "phone", "address", "photo_url", "created_at", "last_login")
CLASS = ("class_id", "class_name", "class_date")


def personal_data(t: Tables) -> DataFrame:
    """One row per account: its stored columns, then lists of its profiles and of all rows that point at these.

    Lists are in ascending id order, and empty where there is nothing. A class that is missing leaves its name and
    date null. Copies of a payment count once.
    """
    students = t["students"].select(F.col("id").alias("student_id"), "user_id")
    instructors = t["instructors"].select(F.col("id").alias("instructor_id"), "user_id")
    classes = t["classes"].select(F.col("id").alias("class_id"), "class_name", "class_date")

    def of_student(rows: DataFrame) -> DataFrame:
        return rows.join(students, "student_id")

    def with_class(rows: DataFrame) -> DataFrame:
        return rows.join(classes, "class_id", "left")

    lists = {
        "student_profiles": (t["students"], ("membership_status", "emergency_contact", "medical_notes")),
        "instructor_profiles": (t["instructors"], ("pay_per_class", "rating", "bio")),
        "memberships": (of_student(t["group_members"]), ("group_id", "joined_date", "status")),
        "enrolments": (with_class(of_student(t["class_enrollments"])), (*CLASS, "enrolled_at", "status")),
        "marks": (with_class(of_student(t["attendance"])), (*CLASS, "is_present", "check_in_time", "notes")),
        "payments": (of_student(t.payments()), ("amount", "payment_date", "payment_method", "status", "invoice_number")),
        "clock_rows": (with_class(t["instructor_class_attendance"].join(instructors, "instructor_id")), (*CLASS, "tag_in_time", "tag_out_time")),
    }
    documents = t["users"].select(F.col("id").alias("user_id"), *ACCOUNT)
    for name, (rows, fields) in lists.items():
        grouped = rows.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("id", *fields))).alias(name))
        nothing = F.array().cast(grouped.schema[name].dataType)
        documents = documents.join(grouped, "user_id", "left").withColumn(name, F.coalesce(name, nothing))
    return documents
