"""Declared schemas, keys and rules of the academy's tables, as data.

Every table is read with one of these explicit ``StructType`` schemas, never
inferred. Timestamps without zone hold UTC wall-clock time; the request log's
``ts`` and ``received_at`` are instants. Money is ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
INSTANT = T.TimestampType()
MONEY = T.DecimalType(10, 2)
RATING = T.DecimalType(3, 2)
STRINGS = T.ArrayType(STR)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", LONG), ("name", STR), ("email", STR), ("role", STR), ("phone", STR),
        ("address", STR), ("is_active", BOOL), ("profile_complete", BOOL),
        ("last_login", TS), ("last_failed_login", TS), ("photo_url", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    "students": _schema(
        ("id", LONG), ("user_id", LONG), ("attended_classes", INT), ("total_classes", INT),
        ("membership_status", STR), ("emergency_contact", STR), ("medical_notes", STR),
        ("created_at", TS), ("updated_at", TS),
    ),
    "instructors": _schema(
        ("id", LONG), ("user_id", LONG), ("pay_per_class", MONEY), ("total_classes_taught", INT),
        ("rating", RATING), ("bio", STR), ("specialties", STRINGS), ("available_days", STRINGS),
        ("created_at", TS), ("updated_at", TS),
    ),
    "dance_groups": _schema(
        ("id", LONG), ("group_name", STR), ("description", STR), ("instructor_id", LONG),
        ("max_students", INT), ("current_students", INT), ("status", STR), ("schedule", STR),
        ("start_date", DATE), ("end_date", DATE), ("created_at", TS), ("updated_at", TS),
    ),
    "group_members": _schema(
        ("id", LONG), ("group_id", LONG), ("student_id", LONG), ("joined_date", DATE),
        ("status", STR), ("created_at", TS),
    ),
    "classes": _schema(
        ("id", LONG), ("class_name", STR), ("description", STR), ("instructor_id", LONG),
        ("class_date", DATE), ("class_time", STR), ("duration_minutes", INT), ("max_students", INT),
        ("current_students", INT), ("status", STR), ("location", STR), ("song_link", STR),
        ("notes", STR), ("group_id", LONG), ("created_at", TS), ("updated_at", TS),
    ),
    "class_enrollments": _schema(
        ("id", LONG), ("class_id", LONG), ("student_id", LONG), ("enrolled_at", TS), ("status", STR),
    ),
    "attendance": _schema(
        ("id", LONG), ("class_id", LONG), ("student_id", LONG), ("check_in_time", TS),
        ("is_present", BOOL), ("notes", STR), ("marked_by", LONG), ("created_at", TS),
    ),
    "instructor_class_attendance": _schema(
        ("id", LONG), ("instructor_id", LONG), ("class_id", LONG), ("tag_in_time", TS),
        ("tag_out_time", TS), ("created_at", TS),
    ),
    "payments": _schema(
        ("id", LONG), ("student_id", LONG), ("amount", MONEY), ("payment_date", DATE),
        ("payment_method", STR), ("status", STR), ("description", STR), ("invoice_number", STR),
        ("transaction_id", STR), ("paid_by", LONG), ("created_at", TS), ("updated_at", TS),
    ),
    "announcements": _schema(
        ("id", LONG), ("title", STR), ("description", STR), ("category", STR), ("media_type", STR),
        ("media_url", STR), ("image_storage", STR), ("registration_enabled", BOOL),
        ("registration_type", STR), ("price", MONEY), ("created_by", LONG), ("event_date", DATE),
        ("event_start_time", STR), ("created_at", TS), ("updated_at", TS),
    ),
    "requests": _schema(
        ("request_id", LONG), ("ts", INSTANT), ("received_at", INSTANT), ("kind", STR),
        ("user_id", LONG), ("subject_user_id", LONG), ("student_id", LONG), ("instructor_id", LONG),
        ("class_id", LONG), ("group_id", LONG), ("announcement_id", LONG), ("is_present", BOOL),
        ("bulk", BOOL), ("month_year", STR), ("amount", MONEY),
        ("form", _schema(
            ("name", STR), ("email", STR), ("role", STR), ("phone", STR), ("address", STR),
            ("outcome", STR), ("transaction_id", STR), ("payment_date", DATE), ("payment_time", STR),
            ("payment_type", STR), ("setting_key", STR), ("setting_value", STR),
        )),
    ),
    "edits": _schema(
        ("edit_id", LONG), ("ts", INSTANT), ("received_at", INSTANT), ("kind", STR), ("user_id", LONG),
        ("class_id", LONG), ("group_id", LONG), ("announcement_id", LONG), ("post_id", LONG), ("instructor_id", LONG),
        ("form", _schema(
            ("name", STR), ("email", STR), ("phone", STR), ("address", STR), ("bio", STR), ("title", STR),
            ("description", STR), ("media_url", STR), ("thumbnail_url", STR), ("category", STR), ("media_type", STR),
            ("registration_enabled", BOOL), ("registration_type", STR), ("price", MONEY), ("start_date", DATE),
            ("end_date", DATE), ("start_time", STR), ("duration_minutes", INT), ("max_students", INT),
            ("location", STR), ("schedule", STR), ("status", STR),
        )),
    ),
    # Tables the change batches create; the export carries none of them.
    "instructor_payments": _schema(
        ("id", LONG), ("instructor_id", LONG), ("month_year", STR), ("total_classes", INT),
        ("total_amount", MONEY), ("status", STR), ("paid_date", DATE), ("created_at", TS),
        ("updated_at", TS),
    ),
    "announcement_registrations": _schema(
        ("id", LONG), ("announcement_id", LONG), ("user_id", LONG), ("role", STR),
        ("payment_status", STR), ("amount_paid", MONEY), ("registered_at", INSTANT),
        ("transaction_id", STR), ("payment_date", DATE), ("payment_time", STR), ("payment_type", STR),
    ),
    "posts": _schema(
        ("id", LONG), ("title", STR), ("description", STR), ("video_url", STR),
        ("thumbnail_url", STR), ("created_by", LONG), ("created_at", TS), ("updated_at", TS),
    ),
    "uploads": _schema(
        ("file_id", LONG), ("path", STR), ("size_bytes", LONG), ("content_type", STR), ("uploaded_at", TS),
    ),
    "app_settings": _schema(("key", STR), ("value", STR)),
}

# Tables of the stored snapshot (the request log is read separately).
SNAPSHOT_TABLES = (
    "users", "students", "instructors", "dance_groups", "group_members", "classes",
    "class_enrollments", "attendance", "instructor_class_attendance", "payments", "announcements",
)

# Declared NOT NULL columns, per table.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "users": ("id", "name", "email", "role"),
    "students": ("id", "user_id"),
    "instructors": ("id", "user_id"),
    "dance_groups": ("id", "group_name"),
    "group_members": ("id", "group_id", "student_id"),
    "classes": ("id", "class_name", "instructor_id", "class_date", "class_time"),
    "class_enrollments": ("id", "class_id", "student_id"),
    "attendance": ("id", "class_id", "student_id"),
    "instructor_class_attendance": ("id", "instructor_id", "class_id", "tag_in_time"),
    "payments": ("id", "student_id", "amount"),
    "announcements": ("id", "title", "description", "category", "media_type", "media_url", "created_by"),
}

# Allowed values of enumerated columns: (table, column) -> values, case-sensitive.
ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("users", "role"): ("STUDENT", "INSTRUCTOR", "ADMIN"),
    ("students", "membership_status"): ("active", "inactive", "suspended"),
    ("classes", "status"): ("scheduled", "ongoing", "completed", "cancelled"),
    ("class_enrollments", "status"): ("active", "dropped", "completed"),
    ("group_members", "status"): ("active", "inactive", "removed"),
    ("dance_groups", "status"): ("active", "inactive", "full", "archived"),
    ("payments", "payment_method"): ("cash", "card", "online", "bank_transfer"),
    ("payments", "status"): ("pending", "completed", "failed", "refunded"),
    ("announcements", "category"): ("EVENTS", "WORKSHOPS", "PERFORMANCES"),
    ("announcements", "media_type"): ("IMAGE", "VIDEO"),
    ("announcements", "registration_type"): ("FREE", "PAID"),
}

# Maximum text lengths (VARCHAR(n)) checked on stored rows.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("users", "name"): 100,
    ("users", "email"): 100,
    ("classes", "class_name"): 100,
    ("announcements", "title"): 200,
}

# Stored email pattern of the users table (checked case-insensitively).
EMAIL_CHECK_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"

# Unique keys besides the primary key ``id``: table -> list of key column tuples.
UNIQUE_KEYS: dict[str, list[tuple[str, ...]]] = {
    "users": [("id",), ("email",)],
    "students": [("id",), ("user_id",)],
    "instructors": [("id",), ("user_id",)],
    "dance_groups": [("id",)],
    "group_members": [("id",), ("group_id", "student_id")],
    "classes": [("id",)],
    "class_enrollments": [("id",), ("class_id", "student_id")],
    "attendance": [("id",), ("class_id", "student_id")],
    "instructor_class_attendance": [("id",), ("class_id", "instructor_id")],
    "payments": [("id",), ("invoice_number",)],
    "announcements": [("id",)],
}

# Foreign keys among the stored tables: (child table, child column, parent table).
# Every parent column is the parent's ``id``.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("students", "user_id", "users"),
    ("instructors", "user_id", "users"),
    ("dance_groups", "instructor_id", "instructors"),
    ("group_members", "group_id", "dance_groups"),
    ("group_members", "student_id", "students"),
    ("classes", "instructor_id", "instructors"),
    ("classes", "group_id", "dance_groups"),
    ("class_enrollments", "class_id", "classes"),
    ("class_enrollments", "student_id", "students"),
    ("attendance", "class_id", "classes"),
    ("attendance", "student_id", "students"),
    ("attendance", "marked_by", "users"),
    ("instructor_class_attendance", "instructor_id", "instructors"),
    ("instructor_class_attendance", "class_id", "classes"),
    ("payments", "student_id", "students"),
    ("payments", "paid_by", "users"),
    ("announcements", "created_by", "users"),
)

# Tables whose rows carry an ``updated_at`` stamp refreshed on every update.
STAMPED_TABLES = (
    "users", "students", "instructors", "classes", "payments", "dance_groups",
    "announcements", "posts", "instructor_payments",
)
