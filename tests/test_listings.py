import pytest
from pyspark.sql import functions as F

from plie.operators import listings, ordering
from plie.sources.snapshot import Tables
from tests.conftest import duck_rows, rows_of

CASES = [
    ("user_directory", listings.USER_DIRECTORY_SQL, ["id"]),
    ("visible_classes", listings.VISIBLE_CLASSES_SQL, ["viewer_user_id", "class_id"]),
    ("upcoming_classes", listings.UPCOMING_CLASSES_SQL, ["student_id", "class_id"]),
    ("class_rosters", listings.CLASS_ROSTERS_SQL, ["class_id", "student_id"]),
    ("active_instructors", listings.ACTIVE_INSTRUCTORS_SQL, ["instructor_id"]),
    ("active_students", listings.ACTIVE_STUDENTS_SQL, ["student_id"]),
    ("active_groups", listings.ACTIVE_GROUPS_SQL, ["id"]),
    ("group_summary", listings.GROUP_SUMMARY_SQL, ["id"]),
    ("class_attendance", listings.CLASS_ATTENDANCE_SQL, ["id"]),
    ("student_attendance_history", listings.STUDENT_ATTENDANCE_HISTORY_SQL, ["id"]),
    ("tag_status", listings.TAG_STATUS_SQL, ["class_id"]),
    ("monthly_class_log", listings.MONTHLY_CLASS_LOG_SQL, ["class_id"]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_listing_matches_sql(spark, sf001, duck, name, sql, key):
    df = getattr(listings, name)(Tables(spark, sf001))
    got = rows_of(df, key)
    assert len(got) > 0
    assert got == duck_rows(duck, sql, df.columns, key)


def test_group_details_members_sorted_and_never_null(spark, sf001):
    df = listings.group_details(Tables(spark, sf001))
    rows = df.collect()
    assert len(rows) == Tables(spark, sf001)["dance_groups"].count()
    for r in rows:
        assert r.members is not None
        keys = [((m.name is None, m.name), m.student_id) for m in r.members]
        assert keys == sorted(keys)


def test_user_profiles_roles(spark, sf001):
    df = listings.user_profiles(Tables(spark, sf001))
    bad = df.where(((F.col("role") == "STUDENT") != F.col("student_data").isNotNull())
                   | ((F.col("role") == "INSTRUCTOR") != F.col("instructor_data").isNotNull()))
    assert bad.count() == 0
    assert df.count() == df.select("id").distinct().count()


def test_admin_class_list_one_row_per_class(spark, sf001):
    t = Tables(spark, sf001)
    df = listings.admin_class_list(t)
    assert df.count() == t["classes"].count() == df.select("id").distinct().count()
    marked = t["attendance"].select("class_id").distinct().count()
    assert df.where("attendance_marked").count() <= marked


def test_email_availability_statuses(spark, sf001):
    df = listings.email_availability(Tables(spark, sf001))
    statuses = {r.status for r in df.select("status").distinct().collect()}
    assert statuses <= {"invalid", "taken", "available"}
    assert df.where("status = 'invalid' and normalized is not null").count() == 0
    assert df.where("email like ' %'").where("status != 'invalid'").count() == 0


@pytest.mark.parametrize("sizes", [(0, 3), (1, 50), (50, 1), (37, 41), (300, 7)])
def test_a_product_in_blocks_has_every_pair_once(spark, monkeypatch, sizes):
    monkeypatch.setattr(ordering, "PRODUCT_ROWS", 100)
    left, right = spark.range(sizes[0]).toDF("a"), spark.range(sizes[1]).toDF("b")
    got = sorted(map(tuple, ordering.spread_product(left, right).collect()))
    assert got == [(a, b) for a in range(sizes[0]) for b in range(sizes[1])]


def test_a_product_of_small_sides_goes_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "PRODUCT_ROWS", 100)
    pairs = ordering.spread_product(spark.range(300).toDF("a"), spark.range(7).toDF("b"))
    assert pairs.rdd.getNumPartitions() == 21
