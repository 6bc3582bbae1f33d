"""Cover, notices, payroll checks, personal data and key repair."""

import datetime as dt
from decimal import Decimal

import pytest

from plie.operators import cover, notifications, personal_data, quality, repairs
from plie.plans import jobs
from plie.sources.schemas import FOREIGN_KEYS, NOT_NULL, SCHEMAS, SNAPSHOT_TABLES
from plie.sources.snapshot import Tables
from tests.conftest import data_dir, duck_rows, rows_of


def table(spark, name, *rows):
    """A stored table of the given columns; all others are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in rows], SCHEMAS[name])


def test_cover_matches_sql(spark, sf001, duck):
    df = cover.cover_suggestions(Tables(spark, sf001), jobs.AS_OF)
    got = rows_of(df, ["class_id", "place"])
    assert got and got == duck_rows(duck, cover.COVER_SUGGESTIONS_SQL, df.columns, ["class_id", "place"])


def test_cover_skips_busy_instructors_and_reports_classes_without_any(spark):
    # 2026-01-05 is a Monday. Instructor 1 has left; 2 is the best, but teaches at 10; 3 and 4 tie.
    monday, tuesday = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    users = [dict(id=i, role="INSTRUCTOR", is_active=i != 1) for i in (1, 2, 3, 4)]
    people = [dict(id=1, user_id=1, available_days=["Mon"]), dict(id=2, user_id=2, rating=Decimal("5.00"), available_days=[" MON "]),
              dict(id=3, user_id=3, available_days=["mon", "Mon"]), dict(id=4, user_id=4, rating=Decimal("0.00"), available_days=["Mon"])]
    classes = [dict(id=10, instructor_id=1, class_date=monday, class_time="10:30:00", status="scheduled"),
               dict(id=11, instructor_id=2, class_date=monday, class_time="10:00:00", status=None),
               dict(id=12, instructor_id=1, class_date=monday, class_time="11:00:00", status="scheduled"),
               dict(id=13, instructor_id=1, class_date=tuesday, class_time="11:00:00", status="scheduled")]
    t = Tables(spark, None, {"users": table(spark, "users", *users), "instructors": table(spark, "instructors", *people), "classes": table(spark, "classes", *classes)})
    assert rows_of(cover.cover_suggestions(t, monday, 2), ["class_id", "place"]) == [(10, 1, 3), (10, 2, 4), (12, 1, 2), (12, 2, 3), (13, 0, None)]


def test_notices_match_sql(spark, sf001, duck):
    key = ["type", "user_id", "related_id"]
    df = notifications.notification_schedule(Tables(spark, sf001))
    assert df.where("title is null or message is null").isEmpty()
    df = df.drop("title", "message")
    assert rows_of(df, key) == duck_rows(duck, notifications.NOTIFICATION_SCHEDULE_SQL, df.columns, key)
    at = dt.datetime(2026, 2, 1)
    parts = notifications.notification_schedule(Tables(spark, sf001), end=at).count(), notifications.notification_schedule(Tables(spark, sf001), at).count()
    assert min(parts) > 0 and sum(parts) == df.count()


def test_fully_listed_payroll_lines_add_up(spark, sf01):
    found = jobs.payroll_exceptions(spark, sf01).collect()
    lines = {(r.instructor_id, r.month_year): r for r in jobs.payroll_run(spark, sf01).collect()}
    assert found and len({r.class_id for r in found}) == len(found)
    for key, line in lines.items():
        own = [r.amount for r in found if (r.instructor_id, r.month_year) == key]
        assert len(own) < line.total_classes or line.total_amount is None or sum(own) == line.total_amount


def test_each_stored_row_is_in_its_owners_document(spark, sf001):
    t = Tables(spark, sf001)
    documents = {r.user_id: r for r in personal_data.personal_data(t).collect()}
    assert len(documents) == t["users"].count()
    owner = {"student_id": {r.id: r.user_id for r in t["students"].collect()}, "instructor_id": {r.id: r.user_id for r in t["instructors"].collect()}}
    classes = {r.id: r for r in t["classes"].collect()}
    sources = {"memberships": "group_members", "enrolments": "class_enrollments", "marks": "attendance", "payments": "payments",
               "clock_rows": "instructor_class_attendance"}
    for name, source in sources.items():
        key, want = "instructor_id" if name == "clock_rows" else "student_id", {}
        for row in t[source].collect():
            want.setdefault(owner[key].get(row[key]), {})[row.id] = row
        for user_id, document in documents.items():
            rows = want.get(user_id, {})
            assert [r.id for r in document[name]] == sorted(rows)
            for r in document[name]:
                for field, value in r.asDict().items():
                    stored = classes.get(r.class_id) if field in ("class_name", "class_date") else rows[r.id]
                    assert value == (stored and stored[field])


def repairs_one_by_one(t):
    """Removes and clears rows until nothing changes."""
    rows = {name: {r.id: r.asDict() for r in t[name].collect()} for name in SNAPSHOT_TABLES}
    alive = {name: set(found) for name, found in rows.items()}
    required = [k for k in FOREIGN_KEYS if k[1] in NOT_NULL[k[0]]]
    size = None
    while size != (size := sum(map(len, alive.values()))):
        for child, column, parent in required:
            alive[child] = {i for i in alive[child] if rows[child][i][column] is None or rows[child][i][column] in alive[parent]}
    out = set()
    for child, column, parent in FOREIGN_KEYS:
        needed = (child, column, parent) in required
        out |= {(child, i, column, r[column], "removed" if needed else "cleared") for i, r in rows[child].items()
                if r[column] is not None and r[column] not in alive[parent] and (i not in alive[child]) == needed}
    return out, alive


def with_gaps(spark, folder):
    """The stored tables without a part of the accounts and groups."""
    t = Tables(spark, data_dir(folder))
    return t.replace(users=t["users"].where("id % 9 != 4"), dance_groups=t["dance_groups"].where("id % 5 != 2"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repairs_match_a_search_row_by_row(spark, folder):
    t = with_gaps(spark, folder)
    changes = repairs.orphan_repairs(t)
    want, alive = repairs_one_by_one(t)
    got = [tuple(r) for r in changes.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {(c[0], c[4]) for c in want} >= {("class_enrollments", "removed"), ("classes", "cleared"), ("attendance", "cleared")}
    repaired, removed = repairs.repaired_tables(t, changes)
    for name in SNAPSHOT_TABLES:
        assert {r.id for r in repaired[name].select("id").collect()} == alive[name]
        assert repaired[name].count() + removed[name].count() == t[name].count()
    again = Tables(spark, None, repaired)
    assert quality.orphan_keys(again).isEmpty() and repairs.orphan_repairs(again).isEmpty()


def test_repaired_version_is_written_with_what_was_removed(spark, tmp_path):
    target = str(tmp_path / "repaired")
    changes = jobs.orphan_repair(spark, data_dir("odd"), target)
    removed = {r.row_id for r in changes.where("table_name = 'payments' and change = 'removed'").collect()}
    assert removed == {r.id for r in spark.read.parquet(f"{target}/_quarantined_rows/payments.parquet").collect()}
    assert repairs.orphan_repairs(Tables(spark, target)).isEmpty()
