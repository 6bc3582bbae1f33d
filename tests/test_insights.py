import math

from plie.operators import insights
from plie.sources.snapshot import Tables
from tests import models
from tests.conftest import data_dir, duck_rows, rows_of


def test_fill_rates_match_sql(spark, sf001, duck):
    df = insights.class_fill_rates(Tables(spark, sf001))
    assert rows_of(df, ["class_id"]) == duck_rows(duck, insights.CLASS_FILL_RATES_SQL, df.columns, ["class_id"])


def test_punctuality_counts_match_brute_force(spark):
    t = Tables(spark, data_dir("sf0.01"))
    classes = {c.id: c for c in t["classes"].collect()}
    want = {}
    for x in t["instructor_class_attendance"].collect():
        c = classes.get(x.class_id)
        if c is None or c.instructor_id != x.instructor_id:
            continue
        us = models._us(x.tag_in_time - models._utc_start(c.class_date, c.class_time))
        k = (x.instructor_id, c.class_date.strftime("%Y-%m"))
        e = want.setdefault(k, [0, 0, 0, 0, []])
        e[0] += 1
        e[1 if us < -900_000_000 else 3 if us > 900_000_000 else 2] += 1
        e[4].append(us / 60_000_000)
    got = {(r.instructor_id, r.month_year): r for r in insights.instructor_punctuality(t).collect()}
    assert set(got) == set(want)
    for k, (n, early, on_time, late, mins) in want.items():
        r = got[k]
        assert (r.clock_ins, r.early, r.on_time, r.late) == (n, early, on_time, late)
        mins.sort()
        exact = mins[max(0, math.ceil(0.5 * n) - 1)]
        assert abs(r.median_minutes - exact) < 0.01 or r.median_minutes in [round(m, 2) for m in mins]


def test_monthly_revenue_matches_sql(spark, sf001, duck):
    df = insights.monthly_revenue(Tables(spark, sf001))
    assert rows_of(df, ["month_year"]) == duck_rows(duck, insights.MONTHLY_REVENUE_SQL, df.columns, ["month_year"])
