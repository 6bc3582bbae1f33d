"""Listings and audits checked against plain-Python recomputations over real snapshots."""

import math
import re
from collections import defaultdict

import pytest

from plie.operators import listings, quality
from plie.sources.snapshot import Tables
from tests import models
from tests.conftest import data_dir

SNAPSHOTS = ["sf0.01", "odd"]
# ECMAScript whitespace characters, for str.strip.
STRIP = "\t\n\x0b\f\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"


def _plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_user_profiles(spark, snapshot):
    t = Tables(spark, data_dir(snapshot))
    studs, instrs = {}, {}
    for s in sorted(_plain(t["students"]), key=lambda r: r["id"], reverse=True):
        studs[s["user_id"]] = s
    for i in sorted(_plain(t["instructors"]), key=lambda r: r["id"], reverse=True):
        instrs[i["user_id"]] = i
    got = {r["id"]: r for r in _plain(listings.user_profiles(t))}
    for u in _plain(t["users"]):
        r = got[u["id"]]
        if u["role"] == "STUDENT":
            s = studs.get(u["id"], {})
            a, n = s.get("attended_classes") or 0, s.get("total_classes") or 0
            rate = 0 if n <= 0 else math.floor(a / n * 100 + 0.5)
            assert r["student_data"] == {"student_id": s.get("id", 0), "attended_classes": a, "total_classes": n,
                                         "attendance_rate": rate,
                                         "membership_status": s.get("membership_status") or "active"}
        else:
            assert r["student_data"] is None
        if u["role"] == "INSTRUCTOR":
            i = instrs.get(u["id"], {})
            d = r["instructor_data"]
            assert d["instructor_id"] == i.get("id", 0) and d["bio"] == (i.get("bio") or "")
            assert d["total_classes_taught"] == (i.get("total_classes_taught") or 0)
        else:
            assert r["instructor_data"] is None


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_authorize_requests(spark, snapshot):
    t = Tables(spark, data_dir(snapshot))
    users = {u["id"]: u for u in _plain(t["users"])}
    want = {}
    for r in _plain(t["requests"]):
        if r["kind"] in listings.OPEN_KINDS:
            label = "allowed"
        else:
            label = models.actor(users, r["user_id"], set(listings.REQUEST_POLICY.get(r["kind"], ()))) or "allowed"
        want[r["request_id"]] = label
    got = {r.request_id: r.label for r in listings.authorize_requests(t).collect()}
    assert got == want


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_email_availability(spark, snapshot):
    t = Tables(spark, data_dir(snapshot))
    stored = {u["email"] for u in _plain(t["users"])}
    # ECMAScript whitespace set, as the availability check sees it.
    ws = r"\t\n\x0b\f\r \u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff"
    shape = re.compile(rf"^[^{ws}@]+@[^{ws}@]+\.[^{ws}@]+\Z")
    want = {}
    for r in _plain(t["requests"].where("kind = 'signup'")):
        e = (r["form"] or {}).get("email")
        if e is None:
            continue
        if not shape.match(e):
            want[e] = (None, "invalid")
        else:
            n = e.lower().strip(STRIP)
            want[e] = (n, "taken" if n in stored else "available")
    got = {r.email: (r.normalized, r.status) for r in listings.email_availability(t).collect()}
    assert got == want
    assert {s for _, s in got.values()} >= {"invalid", "available"}


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_counter_drift(spark, snapshot):
    t = Tables(spark, data_dir(snapshot))
    enr, att, mem = _plain(t["class_enrollments"]), _plain(t["attendance"]), _plain(t["group_members"])
    tot, atd, seats, gm = defaultdict(set), defaultdict(set), defaultdict(int), defaultdict(set)
    for e in enr:
        seats[e["class_id"]] += 1
        if e["status"] == "active":
            tot[e["student_id"]].add(e["class_id"])
    for a in att:
        if a["is_present"] is True:
            atd[a["student_id"]].add(a["class_id"])
    for m in mem:
        if m["status"] == "active":
            gm[m["group_id"]].add(m["student_id"])
    want = set()
    for s in _plain(t["students"]):
        for name, col, rc in (("students.total_classes", "total_classes", len(tot[s["id"]])),
                              ("students.attended_classes", "attended_classes", len(atd[s["id"]]))):
            if (s[col] or 0) != rc:
                want.add((name, s["id"], s[col] or 0, rc))
    for c in _plain(t["classes"]):
        if (c["current_students"] or 0) != seats[c["id"]]:
            want.add(("classes.current_students", c["id"], c["current_students"] or 0, seats[c["id"]]))
    for g in _plain(t["dance_groups"]):
        if (g["current_students"] or 0) != len(gm[g["id"]]):
            want.add(("dance_groups.current_students", g["id"], g["current_students"] or 0, len(gm[g["id"]])))
    got = {tuple(r) for r in quality.counter_drift(t).collect()}
    assert got == want and len(got) > 0


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_account_deletions(spark, snapshot):
    from plie.operators import deletions
    t = Tables(spark, data_dir(snapshot))
    P = {n: _plain(t[n]) for n in ("users", "students", "instructors", "classes", "attendance",
                                   "class_enrollments", "group_members", "payments", "instructor_class_attendance",
                                   "announcements")}
    refs = ({r["marked_by"] for r in P["attendance"]} | {r["paid_by"] for r in P["payments"]}
            | {r["created_by"] for r in P["announcements"]})
    want = {}
    for u in P["users"]:
        if u["is_active"] is not False:
            continue
        if u["id"] in refs:
            want[u["id"]] = ("blocked", 0)
            continue
        gone = {("users", u["id"])}
        sids = {s["id"] for s in P["students"] if s["user_id"] == u["id"]}
        iids = {i["id"] for i in P["instructors"] if i["user_id"] == u["id"]}
        cids = {c["id"] for c in P["classes"] if c["instructor_id"] in iids}
        gone |= {("students", s) for s in sids} | {("instructors", i) for i in iids} | {("classes", c) for c in cids}
        for name in ("attendance", "class_enrollments", "group_members", "payments"):
            gone |= {(name, r["id"]) for r in P[name] if r["student_id"] in sids}
        for name in ("attendance", "class_enrollments", "instructor_class_attendance"):
            gone |= {(name, r["id"]) for r in P[name] if r["class_id"] in cids}
        gone |= {("instructor_class_attendance", r["id"]) for r in P["instructor_class_attendance"]
                 if r["instructor_id"] in iids}
        want[u["id"]] = ("deleted", len(gone))
    got = {r.user_id: (r.decision, r.rows_removed) for r in
           deletions.delete_accounts(t, t["users"].where("is_active = false")).decisions.collect()}
    assert got == want and {d for d, _ in want.values()} == {"blocked", "deleted"}


@pytest.mark.parametrize("snapshot", SNAPSHOTS)
def test_snapshot_rule_violations(spark, snapshot):
    from plie.sources.schemas import ENUMS, MAX_LENGTHS, NOT_NULL, SNAPSHOT_TABLES
    t = Tables(spark, data_dir(snapshot))
    email = re.compile(r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\Z", re.I)
    want = set()
    for name in SNAPSHOT_TABLES:
        for r in _plain(t[name]):
            def add(rule, col):
                want.add((name, r["id"], rule, col))
            for c in NOT_NULL[name]:
                if r[c] is None:
                    add("not_null", c)
            for (tab, c), allowed in ENUMS.items():
                if tab == name and r[c] is not None and r[c] not in allowed:
                    add("enum", c)
            for (tab, c), n in MAX_LENGTHS.items():
                if tab == name and r[c] is not None and len(r[c]) > n:
                    add("too_long", c)
            if name == "users" and r["email"] is not None and not email.match(r["email"]):
                add("email_format", "email")
            if name == "instructors" and r["rating"] is not None and not (0 <= r["rating"] <= 5):
                add("rating_range", "rating")
            if name == "classes" and r["duration_minutes"] is not None and not (1 <= r["duration_minutes"] <= 240):
                add("duration_range", "duration_minutes")
            if name == "payments" and r["amount"] is not None and r["amount"] <= 0:
                add("amount_positive", "amount")
            if name == "announcements" and r["price"] is not None and r["price"] < 0:
                add("price_nonnegative", "price")
    got = {tuple(r) for r in quality.snapshot_violations(t)[0].collect()}
    assert got == want and len(got) > 0
