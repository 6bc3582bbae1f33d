import pytest
from plie.operators import accounts, settings
from plie.sources.snapshot import Tables
from tests import models
from tests.conftest import data_dir


def _plain(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def _t(spark, snapshot):
    return Tables(spark, data_dir(snapshot))


def _users(t):
    return {u["id"]: u for u in _plain(t["users"])}


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_signups_match_sequential_model(spark, snapshot):
    t = _t(spark, snapshot)
    res = accounts.user_signups(t)
    got = {r.request_id: (list(r.errors), r.decision) for r in res.decisions.collect()}
    want = models.signups(_users(t), _plain(t["requests"].where("kind = 'signup'")))
    assert got == want
    assert {"accepted", "rejected", "email_taken"} <= {d for _, d in got.values()}
    users = res.tables["users"]
    assert users.count() == t["users"].count() + sum(d == "accepted" for _, d in got.values())
    assert users.select("id").distinct().count() == users.count()


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_admin_toggles_flip_once_per_request(spark, snapshot):
    t = _t(spark, snapshot)
    res = accounts.account_admin_requests(t)
    users = _users(t)
    reqs = models.dedupe_sorted(_plain(t["requests"].where("kind in ('toggle_active','set_pay_rate')")),
                                {"toggle_active", "set_pay_rate"})
    flags = {k: (v["is_active"] is True) for k, v in users.items()}
    rates = {i["id"]: i["pay_per_class"] for i in _plain(t["instructors"])}
    for r in reqs:
        if models.actor(users, r["user_id"], {"ADMIN"}) is not None:
            continue
        if r["kind"] == "toggle_active" and r["subject_user_id"] in flags:
            flags[r["subject_user_id"]] = not flags[r["subject_user_id"]]
        elif r["kind"] == "set_pay_rate" and r["instructor_id"] in rates and r["amount"] is not None \
                and r["amount"] >= 0:
            rates[r["instructor_id"]] = r["amount"]
    final = res.tables["final"].collect()
    got_flags = {r.entity_id: r.value_flag for r in final if r.entity == "user"}
    got_rates = {r.entity_id: r.value_rate for r in final if r.entity == "instructor"}
    toggled = {r["subject_user_id"] for r in reqs if r["kind"] == "toggle_active"
               and models.actor(users, r["user_id"], {"ADMIN"}) is None}
    assert all(got_flags[k] == flags[k] for k in flags if k in toggled)
    assert all(got_flags[k] == users[k]["is_active"] for k in flags if k not in toggled)
    assert got_rates == rates


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_settings_last_valid_value_wins(spark, snapshot):
    t = _t(spark, snapshot)
    row = settings.settings_requests(t).tables["academic_year"].collect()[0]
    users = _users(t)
    state = dict(settings.DEFAULT_SETTINGS)
    for r in models.dedupe_sorted(_plain(t["requests"].where("kind = 'set_setting'")), {"set_setting"}):
        f = r["form"] or {}
        if models.actor(users, r["user_id"], {"ADMIN"}) is None and f.get("setting_key") in state \
                and f.get("setting_value") not in (None, ""):
            state[f["setting_key"]] = f["setting_value"]
    assert dict(row.settings) == state
    assert row.academic_year_start == (state["academic_year_start"] or "2026-01-01")


@pytest.mark.parametrize("snapshot", ["sf0.01", "odd"])
def test_login_activity_takes_latest_attempts(spark, snapshot):
    t = _t(spark, snapshot)
    res = accounts.login_activity(t).tables["login_summary"]
    users = _users(t)
    by_email = {u["email"]: u for u in users.values()}
    last = {}
    for r in models.dedupe_sorted(_plain(t["requests"].where("kind = 'login'")), {"login"}):
        f = r["form"] or {}
        u = by_email.get(f.get("email"))
        if u is None or u["is_active"] is not True:
            continue
        key = "last_login" if f.get("outcome") == "ok" else "last_failed_login" \
            if f.get("outcome") == "bad_password" else None
        e = last.setdefault(u["id"], {"n": 0})
        e["n"] += 1
        if key:
            e[key] = max(e.get(key, r["ts"].replace(tzinfo=None)), r["ts"].replace(tzinfo=None))
    for r in res.collect():
        e = last.get(r.id, {"n": 0})
        assert r.attempts == e["n"]
        assert r.last_login == e.get("last_login", users[r.id]["last_login"])
        assert r.last_failed_login == e.get("last_failed_login", users[r.id]["last_failed_login"])
