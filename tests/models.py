"""Brute-force, one-request-at-a-time models of the change batches.

They read plain Python rows and apply requests in (ts, request_id) order
with dictionaries, so they check the set-based Spark operators independently.
"""

from __future__ import annotations


def dedupe_sorted(requests, kinds):
    seen, out = set(), []
    for r in requests:
        if r["kind"] in kinds and r["request_id"] not in seen:
            seen.add(r["request_id"])
            out.append(r)
    return sorted(out, key=lambda r: (r["ts"], r["request_id"]))


def actor(users, uid, roles):
    u = users.get(uid) if uid is not None else None
    if u is None:
        return "unknown_user"
    if u["is_active"] is not True:
        return "inactive_user"
    if u["role"] not in roles:
        return "role_not_allowed"
    return None


def enrolment(users, classes, students, enrollments, requests):
    """Returns {request_id: decision}."""
    seats = {c["id"]: [c["current_students"], c["max_students"]] for c in classes}
    student_ids = {s["id"] for s in students}
    pair_status = {}
    for e in enrollments:
        k = (e["class_id"], e["student_id"])
        pair_status.setdefault(k, set()).add("active" if e["status"] == "active" else "other")
    out = {}
    for r in dedupe_sorted(requests, {"enrol"}):
        k = (r["class_id"], r["student_id"])
        d = actor(users, r["user_id"], {"ADMIN"})
        if d is None and r["class_id"] not in seats:
            d = "class_not_found"
        if d is None and r["student_id"] not in student_ids:
            d = "student_not_found"
        st = pair_status.get(k, set())
        if d is None and "active" in st:
            d = "already_enrolled"
        if d is None:
            cur, mx = seats[r["class_id"]]
            if cur is not None and mx is not None and cur >= mx:
                d = "full"
        if d is None and "other" in st:
            d = "duplicate_key"
        if d is None:
            d = "enrolled"
            pair_status.setdefault(k, set()).add("active")
            if seats[r["class_id"]][0] is not None:
                seats[r["class_id"]][0] += 1
        out[r["request_id"]] = d
    return out


def _utc_start(day, hhmmss, tz="Europe/Dublin"):
    import datetime as dt
    from zoneinfo import ZoneInfo
    h, m, s = (int(x) for x in hhmmss.split(":"))
    local = dt.datetime(day.year, day.month, day.day, h, m, s, tzinfo=ZoneInfo(tz))
    return local.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _us(delta):
    import datetime as dt
    return delta // dt.timedelta(microseconds=1)


def clock(users, instructors, classes, ica, requests):
    """Returns ({request_id: (decision, minutes_left)}, {(class, instructor): (tag_in, tag_out)})."""
    import math
    prof = {}
    for i in instructors:
        prof[i["user_id"]] = min(prof.get(i["user_id"], i["id"]), i["id"])
    cls = {c["id"]: {"assigned": c["instructor_id"], "status": c["status"],
                     "start": _utc_start(c["class_date"], c["class_time"])} for c in classes}
    rows = {}
    for x in sorted(ica, key=lambda x: x["id"]):
        k = (x["class_id"], x["instructor_id"])
        st = rows.setdefault(k, {"open": None, "closed": False, "open_id": None})
        if x["tag_out_time"] is None:
            st["open"], st["open_id"] = x["tag_in_time"], x["id"]
        else:
            st["closed"] = True
    final = {k: v.get("open") for k, v in rows.items()}
    out, new = {}, {}
    for r in dedupe_sorted(requests, {"tag_in", "tag_out"}):
        ts = r["ts"].replace(tzinfo=None)
        d = actor(users, r["user_id"], {"INSTRUCTOR"})
        iid = prof.get(r["user_id"])
        if d is None and iid is None:
            d = "no_profile"
        left = None
        if d is None:
            k = (r["class_id"], iid)
            st = rows.get(k, {"open": None, "closed": False})
            if r["kind"] == "tag_in":
                c = cls.get(r["class_id"])
                if c is None or c["assigned"] != iid:
                    d = "not_assigned"
                elif c["status"] in ("completed", "cancelled"):
                    d = "class_closed"
                elif abs(_us(ts - c["start"])) > 15 * 60 * 10**6:
                    d = "outside_window"
                elif st["open"] is not None:
                    d = "already_tagged_in"
                elif st["closed"]:
                    d = "duplicate_key"
                else:
                    d = "tagged_in"
                    rows[k] = {"open": ts, "closed": False}
                    new[k] = [ts, None]
                    if c["status"] == "scheduled":
                        c["status"] = "ongoing"
            else:
                if st["open"] is None:
                    d = "no_open_tag"
                else:
                    el = _us(ts - st["open"])
                    if el < 55 * 60 * 10**6:
                        d = "too_early"
                        left = math.ceil(55 - el / 60_000_000)
                    else:
                        d = "tagged_out"
                        if k in new:
                            new[k][1] = ts
                        else:
                            final[k] = ("closed", ts)
                        st["open"], st["closed"] = None, True
                        if r["class_id"] in cls:
                            cls[r["class_id"]]["status"] = "completed"
        out[r["request_id"]] = (d, left)
    return out, new, cls


def marks(users, instructors, classes, students, attendance, clock_rows, requests, gate=True):
    """Returns ({request_id: decision}, {(class, student): (is_present, check_in)}, {student: +n})."""
    prof = {}
    for i in instructors:
        prof[i["user_id"]] = min(prof.get(i["user_id"], i["id"]), i["id"])
    class_ids = {c["id"] for c in classes}
    student_ids = {s["id"] for s in students}
    state = {}
    for a in sorted(attendance, key=lambda a: a["id"]):
        state[(a["class_id"], a["student_id"])] = (a["is_present"], a["check_in_time"])
    out, inc = {}, {}
    for r in dedupe_sorted(requests, {"mark"}):
        ts = r["ts"].replace(tzinfo=None)
        d = actor(users, r["user_id"], {"INSTRUCTOR"})
        if d is None and gate and r["bulk"] is True:
            iid = prof.get(r["user_id"])
            ok = any(c["class_id"] == r["class_id"] and c["instructor_id"] == iid
                     and c["tag_in_time"] <= ts and (c["tag_out_time"] is None or c["tag_out_time"] > ts)
                     for c in clock_rows)
            if not ok:
                d = "not_tagged_in"
        if d is None and r["class_id"] not in class_ids:
            d = "class_not_found"
        if d is None and r["student_id"] not in student_ids:
            d = "student_not_found"
        if d is None:
            d = "marked"
            k = (r["class_id"], r["student_id"])
            before = state.get(k, (None, None))[0]
            if r["is_present"] is True and before is not True:
                inc[r["student_id"]] = inc.get(r["student_id"], 0) + 1
            state[k] = (r["is_present"], ts)
        out[r["request_id"]] = d
    return out, state, inc


def payroll(users, instructors, classes, requests):
    import re
    rate = {}
    for i in instructors:
        rate.setdefault(i["id"], i["pay_per_class"])
    counts = {}
    for c in classes:
        k = (c["instructor_id"], c["class_date"].strftime("%Y-%m"))
        counts[k] = counts.get(k, 0) + 1
    ledger, out = {}, {}
    for r in dedupe_sorted(requests, {"payroll_run", "payroll_paid", "set_pay_rate"}):
        if actor(users, r["user_id"], {"ADMIN"}) is not None:
            out[r["request_id"]] = "refused"
            continue
        if r["kind"] == "set_pay_rate":
            if r["instructor_id"] not in rate:
                out[r["request_id"]] = "not_found"
            elif r["amount"] is None or r["amount"] < 0:
                out[r["request_id"]] = "refused"
            else:
                rate[r["instructor_id"]] = r["amount"]
                out[r["request_id"]] = "applied"
        elif r["kind"] == "payroll_run":
            m = r["month_year"]
            if m is None or not re.fullmatch(r"\d{4}-\d{2}", m):
                out[r["request_id"]] = "invalid_month"
                continue
            out[r["request_id"]] = "applied"
            for (iid, month), n in counts.items():
                if month == m:
                    rt = rate.get(iid)
                    old = ledger.get((iid, m), {})
                    ledger[(iid, m)] = {"total_classes": n, "total_amount": None if rt is None else n * rt,
                                        "status": "pending", "paid_date": old.get("paid_date")}
        else:
            k = (r["instructor_id"], r["month_year"])
            if k in ledger:
                ledger[k]["status"] = "paid"
                ledger[k]["paid_date"] = r["ts"].date()
                out[r["request_id"]] = "applied"
            else:
                out[r["request_id"]] = "not_found"
    return out, ledger


def signups(users, requests):
    ws = "\t\n\x0b\f\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
    taken = {u["email"] for u in users.values()}
    out = {}
    for r in dedupe_sorted(requests, {"signup"}):
        f = r["form"] or {}
        role = f.get("role")
        role = "STUDENT" if role in (None, "") else role.upper()
        name = f.get("name")
        name = None if name is None else name.strip(ws)
        email = f.get("email")
        errs = []
        if name is None or len(name.encode("utf-16-le")) // 2 < 2:
            errs.append("name_too_short")
        if email is None or "@" not in email:
            errs.append("email_invalid")
        if role not in ("STUDENT", "INSTRUCTOR", "ADMIN"):
            errs.append("role_invalid")
        if errs:
            out[r["request_id"]] = (errs, "rejected")
            continue
        norm = email.lower().strip(ws)
        if norm in taken:
            out[r["request_id"]] = ([], "email_taken")
        else:
            taken.add(norm)
            out[r["request_id"]] = ([], "accepted")
    return out


def events(users, announcements, requests):
    ann = {a["id"]: a for a in announcements}
    regs, out = {}, {}
    for r in dedupe_sorted(requests, {"event_signup", "registration_complete"}):
        signup = r["kind"] == "event_signup"
        d = actor(users, r["user_id"], {"STUDENT", "INSTRUCTOR"} if signup else {"ADMIN"})
        if d is None and signup:
            a = ann.get(r["announcement_id"])
            k = (r["announcement_id"], r["user_id"])
            f = r["form"] or {}
            if a is None:
                d = "announcement_not_found"
            elif a["registration_enabled"] is not True:
                d = "registration_closed"
            elif k in regs:
                d = "already_registered"
            elif a["registration_type"] == "PAID" and any(
                    f.get(x) in (None, "") for x in ("transaction_id", "payment_date", "payment_time",
                                                     "payment_type")):
                d = "payment_details_missing"
            else:
                d = "registered"
                paid = a["registration_type"] == "PAID"
                regs[k] = {"role": users[r["user_id"]]["role"],
                           "payment_status": "PENDING" if paid else "COMPLETED",
                           "amount_paid": a["price"] if paid else 0}
        elif d is None:
            k = (r["announcement_id"], r["subject_user_id"])
            if k not in regs:
                d = "not_found"
            elif regs[k]["payment_status"] == "COMPLETED":
                d = "already_completed"
            else:
                d = "completed"
                regs[k]["payment_status"] = "COMPLETED"
        out[r["request_id"]] = d
    return out, regs


def group_membership(users, groups, students, members, classes, enrollments, requests):
    g = {x["id"]: [x["current_students"], x["max_students"]] for x in groups}
    sids = {s["id"] for s in students}
    state = {}
    for m in members:
        k = (m["group_id"], m["student_id"])
        if m["status"] == "active" or state.get(k) == "active":
            state[k] = "active"
        else:
            state[k] = "other"
    open_cls = {c["id"]: c["group_id"] for c in classes
                if c["status"] in ("scheduled", "ongoing") and c["group_id"] is not None}
    dup = {(open_cls[e["class_id"]], e["student_id"]) for e in enrollments
           if e["status"] != "active" and e["class_id"] in open_cls}
    out = {}
    for r in dedupe_sorted(requests, {"join_group", "leave_group"}):
        d = actor(users, r["user_id"], {"ADMIN", "INSTRUCTOR"})
        k = (r["group_id"], r["student_id"])
        if d is None and r["kind"] == "join_group":
            if r["group_id"] not in g:
                d = "group_not_found"
            elif r["student_id"] not in sids:
                d = "student_not_found"
            elif state.get(k) == "active":
                d = "already_member"
            elif g[r["group_id"]][0] is not None and g[r["group_id"]][1] is not None \
                    and g[r["group_id"]][0] >= g[r["group_id"]][1]:
                d = "full"
            elif state.get(k) == "other" or k in dup:
                d = "duplicate_key"
            else:
                d = "joined"
                state[k] = "active"
                if g[r["group_id"]][0] is not None:
                    g[r["group_id"]][0] += 1
        elif d is None:
            if state.get(k) != "active":
                d = "not_member"
            else:
                d = "left"
                state[k] = "other"
                if g[r["group_id"]][0] is not None:
                    g[r["group_id"]][0] -= 1
        out[r["request_id"]] = d
    return out, g
