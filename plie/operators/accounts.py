"""Account changes: sign-ups, login activity, admin toggles and pay rates, profile edits.

Every rule that depends on request order reduces to an aggregate over the
requests of one key (the first accepted sign-up per email, the parity of a
user's toggles, the last valid rate per instructor), so each batch is a few
map-side-combined aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import bool_true, instant_to_utc, new_id
from plie.functions.text import js_trim, normalized_email, utf16_length
from plie.operators.enrolment import ChangeResult
from plie.operators.ordering import order_struct
from plie.session import materialize
from plie.sources.requests import active_then, actor_label, distinct_requests
from plie.sources.snapshot import Tables

ROLES = ("STUDENT", "INSTRUCTOR", "ADMIN")
NEW_INSTRUCTOR_PAY = "30.00"


def user_signups(t: Tables) -> ChangeResult:
    """Validate and apply sign-up forms in order.

    The role is upper-cased (STUDENT when missing or blank). All errors are
    collected: name_too_short (under 2 characters after trimming),
    email_invalid (missing or without '@'), role_invalid. A clean form is
    'email_taken' when its lower-cased, trimmed email is stored or was
    accepted earlier; else 'accepted' (active only for ADMIN).
    """
    reqs = distinct_requests(t, ["signup"], ["request_id", "ts", "form"])
    raw_role = F.col("form.role")
    role = F.when(raw_role.isNull() | (raw_role == ""), F.lit("STUDENT")).otherwise(F.upper(raw_role))
    name = js_trim(F.col("form.name"))
    email = F.col("form.email")
    errors = F.array_compact(F.array(
        F.when(name.isNull() | (utf16_length(name) < 2), F.lit("name_too_short")),
        F.when(email.isNull() | ~email.contains("@"), F.lit("email_invalid")),
        F.when(~role.isin(*ROLES), F.lit("role_invalid"))))
    r = materialize(reqs.select("request_id", "ts", "ts_utc", errors.alias("errors"), name.alias("name"),
                                normalized_email(email).alias("email"), role.alias("role")))
    clean = r.where(F.size("errors") == 0)
    stored = t["users"].select(F.col("email")).distinct().withColumn("_stored", F.lit(True))
    first = (clean.join(stored, "email", "left_anti")
             .groupBy("email").agg(F.min(order_struct()).alias("o"))
             .select(F.col("o.request_id").alias("request_id"), F.lit(True).alias("_first")))
    decided = r.join(first, "request_id", "left")
    decision = (F.when(F.size("errors") > 0, "rejected")
                .when(F.coalesce("_first", F.lit(False)), "accepted").otherwise("email_taken"))
    accepted = decision == "accepted"
    decisions = decided.select(
        "request_id", "errors", decision.alias("decision"),
        F.when(accepted, F.col("name")).alias("name"), F.when(accepted, F.col("email")).alias("email"),
        F.when(accepted, F.col("role")).alias("role"),
        F.when(accepted, F.col("role") == "ADMIN").alias("is_active"), "ts_utc")

    new = decisions.where(F.col("decision") == "accepted")
    form = reqs.select("request_id", F.col("form.phone").alias("phone"),
                       F.col("form.address").alias("address"))
    users_new = (new.join(form, "request_id").select(
        new_id("users", "request_id").alias("id"), "name", "email", "role", "phone", "address",
        "is_active", F.lit(False).alias("profile_complete"),
        F.lit(None).cast("timestamp_ntz").alias("last_login"),
        F.lit(None).cast("timestamp_ntz").alias("last_failed_login"),
        F.lit(None).cast("string").alias("photo_url"),
        F.col("ts_utc").alias("created_at"), F.col("ts_utc").alias("updated_at")))
    students_new = users_new.where(F.col("role") == "STUDENT").select(
        new_id("students", "id").alias("id"), F.col("id").alias("user_id"),
        F.lit(0).alias("attended_classes"), F.lit(0).alias("total_classes"),
        F.lit("active").alias("membership_status"), F.lit(None).cast("string").alias("emergency_contact"),
        F.lit(None).cast("string").alias("medical_notes"), "created_at", "updated_at")
    instructors_new = users_new.where(F.col("role") == "INSTRUCTOR").select(
        new_id("instructors", "id").alias("id"), F.col("id").alias("user_id"),
        F.lit(NEW_INSTRUCTOR_PAY).cast("decimal(10,2)").alias("pay_per_class"),
        F.lit(0).alias("total_classes_taught"), F.lit(0).cast("decimal(3,2)").alias("rating"),
        F.lit(None).cast("string").alias("bio"), F.lit(None).cast("array<string>").alias("specialties"),
        F.lit(None).cast("array<string>").alias("available_days"), "created_at", "updated_at")
    return ChangeResult(decisions.drop("ts_utc"), {
        "users": t["users"].unionByName(users_new),
        "students": t["students"].unionByName(students_new),
        "instructors": t["instructors"].unionByName(instructors_new)})


def login_activity(t: Tables) -> ChangeResult:
    """Last successful and last failed login per account from the login attempts.

    An attempt matches the account whose stored email equals the typed one
    exactly; unmatched attempts and attempts on inactive accounts change nothing.
    """
    attempts = distinct_requests(t, ["login"], ["request_id", F.col("form.email").alias("email"),
                                                F.col("form.outcome").alias("outcome")])
    users = t["users"]
    matched = attempts.join(users.select("id", "email", bool_true("is_active").alias("_active"), "created_at"), "email", "left")
    if t.activity is not None:
        # In a run over the whole log, an account can't be used before it is made.
        made = F.coalesce(F.col("created_at") <= F.col("ts_utc"), F.lit(True))
        matched = active_then(matched.withColumns({c: F.when(made, F.col(c)) for c in ("id", "_active")}), t.activity, "id", "_active")
    decisions = (matched.groupBy("request_id").agg(F.max("_active").alias("_active"))
                 .select("request_id", F.when(F.col("_active").isNull(), "unknown_account")
                         .when(~F.col("_active"), "inactive_account").otherwise("applied").alias("decision")))
    per_user = (matched.where("_active").groupBy("id")
                .agg(F.max(F.when(F.col("outcome") == "ok", F.col("ts_utc"))).alias("ok_at"),
                     F.max(F.when(F.col("outcome") == "bad_password", F.col("ts_utc"))).alias("bad_at"),
                     F.count(F.lit(1)).alias("attempts")))
    joined = users.join(per_user, "id", "left")
    last_login = F.coalesce("ok_at", "last_login")
    last_failed = F.coalesce("bad_at", "last_failed_login")
    changed = F.col("ok_at").isNotNull() | F.col("bad_at").isNotNull()
    out_cols = [last_login.alias("last_login") if c == "last_login"
                else last_failed.alias("last_failed_login") if c == "last_failed_login"
                else F.when(changed, F.greatest(F.coalesce("ok_at", "bad_at"),
                                                F.coalesce("bad_at", "ok_at")))
                .otherwise(F.col("updated_at")).alias("updated_at") if c == "updated_at"
                else F.col(c) for c in users.columns]
    summary = joined.select("id", last_login.alias("last_login"), last_failed.alias("last_failed_login"),
                            F.coalesce("attempts", F.lit(0)).alias("attempts"))
    return ChangeResult(decisions, {"users": joined.select(*out_cols), "login_summary": summary})


def account_admin_requests(t: Tables) -> ChangeResult:
    """Admin toggles of ``is_active`` and instructor pay-rate changes.

    Only existing, active ADMIN actors count (judged on stored accounts). Each
    counted toggle of an existing user flips the flag once, so the result is
    the parity of the toggle count. A rate request with a null or negative
    amount, or for an unknown instructor, is refused; the last counted one
    sets the rate.
    """
    reqs = distinct_requests(t, ["toggle_active", "set_pay_rate"],
                             ["request_id", "ts", "kind", "user_id", "subject_user_id", "instructor_id", "amount"])
    r = actor_label(reqs, t, roles=["ADMIN"])
    users = t["users"].select(F.col("id").alias("subject_user_id"), F.lit(True).alias("_u"))
    instr = t["instructors"].select(F.col("id").alias("instructor_id"), F.lit(True).alias("_i")).distinct()
    r = r.join(users.distinct(), "subject_user_id", "left").join(instr, "instructor_id", "left")
    toggle = F.col("kind") == "toggle_active"
    decision = (F.when(F.col("actor_label") != "allowed", F.col("actor_label"))
                .when(toggle & F.col("_u").isNull(), "not_found")
                .when(toggle, "applied")
                .when(F.col("_i").isNull() | F.col("amount").isNull() | (F.col("amount") < 0), "refused")
                .otherwise("applied"))
    decided = materialize(r.withColumn("decision", decision))
    applied = decided.where(F.col("decision") == "applied")
    flips = (applied.where(toggle).groupBy("subject_user_id")
             .agg(F.count(F.lit(1)).alias("flips"), F.max("ts_utc").alias("at"))
             .withColumnRenamed("subject_user_id", "id"))
    rates = (applied.where(~toggle).groupBy("instructor_id")
             .agg(F.max_by("amount", order_struct()).alias("rate"), F.max("ts_utc").alias("at"))
             .withColumnRenamed("instructor_id", "id"))
    u = t["users"].join(flips, "id", "left")
    odd = F.pmod(F.col("flips"), F.lit(2)) == 1
    toggled = F.when(odd, ~bool_true("is_active")).otherwise(bool_true("is_active"))
    users_out = u.select(*[F.when(F.col("flips").isNotNull(), toggled).otherwise(F.col("is_active"))
                           .alias("is_active") if c == "is_active"
                           else F.when(F.col("flips").isNotNull(), F.col("at")).otherwise(F.col(c))
                           .alias(c) if c == "updated_at" else F.col(c) for c in t["users"].columns])
    i = t["instructors"].join(rates, "id", "left")
    instructors_out = i.select(*[F.coalesce("rate", "pay_per_class").alias(c) if c == "pay_per_class"
                                 else F.when(F.col("rate").isNotNull(), F.col("at")).otherwise(F.col(c))
                                 .alias(c) if c == "updated_at" else F.col(c)
                                 for c in t["instructors"].columns])
    final = (users_out.select(F.lit("user").alias("entity"), F.col("id").alias("entity_id"),
                              F.col("is_active").alias("value_flag"),
                              F.lit(None).cast("decimal(10,2)").alias("value_rate"))
             .unionByName(instructors_out.select(
                 F.lit("instructor").alias("entity"), F.col("id").alias("entity_id"),
                 F.lit(None).cast("boolean").alias("value_flag"),
                 F.col("pay_per_class").alias("value_rate"))))
    return ChangeResult(decided.select("request_id", "kind", "decision"),
                        {"users": users_out, "instructors": instructors_out, "final": final})


def profile_updates(t: Tables, edits: DataFrame) -> ChangeResult:
    """Apply profile edits: partial self-service forms and full admin forms.

    ``edits`` carries request_id, ts, user_id (the edited account), mode
    ('partial' or 'full'), name, email, phone, address, bio. In a partial
    edit a null field is left alone and '' clears phone or address;
    ``profile_complete`` turns true when name, phone and address all come;
    bio changes only for instructors. A full edit needs name and email, and clears phone
    and address unless they come. It is refused ('email_in_use') when another account holds the email
    or claimed it in an earlier edit. An empty name or email counts as not sent; a partial edit
    never changes the email. The last accepted edit per account and field wins.
    """
    users = t["users"]
    full = F.col("mode") == "full"
    edits = edits.withColumns({
        "name": F.nullif("name", F.lit("")), "email": F.when(full, F.nullif("email", F.lit(""))),
        **{c: F.when(full, F.coalesce(c, F.lit(""))).otherwise(F.col(c)) for c in ("phone", "address")}})
    e = edits.join(users.select(F.col("id").alias("user_id"), F.col("role").alias("_role"),
                                F.lit(True).alias("_known")), "user_id", "left")
    others = users.select(F.col("email").alias("_email"), F.col("id").alias("_holder"))
    clash = (e.where(F.col("mode") == "full").join(others, F.col("email") == F.col("_email"))
             .where(F.col("_holder") != F.col("user_id")).select("request_id").distinct()
             .withColumn("_clash", F.lit(True)))
    e = e.join(clash, "request_id", "left")
    first_claim = (e.where(full & F.col("_known") & F.col("_clash").isNull() & F.col("name").isNotNull() & F.col("email").isNotNull())
                   .groupBy("email").agg(F.min_by("user_id", order_struct()).alias("_claimant")))
    e = (e.join(first_claim, "email", "left")
         .withColumn("_clash", F.col("_clash") | (F.col("_claimant") != F.col("user_id")).eqNullSafe(True)))
    decision = (F.when(F.col("_known").isNull(), "not_found")
                .when(full & (F.col("name").isNull() | F.col("email").isNull()), "missing_fields")
                .when(full & F.coalesce("_clash", F.lit(False)), "email_in_use")
                .otherwise("updated"))
    e = e.withColumn("decision", decision)
    ok = e.where(F.col("decision") == "updated").withColumn("o", order_struct())
    is_partial = F.col("mode") == "partial"
    complete = is_partial & F.col("name").isNotNull() & F.col("phone").isNotNull() & F.col("address").isNotNull()

    def last(field, when=None):
        cond = F.col(field).isNotNull() if when is None else (F.col(field).isNotNull() & when)
        return F.max_by(F.when(cond, F.col(field)), F.when(cond, F.col("o"))).alias(field)

    per_user = (ok.groupBy("user_id").agg(
        last("name"), last("email"), last("phone"), last("address"),
        last("bio", F.col("_role") == "INSTRUCTOR"),
        F.max(complete).alias("_complete"), F.max("ts").alias("_at"))
        .withColumnRenamed("user_id", "id"))
    u = users.join(per_user.select("id", F.col("name").alias("_name"), F.col("email").alias("_email"),
                                   F.col("phone").alias("_phone"), F.col("address").alias("_address"),
                                   "_complete", "_at"), "id", "left")
    blank_to_null = {"phone": "_phone", "address": "_address"}
    out = []
    for c in users.columns:
        if c in ("name", "email"):
            out.append(F.coalesce(F.col("_" + c), F.col(c)).alias(c))
        elif c in blank_to_null:
            nv = F.col(blank_to_null[c])
            out.append(F.when(nv.isNull(), F.col(c)).when(nv == "", F.lit(None)).otherwise(nv).alias(c))
        elif c == "profile_complete":
            out.append((bool_true("_complete") | bool_true(c)).alias(c))
        elif c == "updated_at":
            out.append(F.coalesce(instant_to_utc("_at"), F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    instr = t["instructors"].join(per_user.select(F.col("id").alias("user_id"), F.col("bio").alias("_bio")),
                                  "user_id", "left")
    instr_out = instr.select(*[F.coalesce("_bio", "bio").alias("bio") if c == "bio" else F.col(c)
                               for c in t["instructors"].columns])
    return ChangeResult(e.select("request_id", "user_id", "mode", "decision"),
                        {"users": u.select(*out), "instructors": instr_out})
