"""Access to the raw request log and the actor checks every change shares.

Requests delivered twice carry the same ``request_id`` and are counted once.
Requests are applied in ``(ts, request_id)`` order, event time first, so a
request that arrives late still takes its place by ``ts``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plie.functions.columns import instant_to_utc
from plie.sources.snapshot import Tables


def distinct_requests(t: Tables, kinds: Iterable[str] | None = None,
                      columns: Sequence[str | Column] | None = None) -> DataFrame:
    """Requests of the given kinds, one row per ``request_id``, with ``ts_utc``.

    The kind filter and the projection to ``columns`` (names or expressions,
    such as one field of ``form``) sit below the de-duplication, so they reach
    the Parquet scan and only the needed fields are shuffled; copies of a
    request are identical, so projecting first keeps the same rows. ``ts_utc``
    is the event time as UTC wall-clock ``timestamp_ntz``.
    """
    r = t["requests"]
    if kinds is not None:
        r = r.where(F.col("kind").isin(list(kinds)))
    if columns is not None:
        wanted = [c for c in columns if not (isinstance(c, str) and c == "ts_utc")]
        names = {c for c in wanted if isinstance(c, str)}
        keys = [F.col(k) for k in ("request_id", "ts") if k not in names]
        r = r.select(*keys, *[F.col(c) if isinstance(c, str) else c for c in wanted])
    return r.dropDuplicates(["request_id"]).withColumn("ts_utc", instant_to_utc("ts"))


def active_then(reqs: DataFrame, activity: DataFrame | None, user: str, flag: str) -> DataFrame:
    """``reqs`` (with ts and request_id) with ``flag`` telling whether the account in ``user`` was active at the request, by ``Tables.activity``."""
    if activity is None:
        return reqs
    before = F.size(F.filter("_flips", lambda o: o < F.struct("ts", "request_id")))
    then = F.when(F.col("_flips").isNull(), F.col(flag)).otherwise(F.col("_stored") != (before % 2 == 1))
    switched = activity.select(F.col("user_id").alias(user), F.col("stored_active").alias("_stored"), F.col("flips").alias("_flips"))
    return reqs.join(switched, user, "left").withColumn(flag, then).drop("_stored", "_flips")


def actor_label(reqs: DataFrame, t: Tables, roles: Iterable[str] | None = None,
                policy: Mapping[str, Iterable[str]] | None = None,
                open_kinds: Iterable[str] = ()) -> DataFrame:
    """Adds ``actor_role`` and ``actor_label`` from the acting account (``user_id``).

    The label is, in order: 'unknown_user' (no such account), 'inactive_user'
    (``is_active`` not true), 'role_not_allowed', else 'allowed'. Allowed roles
    are ``roles`` for every request, or per kind from ``policy``; kinds in
    ``open_kinds`` need no actor and are always allowed. Accounts are judged
    as stored in the snapshot, or as they were then if ``t`` knows their activity.
    """
    users = t["users"].select(F.col("id").alias("user_id"), F.col("is_active").alias("actor_active"),
                              F.col("role").alias("actor_role"), F.lit(True).alias("_known"))
    joined = active_then(reqs.join(users, "user_id", "left"), t.activity, "user_id", "actor_active")
    if policy is not None:
        entries = []
        for kind, allowed in policy.items():
            entries += [F.lit(kind), F.array(*[F.lit(r) for r in allowed])]
        allowed_roles = F.create_map(*entries)[F.col("kind")]
    else:
        allowed_roles = F.array(*[F.lit(r) for r in (roles or ())])
    role_ok = F.coalesce(F.array_contains(allowed_roles, F.col("actor_role")), F.lit(False))
    label = (F.when(F.col("kind").isin(list(open_kinds)), "allowed")
             .when(F.col("_known").isNull(), "unknown_user")
             .when(~F.coalesce(F.col("actor_active"), F.lit(False)), "inactive_user")
             .when(~role_ok, "role_not_allowed")
             .otherwise("allowed"))
    return joined.withColumn("actor_label", label).drop("_known")
