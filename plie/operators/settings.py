"""Academy settings: the key/value map and the academic year it defines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plie.operators.enrolment import ChangeResult
from plie.operators.ordering import order_struct
from plie.sources.requests import actor_label, distinct_requests
from plie.sources.snapshot import Tables

# Seeded academic-year settings (key, value).
DEFAULT_SETTINGS = (("academic_year_start", "2025-09-01"), ("academic_year_end", "2026-08-31"))
YEAR_KEYS = ("academic_year_start", "academic_year_end")


def settings_table(t: Tables) -> DataFrame:
    """Stored ``app_settings`` rows, or the seeded defaults when the snapshot has none.

    Seeding inserts only absent keys, never overwriting a stored value.
    """
    seeds = t.spark.createDataFrame(list(DEFAULT_SETTINGS), "key string, value string")
    stored = t["app_settings"]
    return stored.unionByName(seeds.join(stored.select("key"), "key", "left_anti"))


def settings_map(settings: DataFrame) -> DataFrame:
    """Folds key/value rows into one ``map<string,string>`` row (keys are few and bounded)."""
    return settings.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("key", "value"))))
                        .alias("settings"))


def academic_year(settings: DataFrame, as_of: dt.date) -> DataFrame:
    """Start and end of the academic year; a missing or empty value falls back to
    1 January and 31 December of the ``as_of`` year."""
    m = F.col("settings")
    start = F.coalesce(F.nullif(m["academic_year_start"], F.lit("")), F.lit(f"{as_of.year}-01-01"))
    end = F.coalesce(F.nullif(m["academic_year_end"], F.lit("")), F.lit(f"{as_of.year}-12-31"))
    return settings_map(settings).select("settings", start.alias("academic_year_start"),
                                         end.alias("academic_year_end"))


def upsert_settings(settings: DataFrame, updates: DataFrame) -> DataFrame:
    """Applies ``updates`` (key, value, o) to ``settings``: the last update per key wins."""
    last = updates.groupBy("key").agg(F.max_by("value", "o").alias("_new"))
    return (settings.join(last, "key", "full_outer")
            .select("key", F.coalesce("_new", "value").alias("value")))


def settings_requests(t: Tables, as_of: dt.date = dt.date(2026, 1, 5)) -> ChangeResult:
    """Fold academic-year setting requests from active admins into the settings.

    The key must be one of the two academic-year keys; a null or empty value
    is ignored; otherwise it replaces the value as given.
    """
    reqs = distinct_requests(t, ["set_setting"], ["request_id", "ts", "kind", "user_id",
                                                  F.col("form.setting_key").alias("key"),
                                                  F.col("form.setting_value").alias("value")])
    r = actor_label(reqs, t, roles=["ADMIN"])
    decision = (F.when(F.col("actor_label") != "allowed", F.col("actor_label"))
                .when(~F.coalesce(F.col("key").isin(*YEAR_KEYS), F.lit(False)), "unknown_key")
                .when(F.col("value").isNull() | (F.col("value") == ""), "ignored")
                .otherwise("applied"))
    decided = r.withColumn("decision", decision)
    updates = decided.where(F.col("decision") == "applied").select("key", "value",
                                                                   order_struct().alias("o"))
    new_settings = upsert_settings(settings_table(t), updates)
    return ChangeResult(decided.select("request_id", "key", "decision"),
                        {"app_settings": new_settings, "academic_year": academic_year(new_settings, as_of)})
