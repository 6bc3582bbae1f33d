"""Jobs over the edit log: content, media and profile changes sent from the academy's forms.

An edit delivered twice counts once. Edits apply in ``(ts, edit_id)`` order. What an edit finds
(the photo it replaces, the value it changes) comes from a window over the edits of the same row,
so one row's history is the largest group that a task sorts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plie.functions.columns import CLOCK_TIME, instant_to_utc, new_id
from plie.operators import accounts, deletions, rows
from plie.operators.enrolment import ChangeResult, add_to_counter
from plie.operators.events import registrations
from plie.operators.media import UPLOAD_PREFIX
from plie.operators.ordering import order_struct
from plie.operators.quality import rule_checks
from plie.session import materialize
from plie.sources.schemas import SCHEMAS
from plie.sources.snapshot import Tables

# The form field that fills a column, per table, where the two differ in name.
FORM_FIELDS = {
    "classes": {"class_name": "title", "class_date": "start_date", "class_time": "start_time", "song_link": "media_url"},
    "dance_groups": {"group_name": "title"},
    "announcements": {"event_date": "start_date", "event_start_time": "start_time"},
    "posts": {"video_url": "media_url"},
}
# The column of an edit that names the row it changes.
ROW_KEYS = {"classes": "class_id", "dance_groups": "group_id", "announcements": "announcement_id", "posts": "post_id"}
EDIT_NAMES = {"classes": "class", "dance_groups": "group", "announcements": "announcement", "posts": "post"}


def edits_of(t: Tables, *kinds: str) -> DataFrame:
    """Distinct edits of the given kinds with ``ts_utc``, the actor's role and ``refusal``:
    'unknown_user', 'inactive_user' or null."""
    users = t["users"].select(F.col("id").alias("user_id"), F.col("is_active").alias("_active"),
                              F.col("role").alias("actor_role"), F.lit(True).alias("_known"))
    edits = t["edits"].where(F.col("kind").isin(*kinds)).drop("received_at").dropDuplicates(["edit_id"])
    refusal = (F.when(F.col("_known").isNull(), "unknown_user")
               .when(~F.coalesce("_active", F.lit(False)), "inactive_user"))
    return (edits.join(users, "user_id", "left").withColumn("ts_utc", instant_to_utc("ts"))
            .withColumn("refusal", refusal).drop("_active", "_known"))


def _role_refusal(*roles: str) -> Column:
    """The actor's refusal, which is 'role_not_allowed' for active accounts of other roles."""
    return F.coalesce("refusal", F.when(~F.coalesce(F.col("actor_role").isin(*roles), F.lit(False)), "role_not_allowed"))


def _ids(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(F.col("id").alias(key)).distinct().withColumn(flag, F.lit(True))


# Song links and photos -------------------------------------------------------

def media_updates(t: Tables) -> ChangeResult:
    """Song links set by instructors, and accounts' own photo uploads and removals.

    A null link clears the song link. A photo needs a link, and a removal needs a photo to remove.
    ``final`` has the last link of each touched class and account and its number of accepted edits;
    ``removed_files`` lists each photo that was replaced or removed and that no account shows now.
    """
    edits = edits_of(t, "song_link", "photo", "photo_removal").select(
        "edit_id", "ts", "kind", "user_id", "class_id", "actor_role", "refusal", F.col("form.media_url").alias("value"))
    songs = edits.where(F.col("kind") == "song_link").join(_ids(t["classes"], "class_id", "_class"), "class_id", "left")
    songs = songs.select("edit_id", "ts", F.lit("class").alias("entity"), F.col("class_id").alias("id"), "value",
                         F.lit(None).cast("string").alias("before"),
                         F.coalesce(_role_refusal("INSTRUCTOR"), F.when(F.col("_class").isNull(), "class_not_found"),
                                    F.lit("applied")).alias("decision"))

    photos = edits.where(F.col("kind") != "song_link")
    removal, no_link = F.col("kind") == "photo_removal", F.coalesce("value", F.lit("")) == ""
    refused = F.coalesce("refusal", F.when(~removal & no_link, "photo_missing"))
    stored = t["users"].select(F.col("id").alias("user_id"), F.nullif("photo_url", F.lit("")).alias("_stored"))
    in_order = Window.partitionBy("user_id").orderBy("ts", "edit_id")
    # After any removal, refused or not, the account has no photo.
    shown = (photos.where(refused.isNull()).withColumn("value", F.when(~removal, F.col("value")))
             .join(stored, "user_id", "left")
             .withColumn("before", F.when(F.row_number().over(in_order) == 1, F.col("_stored")).otherwise(F.lag("value").over(in_order)))
             .withColumn("decision", F.when(removal & F.col("before").isNull(), "no_photo").otherwise("applied")))
    columns = ["edit_id", "ts", F.lit("user").alias("entity"), F.col("user_id").alias("id"), "value", "before", "decision"]
    refused_photos = (photos.withColumn("decision", refused).where("decision is not null")
                      .withColumn("before", F.lit(None).cast("string")))
    decided = materialize(songs.unionByName(shown.select(*columns)).unionByName(refused_photos.select(*columns)))

    applied = decided.where(F.col("decision") == "applied").withColumnRenamed("edit_id", "request_id")
    final = applied.groupBy("entity", F.col("id").alias("entity_id")).agg(
        F.max_by(F.struct("value"), order_struct()).alias("_last"), F.count(F.lit(1)).alias("changes"))
    tables = {}
    for entity, table, column in (("class", "classes", "song_link"), ("user", "users", "photo_url")):
        tables |= rows.set_values(t, table, column, applied.where(F.col("entity") == entity)
                                  .select("request_id", "ts", "id", "value")).tables
    in_use = tables["users"].select(F.col("photo_url").alias("path")).where("path is not null")
    removed = applied.select(F.col("before").alias("path")).where("path is not null").distinct().join(in_use, "path", "left_anti")
    return ChangeResult(decided.select("edit_id", "decision"), tables | {
        "removed_files": removed,
        "final": final.select("entity", "entity_id", F.col("_last.value").alias("media_url"), "changes")})


# Deletions -------------------------------------------------------------------

def content_removals(t: Tables) -> ChangeResult:
    """Announcements and posts that admins delete, with the announcements' registrations.

    One decision per deleted row: its first deletion, how many registrations went with it, and the
    uploaded image to remove. Deleting a missing row changes nothing.
    """
    edits = edits_of(t, "announcement_delete", "post_delete").where(_role_refusal("ADMIN").isNull())

    def first_deletions(table: str) -> DataFrame:
        key = ROW_KEYS[table]
        return (edits.where(F.col("kind") == f"{EDIT_NAMES[table]}_delete").groupBy(F.col(key).alias("id"))
                .agg(F.min_by("edit_id", F.struct("ts", "edit_id")).alias("edit_id")))

    regs = materialize(registrations(t))
    counts = regs.groupBy(F.col("announcement_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    image = F.when(F.col("image_storage").startswith(UPLOAD_PREFIX), F.col("image_storage"))
    announcements = (t["announcements"].join(first_deletions("announcements"), "id").join(counts, "id", "left")
                     .select(F.lit("announcements").alias("table_name"), F.col("id").alias("row_id"), "edit_id",
                             F.coalesce("n", F.lit(0)).cast("long").alias("registrations_removed"), image.alias("file_path")))
    posts = (t["posts"].join(first_deletions("posts"), "id")
             .select(F.lit("posts").alias("table_name"), F.col("id").alias("row_id"), "edit_id",
                     F.lit(0).cast("long").alias("registrations_removed"), F.lit(None).cast("string").alias("file_path")))
    removed = materialize(announcements.unionByName(posts))
    gone = {name: removed.where(F.col("table_name") == name).select(F.col("row_id").alias("id")) for name in ("announcements", "posts")}
    return ChangeResult(removed, deletions.delete_announcements(t, gone["announcements"], regs).tables
                        | deletions.delete_posts(t, gone["posts"]).tables)


# New rows --------------------------------------------------------------------

def class_openings(t: Tables) -> ChangeResult:
    """Classes created from admins' forms, with the active members of each class's group enrolled.

    Every form is judged on the stored tables. A missing or zero duration becomes 60 minutes and a missing or zero
    capacity 20 seats; capacity does not limit the group's enrolments.
    """
    members = t["group_members"].where(F.col("status") == "active").select("group_id", "student_id").distinct()
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("_members"))
    edits = (edits_of(t, "class_new").join(_ids(t["instructors"], "instructor_id", "_instructor"), "instructor_id", "left")
             .join(_ids(t["dance_groups"], "group_id", "_group"), "group_id", "left").join(sizes, "group_id", "left")
             .withColumns({"duration_minutes": F.coalesce(F.nullif("form.duration_minutes", F.lit(0)), F.lit(60)),
                           "max_students": F.coalesce(F.nullif("form.max_students", F.lit(0)), F.lit(20))}))
    title, date, time = F.col("form.title"), F.col("form.start_date"), F.col("form.start_time")
    missing = (F.coalesce(title, F.lit("")) == "") | date.isNull() | (F.coalesce(time, F.lit("")) == "")
    broken = (F.col("_instructor").isNull() | (F.col("group_id").isNotNull() & F.col("_group").isNull())
              | (date < F.to_date("ts_utc")) | ~time.rlike(CLOCK_TIME) | ~F.col("duration_minutes").between(1, 240)
              | (F.length(title) > 100))
    decided = materialize(edits.withColumn("decision", F.coalesce(
        _role_refusal("ADMIN"), F.when(missing, "field_missing"), F.when(broken, "rule_broken"), F.lit("created"))))
    created = F.col("decision") == "created"
    decisions = decided.select("edit_id", "decision", *[F.when(created, F.col(c)).alias(c) for c in ("duration_minutes", "max_students")],
                               F.when(created, F.coalesce("_members", F.lit(0))).cast("long").alias("enrolled_students"))

    highest = t["classes"].agg(F.max("id")).first()[0] or 0
    new = decided.where(created).withColumn("id", F.col("edit_id") + highest)
    filled = {"id": F.col("id"), "duration_minutes": F.col("duration_minutes"), "max_students": F.col("max_students"),
              "current_students": F.coalesce("_members", F.lit(0)), "status": F.lit("scheduled"), "notes": F.lit(None),
              "created_at": F.col("ts_utc"), "updated_at": F.col("ts_utc")}
    classes = new.select(*[filled.get(f.name, _sent("classes", f.name)).cast(f.dataType).alias(f.name) for f in SCHEMAS["classes"]])
    enrolments = new.select(F.col("id").alias("class_id"), "group_id", F.col("ts_utc").alias("enrolled_at")).join(members, "group_id").select(
        new_id("class_enrollments", "class_id", "student_id").alias("id"), "class_id", "student_id", "enrolled_at", F.lit("active").alias("status"))
    per_student = enrolments.groupBy("student_id").agg(F.count(F.lit(1)).alias("n"), F.max("enrolled_at").alias("at"))
    return ChangeResult(decisions, {
        "classes": t["classes"].unionByName(classes),
        "class_enrollments": t["class_enrollments"].unionByName(enrolments),
        "students": add_to_counter(t["students"], per_student, "student_id", "total_classes")})


# Patches ---------------------------------------------------------------------

def _sent(table: str, column: str) -> Column:
    """What an edit sends for ``column``; null for columns that no form fills."""
    if column == "instructor_id" or (column == "group_id" and table == "classes"):
        return F.col(column)
    field = FORM_FIELDS[table].get(column, column)
    return F.col(f"form.{field}") if field in SCHEMAS["edits"]["form"].dataType.fieldNames() else F.lit(None)


def _patchable(table: str) -> list[str]:
    fields = {*SCHEMAS["edits"]["form"].dataType.fieldNames(), "instructor_id", *FORM_FIELDS[table]}
    if table == "classes":
        fields.add("group_id")
    return [c for c in SCHEMAS[table].fieldNames() if c in fields]


def judged_patches(t: Tables, table: str) -> DataFrame:
    """Patches of one table: edit_id, ts, ts_utc, user_id, id, ``decision`` and the sent value of each column.

    A patch is refused whole when its actor may not make it, its row, instructor or group is missing, it breaks a
    rule of the table, or it moves a class to a day before the patch.
    """
    columns = _patchable(table)
    roles = ("ADMIN", "INSTRUCTOR") if table == "dance_groups" else ("ADMIN",)
    types = SCHEMAS[table]
    patches = edits_of(t, f"{EDIT_NAMES[table]}_patch").select(
        "edit_id", "ts", "ts_utc", "user_id", _role_refusal(*roles).alias("_refusal"), F.col(ROW_KEYS[table]).alias("id"),
        *[_sent(table, c).cast(types[c].dataType).alias(c) for c in columns])
    stored = t[table].select("id", F.lit(True).alias("_found"), *([F.col("class_date").alias("_date")] if table == "classes" else []))
    patches = patches.join(stored, "id", "left")
    unknown = F.lit(False)
    for column, parent in (("instructor_id", "instructors"), ("group_id", "dance_groups")):
        if column in columns:
            patches = patches.join(_ids(t[parent], column, f"_{parent}"), column, "left")
            unknown |= F.col(column).isNotNull() & F.col(f"_{parent}").isNull()
    broken = reduce(lambda a, b: a | b, [F.coalesce(condition, F.lit(False)) for rule, column, condition in rule_checks(table)
                                         if rule != "not_null" and column in columns], F.lit(False))
    decision = F.coalesce("_refusal", F.when(F.col("_found").isNull(), "not_found"), F.when(unknown, "reference_not_found"),
                          F.when(broken, "rule_broken"))
    patches = patches.withColumn("decision", decision)
    if table == "classes":
        # A past date never changes the class, so the date in force is the last one sent that was not past.
        past = F.col("class_date") < F.to_date("ts_utc")
        earlier = Window.partitionBy("id").orderBy("ts", "edit_id").rowsBetween(Window.unboundedPreceding, -1)
        in_force = F.last(F.when(F.col("decision").isNull() & ~past, F.col("class_date")), ignorenulls=True).over(earlier)
        patches = patches.withColumn("_date", F.coalesce(in_force, "_date")).withColumn(
            "decision", F.coalesce("decision", F.when(past & ~F.col("class_date").eqNullSafe(F.col("_date")), "date_in_past")))
    return patches.select("edit_id", "ts", "ts_utc", "user_id", "id", F.coalesce("decision", F.lit("patched")).alias("decision"), *columns)


def audit_trail(t: Tables) -> DataFrame:
    """One row per accepted patch that changes a value: who changed which columns of which row, from what, to what."""
    trail = []
    for table in ROW_KEYS:
        columns = _patchable(table)
        stored = t[table].select("id", *[F.col(c).alias(f"_stored_{c}") for c in columns])
        earlier = Window.partitionBy("id").orderBy("ts", "edit_id").rowsBetween(Window.unboundedPreceding, -1)
        patches = (judged_patches(t, table).where(F.col("decision") == "patched").join(stored, "id")
                   .withColumns({f"_old_{c}": F.coalesce(F.last(c, ignorenulls=True).over(earlier), f"_stored_{c}") for c in columns}))

        def values(prefix: str) -> Column:
            return F.map_from_entries(F.array_compact(F.array(*[
                F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_old_{c}")),
                       F.struct(F.lit(c).alias("key"), F.col(prefix + c).cast("string").alias("value"))) for c in columns])))

        trail.append(patches.select("edit_id", "user_id", F.lit(table).alias("table_name"), F.col("id").alias("record_id"),
                                    values("_old_").alias("old_values"), values("").alias("new_values"), F.col("ts").alias("created_at"))
                     .where(F.size("new_values") > 0))
    return reduce(DataFrame.unionByName, trail)


def row_patches(t: Tables, table: str) -> ChangeResult:
    """Applies the patches of one table; a null field keeps the old value, and a class that changes group enrols its members."""
    judged = materialize(judged_patches(t, table).withColumnRenamed("edit_id", "request_id"))
    accepted = judged.where(F.col("decision") == "patched").drop("ts_utc", "user_id", "decision")
    if table == "classes":  # an accepted past date is the one the class has
        accepted = accepted.withColumn("class_date", F.when(F.col("class_date") >= F.to_date(instant_to_utc("ts")), F.col("class_date")))
    return ChangeResult(judged.select(F.col("request_id").alias("edit_id"), F.col("id").alias("row_id"), "decision"),
                        rows.patch_rows(t, table, accepted).tables)


def row_inserts(t: Tables, table: str) -> ChangeResult:
    """New groups, announcements or posts from the forms, with defaults for what was not sent."""
    roles = ("ADMIN", "INSTRUCTOR") if table == "dance_groups" else ("ADMIN",)
    sent = edits_of(t, f"{EDIT_NAMES[table]}_new").withColumn("_refusal", _role_refusal(*roles))
    own = [F.col("user_id").alias("created_by")] if "created_by" in SCHEMAS[table].fieldNames() else []
    forms = sent.where("_refusal is null").select(
        F.col("edit_id").alias("request_id"), "ts", *own,
        *[_sent(table, f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table] if f.name in _patchable(table)])
    change = rows.insert_rows(t, table, forms)
    refused = sent.where("_refusal is not null").select("edit_id", F.lit(None).cast("long").alias("row_id"), F.col("_refusal").alias("decision"))
    return ChangeResult(change.decisions.withColumnRenamed("request_id", "edit_id").unionByName(refused), change.tables)


# Profiles --------------------------------------------------------------------

def profile_updates(t: Tables) -> ChangeResult:
    """Accounts' edits of their own profiles: partial ones, and full ones that may change the email."""
    sent = edits_of(t, "profile_patch", "profile_full")
    mode = F.when(F.col("kind") == "profile_full", "full").otherwise("partial")
    forms = sent.where("refusal is null").select(F.col("edit_id").alias("request_id"), "ts", "user_id", mode.alias("mode"),
                                                 *[f"form.{c}" for c in ("name", "email", "phone", "address", "bio")])
    change = accounts.profile_updates(t, forms)
    refused = sent.where("refusal is not null").select(F.col("edit_id").alias("request_id"), "user_id", mode.alias("mode"), F.col("refusal").alias("decision"))
    return ChangeResult(change.decisions.unionByName(refused), change.tables)
