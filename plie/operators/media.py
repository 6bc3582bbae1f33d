"""Upload audit: reconcile stored files with the photo and image references.

A file manifest (path, size in bytes, content type) is compared with every
``users.photo_url`` and ``announcements.image_storage`` (and image
``media_url``) that points into the upload folder. Findings: 'orphaned' (a
file nothing references), 'missing' (a reference with no file),
'wrong_type' (not ``image/*``) and 'too_large' (over 5 MiB). In production
the manifest is a ``binaryFile`` listing of the upload folder with only path
and length selected, so file contents are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plie.session import materialize
from plie.sources.snapshot import Tables

MAX_UPLOAD_BYTES = 5 * 1024 * 1024
UPLOAD_PREFIX = "/uploads/"

# File extensions and the content type an upload is served with.
CONTENT_TYPES = {"jpg": "image/jpeg", "jpeg": "image/jpeg", "png": "image/png", "gif": "image/gif",
                 "webp": "image/webp", "mp4": "video/mp4", "pdf": "application/pdf"}


def content_type(path: F.Column) -> F.Column:
    """Content type from a file extension ('application/octet-stream' when unknown)."""
    entries = []
    for ext, ctype in CONTENT_TYPES.items():
        entries += [F.lit(ext), F.lit(ctype)]
    ext = F.lower(F.regexp_extract(path, r"\.([A-Za-z0-9]+)$", 1))
    return F.coalesce(F.create_map(*entries)[ext], F.lit("application/octet-stream"))


def upload_manifest(spark: SparkSession, upload_dir: str) -> DataFrame:
    """Lists an upload folder as (path, size, content_type) without reading file contents."""
    files = spark.read.format("binaryFile").load(upload_dir).select("path", "length")
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    return files.select(F.concat(F.lit(UPLOAD_PREFIX), name).alias("path"),
                        F.col("length").alias("size"), content_type(name).alias("content_type"))


def stored_files(t: Tables) -> DataFrame:
    """The exported list of upload files as (path, size, content_type).

    A path listed more than once is one file: the one uploaded last, then the one with the larger id.
    """
    last = F.max_by(F.struct("size_bytes", "content_type"), F.struct("uploaded_at", "file_id")).alias("file")
    return t["uploads"].groupBy("path").agg(last).select(
        "path", F.col("file.size_bytes").alias("size"), F.lower("file.content_type").alias("content_type"))


def references(t: Tables) -> DataFrame:
    """Every upload-folder reference: (path, referenced_by)."""
    users = t["users"].select(F.col("photo_url").alias("path"),
                              F.concat(F.lit("users:"), F.col("id").cast("string")).alias("referenced_by"))
    ann = t["announcements"]
    images = ann.select(F.col("image_storage").alias("path"),
                        F.concat(F.lit("announcements:"), F.col("id").cast("string")).alias("referenced_by"))
    media = ann.where(F.col("media_type") == "IMAGE").select(
        F.col("media_url").alias("path"),
        F.concat(F.lit("announcements:"), F.col("id").cast("string")).alias("referenced_by"))
    return (users.unionByName(images).unionByName(media)
            .where(F.col("path").startswith(UPLOAD_PREFIX)).distinct())


def media_audit(t: Tables, files: DataFrame) -> DataFrame:
    """One row per finding: path, finding, referenced_by (null for orphans), size, content_type."""
    refs = materialize(references(t))
    ref_paths = refs.select("path").distinct().withColumn("_ref", F.lit(True))
    f = files.select("path", "size", "content_type").join(ref_paths, "path", "left")
    orphans = f.where(F.col("_ref").isNull()).select(
        "path", F.lit("orphaned").alias("finding"), F.lit(None).cast("string").alias("referenced_by"),
        "size", "content_type")
    referenced = refs.join(files.select("path", "size", "content_type", F.lit(True).alias("_stored")), "path", "left")
    missing = referenced.where(F.col("_stored").isNull()).select(
        "path", F.lit("missing").alias("finding"), "referenced_by", "size", "content_type")
    present = referenced.where(F.col("_stored"))
    wrong = present.where(~F.coalesce(F.col("content_type").startswith("image/"), F.lit(False))).select(
        "path", F.lit("wrong_type").alias("finding"), "referenced_by", "size", "content_type")
    large = present.where(F.col("size") > MAX_UPLOAD_BYTES).select(
        "path", F.lit("too_large").alias("finding"), "referenced_by", "size", "content_type")
    return orphans.unionByName(missing).unionByName(wrong).unionByName(large)
