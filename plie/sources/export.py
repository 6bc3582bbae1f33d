"""JSON export of results, flat or nested, with nulls kept."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_json(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON lines, keeping null fields; fails if ``path`` exists."""
    (df.write.mode("errorifexists")
       .option("ignoreNullFields", "false")
       .json(path))
    return path
