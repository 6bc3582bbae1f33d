"""Table schemas, snapshot access, request-log access and JSON export."""

from plie.sources.export import export_json
from plie.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from plie.sources.snapshot import Tables, empty_table, load_jdbc_table, load_table, write_snapshot

__all__ = ["SCHEMAS", "SNAPSHOT_TABLES", "Tables", "empty_table", "export_json", "load_jdbc_table", "load_table",
           "write_snapshot"]
