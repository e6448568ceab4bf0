"""Sources and sinks: declared-schema table reads, files by extension, JDBC, shards and the store."""

from sellerlake.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path"]
