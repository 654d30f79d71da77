"""Table sinks: refreshes of whole tables and single years that switch in one step,
year-partitioned appends, range scans and a JDBC round trip."""

from fundlake.sinks.tables import (
    overwrite_table,
    read_table,
    replace_partitions,
    scan_table,
    write_partitioned,
)

__all__ = [
    "overwrite_table",
    "read_table",
    "replace_partitions",
    "scan_table",
    "write_partitioned",
]
