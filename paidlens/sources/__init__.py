"""Sources and sinks: input tables, raw export files and written tables."""

from paidlens.sources.sinks import (
    append_table,
    read_or_empty,
    replace_partitions,
    replace_table,
    table_exists,
    write_report_csv,
)
from paidlens.sources.tables import (
    Tables,
    read_lookup_csv,
    scan_table,
)

__all__ = [
    "Tables", "append_table", "read_lookup_csv", "read_or_empty",
    "replace_partitions", "replace_table", "scan_table", "table_exists",
    "write_report_csv",
]
