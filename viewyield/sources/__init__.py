"""Declared schemas, table loading, day-bounded scans and CSV exchange."""

from viewyield.sources.schemas import SCHEMAS
from viewyield.sources.tables import (
    check_schema,
    load_table,
    scan_date_range,
    scan_hour,
    stream_table,
    table_path,
)

__all__ = ["SCHEMAS", "check_schema", "load_table", "scan_date_range", "scan_hour",
           "stream_table", "table_path"]
