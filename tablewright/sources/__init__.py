"""Sources and sinks: declared schemas, raw-table scans, typed ingestion,
snapshots, report exports, staging tables and published views."""

from tablewright.sources.ingest import HeaderCollision, conform, ingest_csv, load_export, read_export, trim_headers
from tablewright.sources.schemas import (
    DEATH_PANEL,
    PROPERTY_SALES,
    RETAIL_LINES,
    SCHEMAS,
    VACCINATION_PANEL,
)
from tablewright.sources.sinks import export_report, publish_view, stage_table, write_snapshot
from tablewright.sources.tables import scan_table, table_path

__all__ = [
    "DEATH_PANEL",
    "HeaderCollision",
    "PROPERTY_SALES",
    "RETAIL_LINES",
    "SCHEMAS",
    "VACCINATION_PANEL",
    "conform",
    "export_report",
    "ingest_csv",
    "load_export",
    "publish_view",
    "read_export",
    "scan_table",
    "stage_table",
    "table_path",
    "trim_headers",
    "write_snapshot",
]
