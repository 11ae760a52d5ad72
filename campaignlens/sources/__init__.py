"""Sources: the CRM tables in their declared schemas."""

from campaignlens.sources.crm import (
    TABLE_NAMES,
    TABLE_SCHEMAS,
    CrmTables,
    MissingColumnError,
    conform,
    declared_schema,
    load_tables,
    table_scan,
)

__all__ = [
    "TABLE_NAMES",
    "TABLE_SCHEMAS",
    "CrmTables",
    "MissingColumnError",
    "conform",
    "declared_schema",
    "load_tables",
    "table_scan",
]
