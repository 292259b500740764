"""Table schemas, schema-checked reading, and all-or-nothing publishing of table sets."""

from dostavka.sources.schemas import V1_SCHEMAS, V2_SCHEMAS, V1_TABLES, V2_TABLES
from dostavka.sources.tables import (
    SchemaMismatch,
    check_schema,
    create_table,
    read_table,
    open_v1,
    read_v1,
    shared_work_dir,
)
from dostavka.sources.publish import publish_tables, read_published, latest_publication

__all__ = [
    "V1_SCHEMAS",
    "V2_SCHEMAS",
    "V1_TABLES",
    "V2_TABLES",
    "SchemaMismatch",
    "check_schema",
    "create_table",
    "read_table",
    "open_v1",
    "read_v1",
    "shared_work_dir",
    "publish_tables",
    "read_published",
    "latest_publication",
]
