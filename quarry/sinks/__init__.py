"""Table writes with explicit semantics: create, create-if-absent, replace, append, export."""

from quarry.sinks.tables import (
    append_rows,
    create_if_absent,
    create_table,
    define_view,
    export_tables,
    read_back,
    replace_table,
    restore_tables,
    table_exists,
    write_parquet,
)

__all__ = [
    "append_rows",
    "create_if_absent",
    "create_table",
    "define_view",
    "export_tables",
    "read_back",
    "replace_table",
    "restore_tables",
    "table_exists",
    "write_parquet",
]
