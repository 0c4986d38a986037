"""Reading raw exports and writing / reading published tables."""

from tillsight.sources.tables import (
    FILE_POSITION,
    MissingTableError,
    read_table,
    table_exists,
)

__all__ = ["FILE_POSITION", "MissingTableError", "read_table", "table_exists"]
