"""Reading the extract and its lookup tables, storing tables, publishing views, exporting reports."""

from epiframe.sources.extract import MissingColumnsError, file_identity, read_extract, read_lookup, require_columns
from epiframe.sources.tables import StageStore, publish_view, read_table, write_table

__all__ = [
    "MissingColumnsError",
    "StageStore",
    "file_identity",
    "publish_view",
    "read_extract",
    "read_lookup",
    "read_table",
    "require_columns",
    "write_table",
]
