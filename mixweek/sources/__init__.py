"""Readers and writers: declared raw-table schemas, CSV exports, work tables."""

from mixweek.sources.files import (append, clean_export, is_complete, materialize, normalize_names,
                                   overwrite_periods, read_csv, temp_table, write_csv)
from mixweek.sources.tables import SCHEMAS, MissingColumnError, conform, load, schema_of

__all__ = ["SCHEMAS", "MissingColumnError", "conform", "load", "schema_of", "append", "clean_export",
           "is_complete", "materialize", "normalize_names", "overwrite_periods", "read_csv",
           "temp_table", "write_csv"]
