"""Source tables: declared schemas, Parquet extracts and CSV ingest."""

from carestar.sources.schemas import CORE_TABLES, FOREIGN_KEYS, SOURCES, SourceTable
from carestar.sources.reader import SourceReader, read_source
from carestar.sources.csv import ingest_csv, read_csv

__all__ = [
    "CORE_TABLES", "FOREIGN_KEYS", "SOURCES", "SourceTable", "SourceReader", "read_source", "ingest_csv", "read_csv",
]
