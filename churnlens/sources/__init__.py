"""Raw sources: declared schemas, readers and the ingest/quarantine job."""

from churnlens.sources.schemas import DATE_COLUMNS, SCHEMAS, SOURCE_NAMES
from churnlens.sources.readers import read_csv, read_source, read_sources

__all__ = ["DATE_COLUMNS", "SCHEMAS", "SOURCE_NAMES", "read_csv", "read_source", "read_sources"]
