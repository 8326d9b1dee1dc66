"""Declared schemas, checked readers, ingestion with quarantine, and sinks."""

from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.tables import SchemaMismatch, check_schema, read_table

__all__ = ["SCHEMAS", "SchemaMismatch", "check_schema", "read_table"]
