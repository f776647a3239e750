"""Source tables: declared schemas, readers and catalog loading."""

from plateflow.sources.schemas import DECLARED, declared_schema
from plateflow.sources.reader import Sources, conform, read_source, source_path, stream_source

__all__ = ["DECLARED", "declared_schema", "Sources", "conform", "read_source",
           "source_path", "stream_source"]
