"""Read WARC archives and resolve not-modified revisit records to their original responses."""

from permitloom.llm.warc.records import parse_records, read_warc
from permitloom.llm.warc.revisits import resolve_revisits
from permitloom.llm.warc.urls import canonical_url

__all__ = ["canonical_url", "parse_records", "read_warc", "resolve_revisits"]
