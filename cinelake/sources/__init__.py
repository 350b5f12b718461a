"""Readers with explicit schemas and versioned table writers."""

from cinelake.sources.tables import Sources, read_dump_tsv, read_landed_json
from cinelake.sources.sinks import latest_version, read_latest, write_version

__all__ = ["Sources", "read_dump_tsv", "read_landed_json", "latest_version", "read_latest", "write_version"]
