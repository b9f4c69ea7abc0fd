"""Writers: the versioned Parquet table store."""

from armada.sinks.store import Release, TableStore

__all__ = ["Release", "TableStore"]
