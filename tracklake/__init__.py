"""A playlist-snapshot warehouse on Spark: raw JSON to CSV, staging, a star schema and reports."""

from tracklake.session import build_session
from tracklake.sources.file_store import FolderStore, PackedStore
from tracklake.sources.warehouse import Warehouse

__all__ = ["FolderStore", "PackedStore", "Warehouse", "build_session"]
