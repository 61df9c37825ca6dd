"""Readers of the source extracts and the warehouse table store."""

from salesmart.sources.extracts import Extracts, read_source
from salesmart.sources.store import TableStore

__all__ = ["Extracts", "read_source", "TableStore"]
