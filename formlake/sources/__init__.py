"""Readers for the input tables and topics, and the lakehouse sinks."""

from formlake.sources.lakehouse import Lakehouse
from formlake.sources.tables import read_requests, read_table, read_topic

__all__ = ["Lakehouse", "read_requests", "read_table", "read_topic"]
