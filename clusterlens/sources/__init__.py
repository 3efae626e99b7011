"""Readers for the fleet tables and for raw log files."""
from clusterlens.sources.tables import FLEET_TABLES, read_table

__all__ = ["FLEET_TABLES", "read_table"]
