"""Typed readers for the input tables and writers for the results."""

from loyalty.sources.tables import (
    TableSet,
    read_table,
    with_row_position,
)

__all__ = ["TableSet", "read_table", "with_row_position"]
