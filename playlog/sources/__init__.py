"""Readers for saved pages and raw responses, and the warehouse store."""

from playlog.sources.pages import (
    parse_responses,
    read_json_pages,
    read_recent_pages,
    read_response_log,
    response_pages,
)
from playlog.sources.warehouse import Warehouse, read_tables

__all__ = [
    "Warehouse",
    "parse_responses",
    "read_json_pages",
    "read_recent_pages",
    "read_response_log",
    "read_tables",
    "response_pages",
]
