"""Warehouse constraint checks as column expressions."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.schemas import MAX_TEXT


def any_too_long(*cols: str, limit: int = MAX_TEXT) -> Column:
    """True when any of the string columns is longer than ``limit`` characters."""
    parts = [F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False)) for c in cols]
    return reduce(lambda a, b: a | b, parts)
