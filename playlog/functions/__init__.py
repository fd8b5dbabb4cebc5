"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from playlog.functions.checks import any_too_long
from playlog.functions.dates import complete_release_date
from playlog.functions.time import (
    EASTERN,
    is_iso_instant,
    local_date,
    local_play_time,
    play_instant,
    play_key,
    play_seconds,
    wall_clock_seconds,
    week_start,
)

__all__ = [
    "EASTERN",
    "any_too_long",
    "complete_release_date",
    "is_iso_instant",
    "local_date",
    "local_play_time",
    "play_instant",
    "play_key",
    "play_seconds",
    "wall_clock_seconds",
    "week_start",
]
