"""Album release dates, completed to a calendar date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YMD = r"^\d{4}-\d{2}-\d{2}$"


def complete_release_date(text, precision) -> Column:
    """Pad a release date of month or year precision to the first day.

    ``day`` keeps the text, ``month`` appends ``-01`` and ``year`` appends
    ``-01-01`` (precision compares case-insensitively).  The result must be a
    valid ``yyyy-MM-dd`` date; any other precision or an impossible date gives
    null, and the album row itself is kept.
    """
    text = F.col(text) if isinstance(text, str) else text
    prec = F.lower(F.col(precision) if isinstance(precision, str) else precision)
    padded = (
        F.when(prec == "day", text)
        .when(prec == "month", F.concat(text, F.lit("-01")))
        .when(prec == "year", F.concat(text, F.lit("-01-01")))
    )
    return F.when(padded.rlike(_YMD), F.try_to_date(padded, "yyyy-MM-dd"))
