"""Timestamp text in the form the published JSON uses.

``2024-01-01 00:00:07.100000+00:00``: UTC, a space between date and time, microseconds only when
they are not zero, and an explicit ``+00:00`` offset. The text is built from the epoch microseconds,
so it does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_text(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00`` in UTC; NULL stays NULL."""
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    seconds = F.floor(of_day / 1_000_000)
    fraction = of_day % 1_000_000
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("int"),
        (F.floor(seconds / 60) % 60).cast("int"),
        (seconds % 60).cast("int"),
    )
    frac_text = F.when(fraction != 0, F.format_string(".%06d", fraction.cast("int"))).otherwise(
        F.lit("")
    )
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock, frac_text, F.lit("+00:00")),
    )
