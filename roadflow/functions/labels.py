"""Traffic labels derived from a mean speed in km/h.

The status board and the summary report use different scales on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Speed below which traffic is critical, km/h.
CRITICAL_BELOW = 10.0
#: Status board: below this speed traffic is congested, km/h.
CONGESTED_BELOW = 30.0
#: Summary report: below this speed traffic is moderate, km/h.
MODERATE_BELOW = 20.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_critical(speed, below: float = CRITICAL_BELOW) -> Column:
    """True when the speed is below the threshold; null and NaN are never below.

    Spark orders NaN above every number, so ``NaN < x`` is false; the explicit
    coalesce makes a null speed count as not critical.
    """
    return F.coalesce(_col(speed) < F.lit(below), F.lit(False))


def _known(speed: Column) -> Column:
    return speed.isNotNull() & ~F.isnan(speed)


def status_label(speed) -> Column:
    """Board status: ``Critical`` below 10, ``Congested`` below 30, else ``Normal``; null for null or NaN."""
    speed = _col(speed)
    return (F.when(~_known(speed), F.lit(None).cast("string"))
            .when(speed < CRITICAL_BELOW, "Critical")
            .when(speed < CONGESTED_BELOW, "Congested")
            .otherwise("Normal"))


def congestion_level(speed) -> Column:
    """Report level: ``CRITICAL`` below 10, ``MODERATE`` below 20, else ``NORMAL``; null for null or NaN."""
    speed = _col(speed)
    return (F.when(~_known(speed), F.lit(None).cast("string"))
            .when(speed < CRITICAL_BELOW, "CRITICAL")
            .when(speed < MODERATE_BELOW, "MODERATE")
            .otherwise("NORMAL"))
