"""Exact ratio rounding.

Shares are rounded half up in integer arithmetic, so results do not depend on
how an engine rounds a binary float that lies on a tie (1.005 and the like).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_share(part: Column | str, whole: Column | str, scale: int, digits: int) -> Column:
    """``round(scale * part / whole, digits)`` rounded half up, exactly.

    Computed as ``floor((2 * scale * 10^digits * part + whole) / (2 * whole)) / 10^digits``
    on 64-bit integers; null when ``whole`` is 0 or null.
    """
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    unit = 10 ** digits
    num = F.lit(2 * scale * unit).cast("bigint") * part.cast("bigint") + whole.cast("bigint")
    den = F.lit(2).cast("bigint") * whole.cast("bigint")
    # (num - num mod den) is an exact multiple of den, and the quotient is a small
    # integer, so rounding the double quotient recovers floor(num / den) exactly.
    q = F.round((num - F.pmod(num, den)) / den)
    return F.when(whole != 0, q / F.lit(float(unit))).cast("double")


def percentage_2dp(part: Column | str, whole: Column | str) -> Column:
    """Percentage 0 to 100 with two decimals, half up."""
    return half_up_share(part, whole, 100, 2)


def fraction_3dp(part: Column | str, whole: Column | str) -> Column:
    """Fraction 0 to 1 with three decimals, half up."""
    return half_up_share(part, whole, 1, 3)
