"""Display labels for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_label(rate: Column | str) -> Column:
    """A growth fraction as a percentage with exactly one decimal: 0.0625 gives '6.2%'.

    The rate times 1000 is rounded half to even, then divided by 10; negative zero prints
    as '0.0%'.
    """
    r = F.col(rate) if isinstance(rate, str) else rate
    tenths = F.rint(r * F.lit(1000.0))
    return F.format_string("%.1f%%", tenths / F.lit(10.0) + F.lit(0.0))


def count_label(count: Column | str) -> Column:
    """A count with comma thousands separators and no decimals: 1234567 gives '1,234,567'."""
    c = F.col(count) if isinstance(count, str) else count
    return F.format_number(c, 0)
