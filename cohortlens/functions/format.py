"""Column expressions that turn fractions and counts into reader-ready text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EM_DASH = "—"


def _half_up_tenths(fraction: Column) -> Column:
    # Percent with one decimal, rounded half up on a 7-decimal value so binary noise such as
    # 81.24999999 for 0.8125 does not flip the last digit.
    pct = (fraction * 100).cast("decimal(18,7)")
    return F.round(pct, 1).cast("double")


def percent_text(fraction: Column) -> Column:
    """0.8125 -> '81.3%'; NULL -> an em dash."""
    return F.when(fraction.isNull(), F.lit(EM_DASH)).otherwise(
        F.concat(F.format_string("%.1f", _half_up_tenths(fraction)), F.lit("%"))
    )


def signed_points_text(fraction: Column) -> Column:
    """-0.125 -> '-12.5 pp', 0.1 -> '+10.0 pp'; NULL -> an em dash."""
    return F.when(fraction.isNull(), F.lit(EM_DASH)).otherwise(
        F.concat(F.format_string("%+.1f", _half_up_tenths(fraction)), F.lit(" pp"))
    )


def thousands(n: Column) -> Column:
    """Integer with a comma every three digits: 1589 -> '1,589'."""
    return F.format_number(n, 0)
