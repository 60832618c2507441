"""Frequency-response dispatch curves as piecewise-linear ``Column`` expressions.

Each curve maps the frequency deviation ``d = f - 50 Hz`` to the percentage of
contracted power a battery must deliver (positive: export on low frequency; negative:
import on high frequency). A curve is a list of branches tried in order, first match
wins, with a default; a branch is ``(comparison, threshold, slope, intercept)`` and
yields ``slope * d + intercept``. A NULL deviation gives NULL, never a branch value.

All branches stay JVM-side expressions, so the per-second work runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOMINAL_HZ = 50
# Seconds in a half-hour: one reading per second fills a settlement period.
SECONDS_PER_HALF_HOUR = 1800
# Contracted power of the modelled battery, MW.
BATTERY_MW = 32

# Curves as published with the service rules (d in Hz, output in percent).
DCL = [("<=", -0.5, 0.0, 100.0), ("<=", -0.2, -316.7, -58.3), ("<=", -0.015, -27.0, -0.4)], 0.0
DCH = [("<=", 0.015, 0.0, 0.0), ("<", 0.2, -27.0, 0.4), ("<", 0.5, -316.7, 58.3)], 100.0
DML = [("<=", -0.2, 0.0, 100.0), ("<=", -0.1, -950.0, -90.0), ("<=", -0.015, -58.82, -0.882)], 0.0
DMH = [("<=", 0.015, 0.0, 0.0), ("<", 0.2, -58.82, 0.882), ("<", 0.5, -950.0, 90.0)], -100.0
DRL = [("<=", -0.2, 0.0, 100.0), ("<=", -0.015, -540.541, -8.1081)], 0.0
DRH = [(">=", 0.015, -540.541, 8.1081), (">=", 0.2, 0.0, -100.0)], 0.0
FFR = [("<=", -0.5, 0.0, 100.0), ("<=", -0.015, -206.19, -3.0928), ("<=", 0.015, 0.0, 0.0)], None
# Firm response's high side continues the low side's slope without a cap.
FFR_HIGH_SLOPE, FFR_HIGH_INTERCEPT = -206.19, 3.0928
# Low side of firm response alone, used for the mirrored curve.
FFR_LOW = [("<=", -0.5, 0.0, 100.0), ("<=", -0.015, -206.19, -3.0928)], 0.0

CURVES = {"dcl": DCL, "dch": DCH, "dml": DML, "dmh": DMH, "drl": DRL, "drh": DRH}


def _compare(d: Column, op: str, threshold: float) -> Column:
    t = F.lit(threshold)
    return {"<=": d <= t, "<": d < t, ">=": d >= t, ">": d > t}[op]


def _linear(d: Column, slope: float, intercept: float) -> Column:
    if slope == 0.0:
        return F.lit(float(intercept))
    return F.lit(slope) * d + F.lit(intercept)


def piecewise(d: Column, branches, default: Column | float | None) -> Column:
    """First-match piecewise-linear curve of ``d``; NULL in gives NULL out."""
    expr = F.when(d.isNull(), F.lit(None).cast("double"))
    for op, threshold, slope, intercept in branches:
        expr = expr.when(_compare(d, op, threshold), _linear(d, slope, intercept))
    if isinstance(default, Column):
        return expr.otherwise(default)
    return expr.otherwise(F.lit(None if default is None else float(default)).cast("double"))


def curve(name: str, d: Column) -> Column:
    """Dispatch percentage for one service: dcl, dch, dml, dmh, drl, drh or ffr."""
    if name == "ffr":
        branches, _ = FFR
        return piecewise(d, branches, _linear(d, FFR_HIGH_SLOPE, FFR_HIGH_INTERCEPT))
    branches, default = CURVES[name]
    return piecewise(d, branches, default)


def mirrored_high(low_name: str, d: Column) -> Column:
    """Corrected high side ``-low(-d)``: the low curve reflected through the origin."""
    branches, default = CURVES[low_name]
    return -piecewise(-d, branches, default)


def ffr_symmetric(d: Column) -> Column:
    """Corrected firm response over both sides: ``low(d) - low(-d)``, capped at +/-100."""
    branches, default = FFR_LOW
    return piecewise(d, branches, default) - piecewise(-d, branches, default)


def deviation(f_exact: Column) -> Column:
    """``f - 50`` computed on the exact decimal reading, then held as DOUBLE."""
    return (f_exact - F.lit(NOMINAL_HZ)).cast("double")


def half_precision_hz(f_exact: Column) -> Column:
    """Round to the nearest 1/32 Hz, halves to even: the spacing of half-precision floats
    between 32 and 64, as narrow storage near 50 Hz would hold the reading."""
    return (F.bround(f_exact * F.lit(32), 0) / F.lit(32)).cast("double")


def energy_per_kw(percent: Column, samples: int = SECONDS_PER_HALF_HOUR) -> Column:
    """Per-sample share of a half-hour: ``percent / 1800``, still in percent units."""
    return percent / F.lit(float(samples))


def contracted_mw(percent_sum: Column, samples: int = SECONDS_PER_HALF_HOUR,
                  mw: float = BATTERY_MW) -> Column:
    """MW dispatched over a half-hour from the sum of per-second percentages."""
    return percent_sum / F.lit(float(samples)) / F.lit(100.0) * F.lit(float(mw))
