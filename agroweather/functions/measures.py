"""Per-reading increments and daily flags.

Each reading stands for ``interval_hours`` (15 minutes) of weather, so rates
and irradiance become depths and energies by multiplying with that duration.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from agroweather.config import DEFAULT_CONFIG, ReportConfig


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rain_depth(rate_mm_per_h, hours: float = 0.25) -> Column:
    """Rain depth (mm) of one reading from its rain rate."""
    return _col(rate_mm_per_h) * F.lit(hours)


def solar_energy(irradiance_wm2, hours: float = 0.25) -> Column:
    """Energy (Wh/m²) of one reading from its irradiance."""
    return _col(irradiance_wm2) * F.lit(hours)


def thermal_increment(temp_c, base: float = 10.0, hours: float = 0.25) -> Column:
    """Signed degree-hours above the base: warm readings add, cold ones subtract."""
    return (_col(temp_c) - F.lit(base)) * F.lit(hours)


def heating_increment(temp_c, base: float = 10.0, hours: float = 0.25, mode: str = "heating") -> Column:
    """Degree-hours below the base.

    "heating" counts only readings below the base (others add 0, NULL stays
    NULL); "deficit" is (base - T) * hours unclipped.
    """
    t = _col(temp_c)
    deficit = (F.lit(base) - t) * F.lit(hours)
    if mode == "deficit":
        return deficit
    if mode != "heating":
        raise ValueError(f"unknown heating mode {mode!r}")
    return F.when(t < F.lit(base), deficit).when(t >= F.lit(base), F.lit(0.0))


def thermal_for(temp_c, config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Degree-hours per reading under the configured definition."""
    if config.thermal == "signed":
        return thermal_increment(temp_c, config.base_temp_c, config.interval_hours)
    return heating_increment(temp_c, config.base_temp_c, config.interval_hours, config.thermal)


def sunny_day_flag(solar_max_wm2, threshold: float = 0.0) -> Column:
    """The day's peak irradiance is above the threshold; NULL is not sunny."""
    return F.coalesce(_col(solar_max_wm2) > F.lit(threshold), F.lit(False))


def frost_day_flag(temp_min_c, threshold: float = 4.0) -> Column:
    """The day's lowest temperature is below the threshold; exactly the
    threshold, or NULL, is not frost."""
    return F.coalesce(_col(temp_min_c) < F.lit(threshold), F.lit(False))


def sum_or_zero(c) -> Column:
    """Sum that is 0 rather than NULL when every value is NULL."""
    return F.coalesce(F.sum(_col(c)), F.lit(0.0))
