"""Settings of the weekly climate report.

The defaults reproduce the report as it has always been computed: 15-minute
readings, a 10 °C base, strict frost and sun thresholds, trailing totals over
60 observed days and 8 observed weeks, and 52-week agricultural cycles that
start on the first Monday on or after 18 July.  The alternative readings of
the report's written definitions are named options.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

THERMAL_MODES = ("signed", "heating", "deficit")
UNIT_MODES = ("exact", "lenient")
FRAME_MODES = ("rows", "calendar")


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of cleaning, daily flags, trailing totals and cycles.

    thermal: "signed" sums (T - base) * hours; "heating" sums (base - T) * hours
    only where T < base; "deficit" sums (base - T) * hours unclipped.
    units: "exact" removes unit text case-sensitively and the rain rate loses
    only "mm"; "lenient" ignores case and also accepts "mm/hr".
    frame: "rows" counts observed days in the 60-day totals; "calendar" counts
    calendar days.
    """

    interval_hours: float = 0.25
    base_temp_c: float = 10.0
    sunny_above_wm2: float = 0.0
    frost_below_c: float = 4.0
    rolling_days: int = 60
    rolling_weeks: int = 8
    anchor_month: int = 7
    anchor_day: int = 18
    cycle_weeks: int = 52
    thermal: str = "signed"
    units: str = "exact"
    frame: str = "rows"

    def __post_init__(self) -> None:
        if self.thermal not in THERMAL_MODES:
            raise ValueError(f"thermal must be one of {THERMAL_MODES}, got {self.thermal!r}")
        if self.units not in UNIT_MODES:
            raise ValueError(f"units must be one of {UNIT_MODES}, got {self.units!r}")
        if self.frame not in FRAME_MODES:
            raise ValueError(f"frame must be one of {FRAME_MODES}, got {self.frame!r}")
        if not 1 <= self.cycle_weeks <= 52:
            # Cycles start every 52 or 53 weeks; longer ones would overlap.
            raise ValueError("cycle_weeks must lie between 1 and 52")
        if self.rolling_days < 1 or self.rolling_weeks < 1:
            raise ValueError("rolling frames need at least one row")

    def with_options(self, **changes) -> "ReportConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
