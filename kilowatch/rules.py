"""Business rules for aggregating readings into usage and alerts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class UsageRules:
    """Windowing and alert threshold settings for usage aggregation.

    Attributes:
        window: Duration of a usage window. Windows are half-open and aligned to UTC.
        slide: Interval between window starts. ``None`` gives tumbling windows.
        delay: Watermark delay: how far the max event time must pass a window's end to close it.
        limit_kwh: A window raises an alert when its total is strictly above this threshold.
        alert_type: The label assigned to alerts.
        decimals: Decimal places to round totals to before the threshold check, so that
            twenty readings of 0.1 sum to 2.0 and not slightly more. ``None`` disables rounding.
    """

    window: timedelta = timedelta(minutes=15)
    slide: timedelta | None = None
    delay: timedelta = timedelta(minutes=5)
    limit_kwh: float = 2.0
    alert_type: str = "HIGH_USAGE"
    decimals: int | None = 6

    def __post_init__(self) -> None:
        if self.window <= timedelta(0):
            raise ValueError(f"window must be positive, not {self.window}")
        if self.slide is not None and not timedelta(0) < self.slide <= self.window:
            raise ValueError(
                f"slide must be positive and at most the window, not {self.slide}"
            )
        if self.delay < timedelta(0):
            raise ValueError(f"delay must not be negative, not {self.delay}")
        if self.decimals is not None and not 0 <= self.decimals <= 15:
            raise ValueError(f"decimals must be from 0 to 15, not {self.decimals}")

    def require_tumbling(self) -> None:
        """Raise if windows overlap. Used by jobs that assign each reading to exactly one window."""
        if self.slide not in (None, self.window):
            raise ValueError("this job needs windows that do not overlap")


DEFAULT_RULES = UsageRules()
