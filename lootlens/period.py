"""The reporting period for a run. The library never reads the system clock."""

from dataclasses import dataclass
from datetime import date, timedelta

MIN_RANGE_DAYS = 7
MAX_RANGE_DAYS = 270


@dataclass(frozen=True)
class Period:
    """The game's launch date, the as-of date and the lookback window for reports."""

    launch: date
    as_of: date
    range_days: int = 90

    def __post_init__(self) -> None:
        if not MIN_RANGE_DAYS <= self.range_days <= MAX_RANGE_DAYS:
            raise ValueError(
                f"range_days must lie from {MIN_RANGE_DAYS} to {MAX_RANGE_DAYS}, not {self.range_days}"
            )

    @property
    def last_day(self) -> date:
        """The last complete day, which is the date of the latest delivery."""
        return self.as_of - timedelta(days=1)

    @property
    def range_start(self) -> date:
        """The first day of the lookback window."""
        return self.as_of - timedelta(days=self.range_days)


DEFAULT_PERIOD = Period(launch=date(2025, 7, 1), as_of=date(2026, 4, 28))
