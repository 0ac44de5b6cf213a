"""Run parameters of the weekly forecasting batch.

The defaults describe the weekly run the jobs in ``shelfcast.plans`` perform:
data as of 2024-06-30, training from 2022-07-01, a 14-day forecast from
2024-07-01. Every operator takes its parameters explicitly; jobs take them
from a :class:`WeeklyRun`.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Fixed values of the business domain.
COMPANY = "KRA"  # company whose stores are forecast
CLOSED_MASK = "0000000"  # delivery mask of a store that takes no deliveries
REALIGN_MASK = "0101010"  # Tue/Thu/Sat deliveries: Saturday to Monday is one week
SUBSTITUTE_HOLIDAY = "Substitute Holiday"  # feed name of a day standing in for a holiday
CAP_THRESHOLD = 3  # daily demand at or above this counts as bulk ...
CAP_VALUE = 2  # ... and is capped to this many units
PANEL_FEATURES = ("week_month_std", "week", "holiday")  # non-target forecast channels, in order
MODEL_NAMES = ("nlinear", "dlinear", "nhits", "gbt", "gbt_categorical", "drift", "zero")


def day(text: str) -> _dt.date:
    """Parse an ISO ``yyyy-MM-dd`` string into a date."""
    return _dt.date.fromisoformat(text)


@dataclass(frozen=True)
class WeeklyRun:
    """Dates and sizes of one weekly run."""

    span_start: _dt.date = day("2022-01-01")
    as_of: _dt.date = day("2024-06-30")
    train_start: _dt.date = day("2022-07-01")
    forecast_start: _dt.date = day("2024-07-01")
    horizon: int = 14
    input_size: int = 7
    tree_lags: int = 5
    min_fit_days: int = 21
    company: str = COMPANY
    cap_threshold: int = CAP_THRESHOLD
    cap_value: int = CAP_VALUE
    features: tuple = field(default=PANEL_FEATURES)

    def with_(self, **changes) -> "WeeklyRun":
        return replace(self, **changes)


DEFAULT_RUN = WeeklyRun()
