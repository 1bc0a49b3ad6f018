"""Pipeline run configuration."""

from dataclasses import dataclass
from datetime import date

from shelfcast import defaults


@dataclass(frozen=True)
class Settings:
    """Parameters for outlier capping, the baseline forecast, and the backtest or planning horizon in weeks.

    ``week_label`` selects the date that identifies a week in the stage tables; other jobs always use Monday.
    ``as_of`` is the inclusive cutoff date of the sales history. Later sales are excluded so that a mistyped year
    cannot shift the planning period. If it is unset, the history ends at the latest sale date.
    """

    week_label: str = "monday"
    cap_quantile: float = defaults.CAP_QUANTILE
    window: int = defaults.FORECAST_WINDOW
    safety_units: float = defaults.SAFETY_UNITS
    horizon: int = defaults.HORIZON
    as_of: date | None = None

    def __post_init__(self) -> None:
        if min(self.window, self.horizon) < 1 or not 0 <= self.cap_quantile <= 1:
            raise ValueError(
                f"The window and horizon must be positive and the quantile between 0 and 1: {self}"
            )
        # Coerce to float so persisted settings have the same type whether 1 or 1.0 was passed.
        for name in ("cap_quantile", "safety_units"):
            object.__setattr__(self, name, float(getattr(self, name)))


DEFAULT_SETTINGS = Settings()
