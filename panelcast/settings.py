"""Dates, window sizes and model parameters shared by all jobs in a forecasting run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class Settings:
    """Configuration for a forecasting run. All other dates are derived from these fields.

    Attributes:
        first_day: First day of the sales history.
        last_history_day: Last day with known sales; the forecast starts the next day.
        horizon_days: Number of days to forecast.
        cap: Upper bound at which sales are clipped in the training label.
        lags: Offset of each lag feature, in rows.
        windows: Size of each rolling window, in rows.
        disaster_feature: Whether enriched rows and models include the decaying disaster effect.
        folds: Number of expanding-window validation folds.
        trees: Number of boosted trees.
        max_depth: Maximum depth of each tree.
        learning_rate: Weight of each tree after the first.
        seed: Random seed for the sample used to find candidate splits.
        fit_tasks: Target number of training tasks, adjusted if the row count calls for fewer
            or more. Split candidates are sampled per task, so this also affects the model.
    """

    first_day: date = date(2013, 1, 1)
    last_history_day: date = date(2017, 8, 15)
    horizon_days: int = 16
    cap: float = 10000.0
    lags: tuple[int, ...] = (1, 2)
    windows: tuple[int, ...] = (14, 28)
    disaster_feature: bool = False
    folds: int = 3
    trees: int = 50
    max_depth: int = 3
    learning_rate: float = 0.15
    seed: int = 17
    fit_tasks: int = 8

    def __post_init__(self) -> None:
        if self.first_day > self.last_history_day:
            raise ValueError("first_day must not lie after last_history_day")
        if not self.lags or not self.windows:
            raise ValueError("at least one lag and one window are needed")
        if (
            min(self.horizon_days, self.folds, self.trees, *self.lags, *self.windows)
            < 1
        ):
            raise ValueError(
                "horizon_days, folds, trees, lags and windows must be at least 1"
            )

    @property
    def warmup_end(self) -> date:
        """Last day of the longest window's warm-up period, which is excluded from training."""
        return self.first_day + timedelta(max(self.windows) - 1)

    @property
    def holdout_cutoff(self) -> date:
        """Last training day when the final ``horizon_days`` of the history are held out."""
        return self.last_history_day - timedelta(self.horizon_days)

    @property
    def horizon_start(self) -> date:
        """First day to forecast."""
        return self.last_history_day + timedelta(1)

    @property
    def horizon_end(self) -> date:
        """Last day to forecast."""
        return self.last_history_day + timedelta(self.horizon_days)


DEFAULTS = Settings()
