"""Planning policy: the parameters every job reads, as one frozen value."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Planning parameters.

    ``capacity_share`` sets the weekly capacity as a share of the mean weekly
    total when no fixed ``capacity`` is given.
    """

    uplift_cap: float = 0.5
    anomaly_threshold: float = 3.0
    clip_width: float = 3.0
    horizon: int = 12
    season_length: int = 52
    band_multiplier: float = 1.28
    upside_share: float = 1.2
    downside_share: float = 0.8
    intermittent_zero_share: float = 0.5
    stable_cv: float = 0.3
    capacity_share: float = 0.8
    capacity: int | None = None
    max_weekly_change: float = 0.2
    revenue_weight: float = 0.4
    margin_weight: float = 0.3
    service_weight: float = 0.2
    inventory_weight: float = 0.1
    cut_epsilon: float = 1e-9

    def __post_init__(self) -> None:
        if self.horizon < 1:
            raise ValueError("horizon must be at least 1 week")
        if self.season_length < 2:
            raise ValueError("season_length must be at least 2")
        if not 0 <= self.max_weekly_change < 1:
            raise ValueError("max_weekly_change must be at least 0 and below 1")


DEFAULT_POLICY = Policy()
