"""Tunable parameters of the analytics jobs, in one immutable object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the batch and streaming jobs.

    window_minutes     length of the tumbling event-time window
    watermark_minutes  lateness bound of the continuous job
    ip_floor           request count per window and IP that flags a spike
    status_floor       4xx or 5xx count per window that flags a spike
    range_row_cap      newest rows a single range lookup returns
    default_top_n      n used by top-N lookups when none is given
    max_top_n          largest n a top-N lookup accepts
    default_from/to    range used when a request leaves a bound out, and the
                       range an empty answer is widened to
    """

    window_minutes: int = 10
    watermark_minutes: int = 5
    ip_floor: int = 500
    status_floor: int = 200
    range_row_cap: int = 10_000
    default_top_n: int = 10
    max_top_n: int = 100
    default_from: str = "2025-09-01T00:00:00Z"
    default_to: str = "2025-10-01T00:00:00Z"

    @property
    def window(self) -> str:
        return f"{self.window_minutes} minutes"

    @property
    def watermark(self) -> str:
        return f"{self.watermark_minutes} minutes"


DEFAULTS = Settings()
