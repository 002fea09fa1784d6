"""Configured values of the service that every job shares.

These are the poller's settings: the exchange source that is synced, the cold-start
lookback, the request span and overlaps, the page limit and the freshness age. `now`
is the as-of instant of a run; the default is the instant at which the stored tables
were last made current, and live runs pass their own.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timezone


@dataclass(frozen=True)
class Settings:
    source: str = "vexa"
    now: datetime = datetime(2026, 2, 2, tzinfo=timezone.utc)
    lookback_years: int = 3
    span_intervals: int = 970
    sync_overlap: int = 20
    page_limit: int = 1000
    min_age_hours: float = 24.0
    backfill_chunk: int = 500
    backfill_overlap: int = 10
    spot_base_url: str = "https://spot.invalid/api/v3/klines"
    futures_base_url: str = "https://futures.invalid/fapi/v1/klines"

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULT = Settings()
