"""Run parameters of the packaged jobs.

Jobs take their clocks, thresholds and sample rates as arguments; the
``run_*`` entry points of the ``plans`` and ``streaming`` packages read them
from a ``JobSettings``.  ``DEFAULTS`` describes one reporting week,
2026-03-02 to 2026-03-08, checked at 02:05 on the following day.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class JobSettings:
    # Inverse sample rate of logged bid requests.
    rate: int = 10
    # First day and length of the reporting week.
    week_start: str = "2026-03-02"
    week_days: int = 7
    # Day of the daily jobs and readiness gates.
    day: str = "2026-03-04"
    # Wall-clock time at which checks run.
    now: str = "2026-03-09T02:05:00"
    # Inclusive hour range of the range job (crosses midnight on purpose).
    range_start: str = "2026-03-03T20:00:00"
    range_end: str = "2026-03-04T03:00:00"
    # Batch hour of the single hourly load.
    batch_hour: str = "2026-03-02T06:00:00"
    # Minimum rows per hour for the readiness gates, per table.
    min_rows: dict = field(default_factory=lambda: {
        "impression_requests": 30,
        "bid_request_imps": 40,
        "bid_facts": 10,
        "beacon_facts": 10,
        "adserver_ingest": 15,
        "beacon_ingest": 12,
        "audience_segments": 20,
        "bid_request_fact": 2,
    })
    # Retention: run day and today of the purge jobs, and days kept.
    retention_run_day: str = "2026-03-06"
    retention_today: str = "2026-03-06"
    retention_days: int = 3
    # Lateness delay of the streaming rollups, in hours.
    stream_delay_hours: int = 0
    # Delay of the streaming de-duplication, in hours.
    dedup_delay_hours: int = 24
    # Share of users kept by the user-id hash sample, in percent.
    uid_sample_percent: int = 10
    # How far an estimate from sampled users may be off its log, as a share.
    sample_tolerance: float = 0.25
    # Share of rows whose bounds hold the value over all users.
    confidence: float = 0.95
    # Least share of a DSP's bids, in percent, for a domain to be reported.
    top_domain_percent: int = 5
    # An hour's volume is unusual beyond so many spreads and this share of its usual volume.
    alarm_spreads: float = 5.0
    alarm_share: float = 0.3
    # Days without activity after which a publisher counts as lapsed.
    quiet_days: int = 2


DEFAULTS = JobSettings()
