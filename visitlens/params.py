"""Study parameters.

A run of the feature job is defined by a study start, an ``as_of`` clock and a
few site conventions.  All of them are plain Python values that reach Spark as
literals, so Catalyst folds them and the date bounds are pushed into the
Parquet scan.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import datetime, time

SUNDAY = "sunday"
MONDAY = "monday"


def add_months(ts: datetime, months: int) -> datetime:
    """Calendar month arithmetic that keeps the time of day and clamps the
    day to the end of the target month (Jan 31 + 1 month is Feb 28/29)."""
    month_index = ts.month - 1 + months
    year = ts.year + month_index // 12
    month = month_index % 12 + 1
    day = min(ts.day, calendar.monthrange(year, month)[1])
    return ts.replace(year=year, month=month, day=day)


@dataclass(frozen=True)
class StudyParams:
    """Parameters of one feature run.

    start           exclusive lower bound of the study window
    as_of           the run's clock; the window ends a month before it
    site_source     geocoding source whose site coordinates are used
    week_start      first day of the week: ``sunday`` (day 1) or ``monday``
    event_cutoff    coded events count only if strictly older than this;
                    defaults to two years before ``start``
    window_months   longest window length in months
    upcoming_from   midnight from which on visits have no outcome yet: only
                    these get features, and they are in nobody's history
    """

    start: datetime
    as_of: datetime
    site_source: str = "main"
    week_start: str = SUNDAY
    event_cutoff: datetime | None = None
    window_months: int = 48
    upcoming_from: datetime | None = None

    def __post_init__(self) -> None:
        if self.upcoming_from and self.upcoming_from.time() != time.min:
            raise ValueError("upcoming_from must be a midnight")
        if self.week_start not in (SUNDAY, MONDAY):
            raise ValueError(f"week_start must be {SUNDAY!r} or {MONDAY!r}")
        if self.window_months <= 0:
            raise ValueError("window_months must be positive")

    @property
    def end(self) -> datetime:
        """Exclusive upper bound: the earlier of start + window_months and
        as_of - 1 month."""
        return min(add_months(self.start, self.window_months), add_months(self.as_of, -1))

    @property
    def events_before(self) -> datetime:
        if self.event_cutoff is not None:
            return self.event_cutoff
        return add_months(self.start, -24)

    def upcoming(self) -> "StudyParams":
        """The same study, looking at visits from its ``as_of`` on."""
        return replace(self, as_of=add_months(self.as_of, 12 * 100), window_months=12 * 100, upcoming_from=self.as_of)

    def with_event_cutoff(self, cutoff: datetime) -> "StudyParams":
        return replace(self, event_cutoff=cutoff)


# The study period of the bundled clinic extract: visits after 2016-01-01 up
# to a month before a mid-2020 run, i.e. the window ends 2020-01-01.
DEFAULT_PARAMS = StudyParams(start=datetime(2016, 1, 1), as_of=datetime(2020, 7, 1))

# Pregnancy recency needs events after the visits it is compared with, so the
# stand-alone recency check looks at events up to the run's clock.
RECENT_PREGNANCY_CUTOFF = datetime(2020, 7, 1)
