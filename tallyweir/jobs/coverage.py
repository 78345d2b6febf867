"""Track which events a rollup has counted. Every rollup job reads this state and commits it with its counts.

Watermarks are stored per day range, because a recount advances some days further than others. An event is covered
if it was ingested by its day's watermark time and, for a warehouse table, appended by the watermark's table version.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyweir.functions.times import as_utc, to_micros
from tallyweir.sources.commits import Snapshot
from tallyweir.sources.table import Table
from tallyweir.sources.warehouse import read_day_partitions

COVERAGE_KEY = "coverage"

# Ingestion times are epoch microseconds. These sentinels sort before and after every real value.
NOTHING, EVERYTHING = -(2**63), 2**63 - 1

# A half-open range of day ordinals. An ordinal outside the valid date range makes that end unbounded.
DayRange = tuple[int, int]
ALL_DAYS = (0, date.max.toordinal() + 2)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_day_range(start_date: date | None, end_date: date | None = None) -> DayRange:
    """Convert optional, inclusive date bounds to a half-open `DayRange`."""
    return start_date.toordinal() if start_date else ALL_DAYS[0], (
        end_date.toordinal() + 1 if end_date else ALL_DAYS[1]
    )


def to_watermark_time(timestamp: datetime) -> int:
    """Convert a datetime to the epoch microseconds stored in a watermark."""
    return to_micros(as_utc(timestamp) - _EPOCH)


class Watermark(NamedTuple):
    """The ingestion time and table version a day is counted up to. The version is None for a DataFrame source."""

    through: int
    version: int | None


class Events:
    """An event source backed by a DataFrame or by a snapshot of an event table."""

    def __init__(self, source: DataFrame | Table) -> None:
        self._source = source
        self._snapshot = source.snapshot() if isinstance(source, Table) else None
        self.version = self._snapshot.version if self._snapshot else None

    def on(self, day_ranges: list[DayRange]) -> DataFrame:
        """Return events in `day_ranges`. Table partitions outside their overall bounds are pruned before listing."""
        df = self._source
        if self._snapshot:
            bounds = (
                (min(day_ranges)[0], max(end for _, end in day_ranges) - 1)
                if day_ranges
                else ALL_DAYS
            )
            date_bounds = (
                date.fromordinal(day) if 1 <= day <= date.max.toordinal() else None
                for day in bounds
            )
            df = read_day_partitions(self._source, *date_bounds, base=self._snapshot)
        return df.where(_in_day_ranges(day_ranges))

    def between(
        self, watermark: Watermark, through: int, day_ranges: list[DayRange]
    ) -> DataFrame:
        """Return events in `day_ranges` that were ingested up to `through` and are not covered by `watermark`."""
        df = (
            self.on(day_ranges).where(_is_ingested_between(watermark.through, through))
            if watermark.through < through
            else None
        )
        if self._snapshot:
            new_versions = (
                ()
                if watermark.version is None
                else range(watermark.version + 1, self.version + 1)
            )
            late_df = self._source.read_appended(new_versions).where(
                _in_day_ranges(day_ranges)
                & _is_ingested_between(NOTHING, watermark.through)
            )
            df = late_df if df is None else df.unionByName(late_df)
        return self._source.limit(0) if df is None else df

    def advance(self, watermark: Watermark, through: int) -> Watermark:
        """Return the watermark after counting these events up to `through`. Watermarks never move backward."""
        if watermark.through == EVERYTHING and self.version is None:
            raise ValueError(
                "This rollup follows the warehouse's event table. Pass that table, not a DataFrame."
            )
        # A time-only watermark may have skipped late-arriving rows, so it can't guarantee any version is complete.
        is_complete = watermark.version is not None or watermark.through == NOTHING
        return Watermark(
            max(watermark.through, through), self.version if is_complete else None
        )


@dataclass(frozen=True)
class Coverage:
    """A watermark for each day range; `marks[i]` applies from `starts[i]` up to the next start."""

    starts: tuple[int, ...]
    marks: tuple[Watermark | None, ...]

    @classmethod
    def of(cls, rollup: Snapshot) -> Coverage:
        """Load coverage from a rollup snapshot. The watermark is None for days with counts of unknown origin."""
        if not cls.is_stored_in(rollup):
            return cls.uniform(None if rollup.partitions else Watermark(NOTHING, None))
        starts, watermarks = zip(*rollup.progress[COVERAGE_KEY], strict=True)
        return cls(
            starts,
            tuple(watermark and Watermark(*watermark) for watermark in watermarks),
        )

    @classmethod
    def uniform(cls, watermark: Watermark | None) -> Coverage:
        """Create coverage with the same watermark for all days."""
        return cls((ALL_DAYS[0],), (watermark,))

    @staticmethod
    def is_stored_in(rollup: Snapshot) -> bool:
        """Return whether any rollup job has committed coverage to the table."""
        return COVERAGE_KEY in rollup.progress

    def as_progress(self) -> dict:
        """Serialize the coverage as a progress entry to commit."""
        return {
            COVERAGE_KEY: [
                [start, watermark and list(watermark)]
                for start, watermark in zip(self.starts, self.marks, strict=True)
            ]
        }

    def runs_by_mark(
        self, day_ranges: Iterable[DayRange] = (ALL_DAYS,)
    ) -> dict[Watermark | None, list[DayRange]]:
        """Group the days in `day_ranges` by watermark, merging adjacent ranges."""
        grouped = defaultdict(list)
        for day_range, watermark, is_selected in self._cut_by(list(day_ranges)):
            if is_selected:
                is_adjacent = (
                    grouped[watermark] and grouped[watermark][-1][1] == day_range[0]
                )
                grouped[watermark].append(
                    (grouped[watermark].pop()[0], day_range[1])
                    if is_adjacent
                    else day_range
                )
        return dict(grouped)

    def changed(
        self,
        day_ranges: list[DayRange],
        update: Callable[[Watermark | None], Watermark],
    ) -> Coverage:
        """Return a copy with `update` applied to the watermarks in `day_ranges`."""
        segments = [
            (start, update(watermark) if is_selected else watermark)
            for (start, _), watermark, is_selected in self._cut_by(day_ranges)
        ]
        return Coverage(
            *zip(
                *(
                    next(group)
                    for _, group in groupby(segments, key=lambda segment: segment[1])
                ),
                strict=True,
            )
        )

    def _cut_by(
        self, day_ranges: list[DayRange]
    ) -> list[tuple[DayRange, Watermark | None, bool]]:
        boundaries = sorted(
            {
                *self.starts,
                *ALL_DAYS,
                *(day for day_range in day_ranges for day in day_range),
            }
        )
        return [
            (
                (start, end),
                self.marks[bisect_right(self.starts, start) - 1],
                any(a <= start < b for a, b in day_ranges),
            )
            for start, end in pairwise(boundaries)
        ]


def select_new_events(
    events: Events, coverage: Coverage, through: int, day_ranges: list[DayRange]
) -> tuple[DataFrame, Coverage]:
    """Return the uncounted events up to `through`, and the updated coverage that includes them."""
    ranges_by_watermark = coverage.runs_by_mark(day_ranges)
    if None in ranges_by_watermark:
        raise ValueError(
            "The rollup has counts but no record of how far they reach. Recount all its days first."
        )
    new_coverage = coverage.changed(
        day_ranges, lambda watermark: events.advance(watermark, through)
    )
    return (
        reduce(
            DataFrame.unionByName,
            (
                events.between(watermark, through, ranges)
                for watermark, ranges in ranges_by_watermark.items()
            ),
        ),
        new_coverage,
    )


def select_events_to_recount(
    events: Events, coverage: Coverage, through: int, day_ranges: list[DayRange]
) -> tuple[DataFrame, Coverage]:
    """Return events in `day_ranges` up to the later of `through` and each day's watermark, and the updated coverage."""

    def refresh_watermark(watermark: Watermark | None) -> Watermark:
        return events.advance(watermark or Watermark(NOTHING, None), through)._replace(
            version=events.version
        )

    new_coverage = coverage.changed(day_ranges, refresh_watermark)
    ranges_by_watermark = new_coverage.runs_by_mark(day_ranges) or {
        Watermark(NOTHING, None): []
    }
    dfs = (
        events.on(ranges).where(_is_ingested_between(NOTHING, watermark.through))
        for watermark, ranges in ranges_by_watermark.items()
    )
    return reduce(DataFrame.unionByName, dfs), new_coverage


def _in_day_ranges(day_ranges: list[DayRange]) -> Column:
    def format_bound(day: int, comparison: str) -> str:
        midnight = f"timestamp_seconds({(day - _EPOCH.toordinal()) * 86_400})"
        return "true" if day in ALL_DAYS else f"timestamp {comparison} {midnight}"

    return expr(
        " OR ".join(
            f"{format_bound(start, '>=')} AND {format_bound(end, '<')}"
            for start, end in day_ranges
        )
        or "false"
    )


def _is_ingested_between(after: int, through: int) -> Column:
    lower = "true" if after == NOTHING else f"ingested_at > timestamp_micros({after})"
    upper = {NOTHING: "false", EVERYTHING: "true"}.get(
        through, f"ingested_at <= timestamp_micros({through})"
    )
    return expr(f"{lower} AND {upper}")
