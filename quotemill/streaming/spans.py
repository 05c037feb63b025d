"""Time ranges covered by a micro-batch, used to skip the stored rows that fall between them.

A batch typically covers the last few seconds, plus a few ticks that are minutes or a day late.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.times import periods_since_epoch

# Above this limit, spans are merged across the smallest gaps to keep the filter predicate short.
MAX_SPANS = 32


@dataclass(frozen=True)
class Spans:
    """Integer ranges representing either epoch seconds or table partition numbers."""

    ranges: tuple[range, ...]

    @classmethod
    def of(cls, df: DataFrame, time_col: str, seconds: int) -> "Spans":
        """Build spans covering the non-empty periods of `seconds`. The time range bounds how many are collected."""
        periods = np.sort(
            df.select(periods_since_epoch(time_col, seconds))
            .distinct()
            .toArrow()
            .column(0)
            .to_numpy()
        )
        gaps = np.diff(periods)
        largest_gap_indices = np.sort(np.argsort(-gaps, kind="stable")[: MAX_SPANS - 1])
        groups = np.split(
            periods, largest_gap_indices[gaps[largest_gap_indices] > 1] + 1
        )
        return cls(
            tuple(
                range(group[0] * seconds, (group[-1] + 1) * seconds)
                for group in groups
                if len(group)
            )
        )

    def __contains__(self, value: int) -> bool:
        return any(value in span for span in self.ranges)

    def widened(self, before: int, after: int) -> "Spans":
        """Return the spans padded by `before` and `after`. Negative values shrink them."""
        return Spans(
            tuple(range(span.start - before, span.stop + after) for span in self.ranges)
        )

    def periods(self, seconds: int) -> "Spans":
        """Return the indices of the periods of length `seconds` that the spans overlap."""
        return Spans(
            tuple(
                range(span.start // seconds, (span.stop - 1) // seconds + 1)
                for span in self.ranges
            )
        )

    def meets(self, start_col: str, end_col: str | None = None) -> Column:
        """Build a predicate for whether a timestamp or interval overlaps any span. Supports file skipping in scans."""
        predicates = [
            f"{end_col or start_col} >= timestamp_seconds({span.start}) AND {start_col} < timestamp_seconds({span.stop})"
            for span in self.ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")
