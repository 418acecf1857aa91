"""Binning grids that turn a point-in-interval range join into an equi-join on cell index.

Each interval is replicated to every cell it overlaps and each value maps to a single cell, so a
matching pair is produced exactly once. Correctness only requires the cell index to be
non-decreasing in the value; cell widths affect performance only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Limit the adjacent intervals per cell while keeping the exploded row count near the input size.
NEIGHBOURS_PER_CELL = 16
CELLS_PER_INTERVAL = 8
EXTRA_CELL_BUDGET = 100_000
MAX_CELLS_PER_INTERVAL = 16_384
# Fraction of the budget available for optional refinement into smaller cells.
REFINEMENT_BUDGET_FRACTION = 0.4

MAX_COORDINATE = 1e300
_ZERO_WIDTH_EXPONENT = -2000
_TEXT_BYTES = 7


def position(value: Column, data_type: DataType) -> Column:
    """Map a value to a finite double coordinate that is non-decreasing in the value.

    Distinct values, such as strings with a common prefix, may share a coordinate. The join still
    compares the original values.
    """
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("double")
    if isinstance(data_type, TimestampType):
        return F.unix_micros(value).cast("double")
    if isinstance(data_type, TimestampNTZType):
        epoch = F.lit("1970-01-01").cast(data_type)
        return F.timestamp_diff("MICROSECOND", epoch, value).cast("double")
    if isinstance(data_type, NumericType):
        return _clamp(value.cast("double"), -MAX_COORDINATE, MAX_COORDINATE)
    if data_type == StringType():
        prefix_hex = F.hex(F.substring(value.cast("binary"), 1, _TEXT_BYTES))
        return F.conv(F.rpad(prefix_hex, 2 * _TEXT_BYTES, "0"), 16, 10).cast("double")
    raise TypeError(
        f"ranges must be of numbers, dates, times or text, not {data_type.simpleString()}"
    )


@dataclass(frozen=True)
class WidthClass:
    """A group of intervals whose widths fall between the same consecutive powers of two."""

    exponent: int
    width: float
    count: int

    def cells(self, cell_width: float) -> float:
        """Estimate the total number of cells these intervals overlap."""
        return self.count * (1 + self.width / cell_width)

    def is_too_wide_for(self, cell_width: float) -> bool:
        """Return whether a single interval in this class would overlap too many cells."""
        return self.width > MAX_CELLS_PER_INTERVAL * cell_width


@dataclass(frozen=True)
class Level:
    """A grid resolution: one cell width and the interval width classes assigned to it."""

    cell_width: float
    classes: Sequence[WidthClass]

    @property
    def size(self) -> float:
        """The estimated number of (interval, cell) rows at this level."""
        return sum(c.cells(self.cell_width) for c in self.classes)


@dataclass(frozen=True)
class Grid:
    """One or more levels of cells covering the coordinate range where intervals start and end.

    Coordinates outside that range are clamped to the boundary cells, so open-ended intervals add
    no extra cost. Additional levels are created only when widths differ by orders of magnitude.
    """

    low: float
    high: float
    levels: Sequence[Level]

    @classmethod
    def fitted_to(cls, intervals: DataFrame, start: Column, end: Column) -> Grid:
        """Fit a grid in one pass. ``start`` and ``end`` are coordinates from :func:`position`."""
        stats = (
            intervals.groupBy(_width_exponent(start, end).alias("exponent"))
            .agg(
                F.count("*").alias("n"),
                F.min(end).alias("low"),
                F.max(start).alias("high"),
            )
            .collect()
        )
        if not stats:
            return cls(0.0, 0.0, [Level(1.0, [])])
        high = max(row.high for row in stats)
        low = min(high, *(row.low for row in stats))
        span = (high - low) or 1.0

        def estimate_width(exponent: int, count: int) -> float:
            return (
                span / count
                if exponent == _ZERO_WIDTH_EXPONENT
                else min(2.0**exponent, span)
            )

        classes = [
            WidthClass(row.exponent, estimate_width(row.exponent, row.n), row.n)
            for row in stats
        ]
        return cls(low, high, _build_levels(classes, span))

    @property
    def size(self) -> int:
        """The estimated number of (interval, cell) rows across all levels."""
        return math.ceil(sum(level.size for level in self.levels))

    @property
    def interval_count(self) -> int:
        """The number of intervals that the grid was fitted to."""
        return sum(c.count for level in self.levels for c in level.classes)

    def cell(self, point: Column, level: Column) -> Column:
        """Return the index of the cell containing a coordinate at the given level."""
        cell_width = F.lit([level.cell_width for level in self.levels])[level]
        return F.floor(_clamp(point, self.low, self.high) / cell_width)

    def level(self, start: Column, end: Column) -> Column:
        """Return the index of the level an interval is assigned to."""
        level_index = F.lit(0)
        for i, level in enumerate(self.levels[1:], start=1):
            in_level = _width_exponent(start, end).isin(
                [c.exponent for c in level.classes]
            )
            level_index = F.when(in_level, i).otherwise(level_index)
        return level_index


def _build_levels(classes: Sequence[WidthClass], span: float) -> list[Level]:
    """Greedily assign width classes to levels, narrowest first, within each level's cell budget."""
    budget = CELLS_PER_INTERVAL * sum(c.count for c in classes) + EXTRA_CELL_BUDGET
    pending = sorted(classes, key=lambda c: c.width)
    levels = []
    while pending:
        cell_width = pending[0].width
        while (
            cell_width < span
            and _max_intervals_per_cell(pending, 2 * cell_width) <= NEIGHBOURS_PER_CELL
        ):
            cell_width *= 2
        n_classes, n_cells = 0, 0.0
        for candidate in pending:
            n_cells += candidate.cells(cell_width)
            if n_cells > budget or candidate.is_too_wide_for(cell_width):
                break
            n_classes += 1
        levels.append(
            _refine_level(
                Level(cell_width, pending[:n_classes]),
                budget * REFINEMENT_BUDGET_FRACTION,
            )
        )
        pending = pending[n_classes:]
    return levels


def _refine_level(level: Level, budget: float) -> Level:
    """Halve the cell width while the budget allows, reducing false-positive join candidates."""
    while _max_intervals_per_cell(level.classes, level.cell_width) > 1:
        refined = Level(level.cell_width / 2, level.classes)
        if refined.size > budget or level.classes[-1].is_too_wide_for(
            refined.cell_width
        ):
            break
        level = refined
    return level


def _max_intervals_per_cell(classes: Sequence[WidthClass], cell_width: float) -> float:
    """Return an upper bound on the number of non-overlapping intervals that fit in one cell."""
    return sum(min(c.count, cell_width / c.width) for c in classes)


def _width_exponent(start: Column, end: Column) -> Column:
    return F.coalesce(F.ceil(F.log2(end - start)), F.lit(_ZERO_WIDTH_EXPONENT))


def _clamp(point: Column, low: float, high: float) -> Column:
    return F.when(point < low, low).when(point > high, high).otherwise(point)
