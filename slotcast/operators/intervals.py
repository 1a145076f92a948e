"""Range joins and merging of half-open time intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.sources.scratch import BROADCAST_ROWS, materialize

_GRID_COLUMNS = ("_first", "_last", "_width")
_GRID_COPIES = 64


def _explode_to_bins(
    df: DataFrame, start_col: str, end_col: str, first_bin_col: str
) -> DataFrame:
    """Explode each interval to one row per ``_bin`` it touches, with its first bin in ``first_bin_col``."""
    first_bin, last_bin = (
        f"floor((least(greatest({bound}, _first), _last) - _first) / _width)"
        for bound in (start_col, end_col)
    )
    return df.selectExpr(
        "*",
        f"{first_bin} AS {first_bin_col}",
        f"explode(sequence({first_bin}, {last_bin})) AS _bin",
    )


class BinnedBreaks:
    """Breaks ``[break_start, break_end)``, binned for a range join with overlapping spans.

    Each key's time range, from its first break to its last, is split into bins, and spans are joined
    to breaks on key and bin. A span is therefore compared only with nearby breaks, and a popular
    match is spread over many join keys. Bin width scales to limit the bin count to about ``max_bins``,
    so an interval of years costs no more than one of days.

    The bins are materialized so that Spark knows their size. If they are small, it broadcasts them
    and avoids shuffling the spans; otherwise it shuffles both sides on key and bin.
    """

    def __init__(
        self,
        breaks: DataFrame,
        keys: Sequence[str],
        min_bin: int = 900,
        max_bins: int = 256,
    ):
        self.keys = list(keys)
        key_window = Window.partitionBy(*keys)
        breaks_with_grid = (
            breaks.filter("break_start < break_end")
            .groupBy(*breaks.columns)
            .agg(F.count("*").alias("copies"))
            .withColumns(
                {
                    "_first": F.min("break_start").over(key_window),
                    "_last": F.max("break_end").over(key_window),
                }
            )
            .withColumn(
                "_width",
                F.greatest(
                    F.lit(min_bin),
                    F.ceil((F.col("_last") - F.col("_first")) / max_bins),
                ),
            )
        )
        self._bins = materialize(
            _explode_to_bins(breaks_with_grid, "break_start", "break_end", "_break_bin")
        )
        grid_rows = self._bins.filter("_bin = 0 AND break_start = _first").select(
            *keys, *_GRID_COLUMNS
        )
        self._grids = grid_rows.distinct()
        self._few_grids = grid_rows.count() <= BROADCAST_ROWS

    def _with_grid(self, spans: DataFrame) -> DataFrame:
        """Join each span to its key's single grid row, using a broadcast or salted join to avoid skew."""
        if self._few_grids:
            return spans.join(F.broadcast(self._grids), self.keys)
        replicated_grids = self._grids.withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), F.lit(_GRID_COPIES - 1)))
        )
        salted_spans = spans.withColumn(
            "_copy", F.pmod(F.hash("start_s", "end_s"), F.lit(_GRID_COPIES))
        )
        return salted_spans.join(replicated_grids, [*self.keys, "_copy"]).drop("_copy")

    def overlaps(self, spans: DataFrame) -> DataFrame:
        """Join spans ``[start_s, end_s)`` to the breaks they overlap.

        Returns the columns of both sides, the pair's positive ``overlap``, and ``copies``, the number
        of identical break rows. A pair is kept only in the bin where its overlap begins, which
        makes the result independent of the bin size.
        """
        spans_in_range = self._with_grid(spans).filter(
            "start_s < end_s AND start_s < _last AND end_s > _first"
        )
        return (
            _explode_to_bins(spans_in_range, "start_s", "end_s", "_span_bin")
            .join(self._bins.drop(*_GRID_COLUMNS), [*self.keys, "_bin"])
            .filter(
                "_bin = greatest(_span_bin, _break_bin) AND start_s < break_end AND end_s > break_start"
            )
            .withColumn(
                "overlap",
                F.least("end_s", "break_end") - F.greatest("start_s", "break_start"),
            )
            .drop("_bin", "_span_bin", "_break_bin", *_GRID_COLUMNS)
        )


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's directly or transitively overlapping intervals. Adjacent intervals are not merged."""
    key_window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    previous_max_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(F.col(start_col) < previous_max_end, None).otherwise(
        F.col(start_col)
    )
    return (
        df.select(*keys, start_col, end_col)
        .distinct()
        .withColumn("_opening", merged_start)
        .select(*keys, F.max("_opening").over(key_window).alias(start_col), end_col)
        .groupBy(*keys, start_col)
        .agg(F.max(end_col).alias(end_col))
    )
