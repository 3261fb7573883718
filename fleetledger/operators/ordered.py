"""Running aggregates over ordered groups of any size.

A window function sends an entire group to one task. This module range-partitions oversized groups
into slices of consecutive rows, runs the window per slice, and combines the result with prefix
aggregates from a table with one row per slice. Without hot keys, the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetledger.functions.expressions import derive, nulls_last_key, aggregate_by
from fleetledger.operators.skew import (
    SAMPLE_SEED,
    SAMPLES_PER_PART,
    HotKeys,
    find_hot_keys_in_sample,
    sample_columns,
    get_sample_fraction,
    repartition_by_size,
)
from fleetledger.sources.scratch import materialize

# Column holding the slice index within a hot group, increasing in the group's sort order.
SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a group's non-null values, optionally including the current row."""

    function: Literal["sum", "first", "last"]
    value: str
    with_current_row: bool = True

    def over(self, window: str) -> str:
        """Return the SQL expression for this aggregate over `window`."""
        agg_expr = (
            f"sum({self.value})"
            if self.function == "sum"
            else f"{self.function}({self.value}) IGNORE NULLS"
        )
        frame_end = "CURRENT ROW" if self.with_current_row else "1 PRECEDING"
        return f"{agg_expr} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def of_slice(self, sort_key: str) -> str:
        """Return SQL for the partial aggregate of an entire slice, which is carried into later slices."""
        if self.function == "sum":
            return f"sum({self.value})"
        agg_function = "min_by" if self.function == "first" else "max_by"
        return f"{agg_function}({self.value}, {sort_key}) FILTER (WHERE ({self.value}) IS NOT NULL)"

    def combined(self, prefix_expr: str, current_expr: str) -> str:
        """Return SQL that merges the aggregate of preceding slices with the current slice's running value."""
        if self.function == "sum":
            return f"coalesce({prefix_expr} + {current_expr}, {prefix_expr}, {current_expr})"
        if self.function == "first":
            return f"coalesce({prefix_expr}, {current_expr})"
        return f"coalesce({current_expr}, {prefix_expr})"


def running_row_number() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a group."""
    return RunningAggregate("sum", "1")


def running_sum(expr: str) -> RunningAggregate:
    """Return an aggregate for the sum up to and including the current row."""
    return RunningAggregate("sum", expr)


def preceding_sum(expr: str) -> RunningAggregate:
    """Return an aggregate for the sum of preceding rows, which is null for the first row."""
    return RunningAggregate("sum", expr, with_current_row=False)


def running_first(expr: str) -> RunningAggregate:
    """Return an aggregate for the first non-null value up to and including the current row."""
    return RunningAggregate("first", expr)


def running_last(expr: str) -> RunningAggregate:
    """Return an aggregate for the last non-null value up to and including the current row."""
    return RunningAggregate("last", expr)


def preceding_last(expr: str) -> RunningAggregate:
    """Return an aggregate for the last non-null preceding value. `struct(...)` is never null, so it acts like `lag`."""
    return RunningAggregate("last", expr, with_current_row=False)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates using a plain window. The caller must ensure that each group fits in one task."""
    window = f"PARTITION BY {', '.join(by)} ORDER BY {', '.join(f'{column} NULLS LAST' for column in order)}"
    return derive(df, **{name: agg.over(window) for name, agg in aggregates.items()})


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows. `whole` holds the unsplit groups and `sliced` holds the range-partitioned hot groups."""

    by: list[str]
    order: list[str]
    whole: DataFrame
    sliced: DataFrame | None

    def scan(self, **aggregates: RunningAggregate) -> "OrderedGroups":
        """Add the named running aggregates. Consecutive scans share one shuffle and sort.

        Each call also makes one eager pass over the sliced rows to materialize their prefix aggregates.
        """
        sliced = None if self.sliced is None else self._scan_slices(aggregates)
        return replace(
            self,
            whole=with_running_aggregates(
                self.whole, self.by, self.order, **aggregates
            ),
            sliced=sliced,
        )

    def derive(self, **expressions: str) -> "OrderedGroups":
        """Add columns computed from row-level expressions."""
        sliced = None if self.sliced is None else derive(self.sliced, **expressions)
        return replace(self, whole=derive(self.whole, **expressions), sliced=sliced)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE_COLUMN))
        )

    def _scan_slices(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        slice_key = [*self.by, SLICE_COLUMN]
        keyed = derive(self.sliced, _sort_key=nulls_last_key(self.order))
        partials = aggregate_by(
            keyed,
            slice_key,
            **{name: agg.of_slice("_sort_key") for name, agg in aggregates.items()},
        )

        # Compute the prefix aggregates at the start of each slice. There are at most about 2 * MAX_PARTS slices.
        prefix_aggregates = {
            f"_earlier_{name}": RunningAggregate(agg.function, name, False)
            for name, agg in aggregates.items()
        }
        prefixes = with_running_aggregates(
            partials, self.by, [SLICE_COLUMN], **prefix_aggregates
        )
        prefix_lookup = materialize(
            prefixes.selectExpr(
                *(f"{column} AS _of_{column}" for column in slice_key),
                *prefix_aggregates,
            )
        )

        join_condition = F.expr(
            " AND ".join(f"{column} <=> _of_{column}" for column in slice_key)
        )
        windowed = with_running_aggregates(
            self.sliced, slice_key, self.order, **aggregates
        )
        joined = windowed.join(F.broadcast(prefix_lookup), join_condition, "left")
        result = derive(
            joined,
            **{
                name: agg.combined(f"_earlier_{name}", name)
                for name, agg in aggregates.items()
            },
        )
        return result.drop(*prefix_lookup.columns)


def build_ordered_groups(
    df: DataFrame, by: Sequence[str], order: Sequence[str], count_copies: bool = False
) -> OrderedGroups:
    """Group rows by the `by` columns and order each group by the `order` columns, ascending, nulls last.

    Tied rows stay in the same slice, so the sort key should be unique. If there are duplicates, set
    `count_copies` to return the distinct `by` and `order` values with their row count in `copies`.
    Each task then holds its rows twice, for aggregation and sorting, so partitions are sized by row count.
    """
    by, order = list(by), list(order)

    def deduplicate_if_requested(
        subset_df: DataFrame, partition_keys: list[str]
    ) -> DataFrame:
        if not count_copies:
            return subset_df
        # Groups that fit in one task are aggregated after the shuffle that the window needs anyway.
        return aggregate_by(
            repartition_by_size(subset_df, partition_keys, hot_keys.all_rows),
            partition_keys + order,
            copies="count(*)",
        )

    # Reuse one narrow sample to detect hot keys and to choose slice boundaries.
    sample = sample_columns(df, by + order[:1]).persist()
    try:
        hot_keys = find_hot_keys_in_sample(sample, by)
        if not hot_keys:
            return OrderedGroups(by, order, deduplicate_if_requested(df, by), None)
        boundaries = _Cuts.pick(sample, hot_keys, order[:1])
    finally:
        sample.unpersist()

    hot_df = df.filter(hot_keys.condition)
    if boundaries.repeat and len(order) > 1:
        boundaries = _Cuts.pick(sample_columns(hot_df, by + order), hot_keys, order)
    if boundaries.repeat and count_copies:
        # Duplicates of a single row would not fit in one task, so aggregate them before the shuffle.
        counts = aggregate_by(hot_df, by + order, copies="count(*)")
        sliced = repartition_by_size(
            boundaries.with_slice(counts), [*by, SLICE_COLUMN], hot_keys.all_rows
        )
    else:
        sliced = deduplicate_if_requested(
            boundaries.with_slice(hot_df), [*by, SLICE_COLUMN]
        )
    return OrderedGroups(
        by,
        order,
        deduplicate_if_requested(df.filter(f"NOT {hot_keys.condition}"), by),
        sliced,
    )


@dataclass(frozen=True)
class _Cuts:
    """Slice boundaries for hot groups. `repeat` is true if more rows tie on the sort key than fit in one slice."""

    place: Column
    ascending: Column
    count: int
    repeat: bool

    @classmethod
    def pick(cls, sample: DataFrame, hot_keys: HotKeys, columns: list[str]) -> "_Cuts":
        """Choose up to about MAX_PARTS evenly spaced boundaries from the hot groups in a `sample_columns` sample.

        The boundaries become a literal in the plan, so a retried task assigns every row to the same slice.
        """
        fraction = min(1.0, SAMPLES_PER_PART / hot_keys.part_rows)
        spacing = max(1, int(fraction * hot_keys.part_rows))
        sort_key = F.expr(nulls_last_key([hot_keys.key_hash, *columns]))
        subsample = sample.filter(hot_keys.condition).sample(
            fraction / get_sample_fraction(sample.sparkSession), SAMPLE_SEED + 1
        )
        sampled_keys = subsample.select(sort_key.alias("place"))
        ranked = derive(
            sampled_keys,
            number="row_number() OVER (PARTITION BY place.value_0 ORDER BY place)",
        )
        boundaries = [
            boundary
            for (boundary,) in ranked.filter(f"number % {spacing} = 0")
            .selectExpr("to_json(place)")
            .collect()
        ]

        # JSON preserves the value types and is constant-folded into one literal for any number of boundaries.
        boundary_array = F.from_json(
            F.lit(f"[{','.join(boundaries)}]"),
            ArrayType(sampled_keys.schema["place"].dataType),
        )
        return cls(
            sort_key,
            F.sort_array(boundary_array),
            len(boundaries),
            len(set(boundaries)) < len(boundaries),
        )

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add each row's slice index: the number of boundaries at or below its sort key, found by binary search.

        The search is a single fold. One projection per step would grow exponentially when the optimizer inlines it.
        """

        def build_state(sort_key: Column, index: Column) -> Column:
            return F.struct(sort_key.alias("place"), index.alias("passed"))

        def advance_search(acc: Column, stride: Column) -> Column:
            should_advance = (
                F.try_element_at(self.ascending, acc.passed + stride) <= acc.place
            )
            return build_state(
                acc.place, acc.passed + F.when(should_advance, stride).otherwise(0)
            )

        strides = F.lit(
            [1 << bit for bit in reversed(range(max(1, self.count.bit_length())))]
        )
        return df.withColumn(
            SLICE_COLUMN,
            F.aggregate(
                strides, build_state(self.place, F.lit(0)), advance_search
            ).passed,
        )
