"""Single-pass approximate aggregations over invoice staging."""

from pyspark.sql import DataFrame

from fleetledger.functions.expressions import (
    derive,
    literal,
    null_safe_isin,
    aggregate_by,
)
from fleetledger.sketches.vehicles import HLL_BITS
from fleetledger.sources.schemas import BUCKET_CODES, MONEY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch of this size has a normalized rank error below 0.07%.
KLL_SIZE = 4096

# A frequent-items sketch of this size has a count error of at most 0.022% of the rows, so the
# threshold separates orders with 0.1% of the rows from those with less than 0.05%.
TRACKED_ORDERS = 10_000
FREQUENT_SHARE = 0.00075

# Table-wide sketches are pre-aggregated into this many groups, so that no single task has to merge
# a sketch from every input partition.
MERGE_GROUPS = 64
_MERGE_GROUP = f"spark_partition_id() % {MERGE_GROUPS}"


def estimate_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate amount quantiles per organization and bucket. Each estimate is a value from the input."""
    mapped_lines = lines.filter(
        f"amount IS NOT NULL AND {null_safe_isin('tag', BUCKET_CODES)}"
    )
    # Scale to integer thousandths, since floating point would lose precision on large amounts.
    sketches = aggregate_by(
        mapped_lines,
        ["org_id", "tag"],
        row_count="count(*)",
        min_amount="min(amount)",
        max_amount="max(amount)",
        sketch=f"kll_sketch_agg_bigint(bigint(amount * 1000), {KLL_SIZE})",
    )
    quantile_exprs = {
        name: f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.001 AS {MONEY})"
        for name, rank in QUANTILES.items()
    }
    return derive(sketches, **quantile_exprs).drop("sketch")


def find_frequent_orders(lines: DataFrame) -> DataFrame:
    """Return purchase orders that account for about 0.1% or more of the rows with a non-null `po_header_id`."""
    orders = lines.filter("po_header_id IS NOT NULL").selectExpr(
        "po_header_id", f"{_MERGE_GROUP} AS merge_group"
    )
    partials = aggregate_by(
        orders,
        ["merge_group"],
        seen="count(*)",
        sketch=f"approx_top_k_accumulate(po_header_id, {TRACKED_ORDERS})",
    )
    # Group by a constant so that empty input, which has no sketch to combine, produces no rows.
    merged = aggregate_by(
        partials,
        ["true AS whole"],
        total_rows="sum(seen)",
        sketch=f"approx_top_k_combine(sketch, {TRACKED_ORDERS})",
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {TRACKED_ORDERS})) AS (po_header_id, estimated_rows)"
    return merged.selectExpr(top_k_expr, "total_rows").filter(
        f"estimated_rows >= {FREQUENT_SHARE} * total_rows"
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column: exact row count, null count and maximum length, and approximate distinct count."""
    partial_aggs, profile_exprs = {}, []
    for i, (name, dtype) in enumerate(df.dtypes):
        partial_aggs[f"filled_{i}"] = f"count({name})"
        partial_aggs[f"sketch_{i}"] = (
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {HLL_BITS})"
        )
        partial_aggs[f"length_{i}"] = (
            f"max(length({name}))" if dtype == "string" else "int(NULL)"
        )
        profile_exprs.append(
            f"""({literal(name)} AS column_name,
                 coalesce(sum(seen), 0) AS row_count,
                 coalesce(sum(seen - filled_{i}), 0) AS null_count,
                 max(length_{i}) AS max_length,
                 hll_sketch_estimate(hll_union_agg(sketch_{i}, true)) AS distinct_values)"""
        )
    partials = aggregate_by(
        derive(df, merge_group=_MERGE_GROUP),
        ["merge_group"],
        seen="count(*)",
        **partial_aggs,
    )
    merged = aggregate_by(partials, [], profile=f"array({', '.join(profile_exprs)})")
    return merged.selectExpr(f"{literal(table_name)} AS table_name", "inline(profile)")
