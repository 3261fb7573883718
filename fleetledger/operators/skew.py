"""Hot key detection and skew-aware joins for keys with too many rows for one task."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.functions.expressions import all_not_null, derive
from fleetledger.sources.files import Folder
from fleetledger.sources.scratch import materialize

# Session setting: keys with fewer rows than this are never split.
MIN_PART_ROWS_SETTING = "spark.fleetledger.minPartRows"
MIN_PART_ROWS = 50_000
# Session setting: `repartition_by_size` adds partitions when their average row count would exceed this.
MAX_TASK_ROWS_SETTING = "spark.fleetledger.maxTaskRows"
MAX_TASK_ROWS = 500_000
# A hot key is split into parts of about a quarter of a shuffle partition, so the load stays balanced
# when parts hash to the same partition. MAX_PARTS bounds everything that is collected or broadcast.
PARTS_PER_PARTITION = 4
MAX_PARTS = 16_384
SAMPLES_PER_PART = 32
SAMPLE_SEED = 1

MAX_BROADCAST_BYTES = 8 << 20
MAX_BROADCAST_FILES = 64


def get_min_part_rows(spark: SparkSession) -> int:
    """Return the row count that any single task can handle, below which a key is never split."""
    return int(spark.conf.get(MIN_PART_ROWS_SETTING, str(MIN_PART_ROWS)))


def _get_max_task_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(MAX_TASK_ROWS)))


def _compute_num_partitions(spark: SparkSession, row_count: float) -> int:
    """Return the session's shuffle partition count, increased up to MAX_PARTS if `row_count` requires more."""
    required_partitions = math.ceil(row_count / _get_max_task_rows(spark))
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        min(required_partitions, MAX_PARTS),
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], row_count: float
) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with `row_count`, an approximate upper bound on the rows.

    By default, Spark never adds partitions and coalesces them by compressed size, which is a small fraction
    of the memory that wide rows use. That default is used only if all the rows fit in one task.
    """
    spark = df.sparkSession
    max_task_rows = _get_max_task_rows(spark)
    if row_count <= max_task_rows:
        return df.repartition(*keys)
    max_useful_partitions = math.ceil(
        row_count / min(get_min_part_rows(spark), max_task_rows)
    )
    return df.repartition(
        min(_compute_num_partitions(spark, row_count), max_useful_partitions), *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys to split, identified by hash. They affect only partitioning, never query results."""

    key_hash: str
    estimated_rows: dict[int, float]
    part_rows: float
    all_rows: float

    def __bool__(self) -> bool:
        return bool(self.estimated_rows)

    @property
    def condition(self) -> str:
        """SQL predicate that matches rows with a hot key."""
        return self._is_one_of(self.estimated_rows)

    @property
    def parts(self) -> str:
        """SQL expression for a key's number of parts. Powers of two keep it short for any number of keys."""
        hashes_by_num_parts = defaultdict(list)
        for hash_value, row_count in self.estimated_rows.items():
            hashes_by_num_parts[
                2 ** math.ceil(math.log2(row_count / self.part_rows))
            ].append(hash_value)
        branches = (
            f"WHEN {self._is_one_of(hashes)} THEN {num_parts}"
            for num_parts, hashes in hashes_by_num_parts.items()
        )
        return f"CASE {' '.join(branches)} ELSE 1 END"

    def _is_one_of(self, hashes: Iterable[int]) -> str:
        return f"({self.key_hash} IN ({', '.join(f'{hash_value}L' for hash_value in hashes)}))"


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect keys larger than one part."""
    return min(1.0, SAMPLES_PER_PART / get_min_part_rows(spark))


def sample_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and sample the rows at the rate given by `get_sample_fraction`."""
    return df.selectExpr(*columns).sample(
        get_sample_fraction(df.sparkSession), SAMPLE_SEED
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate which keys are larger than one part, using a single sampled scan of the key columns."""
    return find_hot_keys_in_sample(sample_columns(df, keys), keys)


def find_hot_keys_in_sample(sample: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Estimate the full dataset's hot keys from a `sample` produced by `sample_columns`."""
    spark = sample.sparkSession
    min_part_rows = get_min_part_rows(spark)
    fraction = get_sample_fraction(spark)
    key_hash = f"xxhash64({', '.join(keys)})"

    # The rollup's null row holds the total sample size. At most MAX_PARTS keys can exceed one part.
    hashes = sample.selectExpr(f"{key_hash} AS key_hash")
    counts = (
        hashes.rollup("key_hash")
        .count()
        .filter(f"key_hash IS NULL OR count >= {int(min_part_rows * fraction)}")
    )
    top_counts = counts.orderBy(F.expr("-count"), "key_hash").limit(MAX_PARTS + 1)
    estimates = {
        hash_value: count / fraction for hash_value, count in top_counts.collect()
    }
    total_rows = estimates.pop(None, 0)
    num_parts = min(
        MAX_PARTS, PARTS_PER_PARTITION * _compute_num_partitions(spark, total_rows)
    )
    part_rows = max(min_part_rows, total_rows / num_parts)
    hot_key_counts = {
        hash_value: row_count
        for hash_value, row_count in estimates.items()
        if row_count > part_rows
    }
    return HotKeys(key_hash, hot_key_counts, part_rows, total_rows)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to a `table` with few rows per join key. Either side may be large.

    Rows with a hot key are salted across several tasks, and the matching `table` rows are replicated to
    each. `like` is an optional cheaper DataFrame with the same key distribution, sampled instead of `df`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched table rows, as {how!r} would"
        )
    hot_keys = find_hot_keys(df if like is None else like, on)
    if not hot_keys:
        return df.join(table, list(on), how)

    # Unlike a random salt, this one is stable across task retries. The partition ID spreads out duplicate rows.
    salt = (
        f"pmod(hash(spark_partition_id(), {', '.join(df.columns)}), {hot_keys.parts})"
    )
    salted = derive(df, _salt=f"IF({hot_keys.condition}, {salt}, 0)")
    replicated = derive(table, _salt=f"explode(sequence(0, {hot_keys.parts} - 1))")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


class SizedJoinTable:
    """A table with few rows per key, materialized and measured once for joins to possibly skewed DataFrames.

    A small table, typically the keys of one batch or page, is broadcast, so the left side is neither
    sampled nor shuffled. Larger tables use a salted join. The first column must be a join key.
    """

    def __init__(self, table: DataFrame):
        self.rows = materialize(table)
        key = table.columns[0]
        row_bytes = f"octet_length(string(struct(*))) + {8 * len(table.columns)}"
        size_bytes, min_key, max_key = self.rows.selectExpr(
            f"coalesce(sum({row_bytes}), 0)", f"min({key})", f"max({key})"
        ).first()
        self._is_small = size_bytes <= MAX_BROADCAST_BYTES
        self._in_range = F.col(key).between(min_key, max_key)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        """Join `df`, as the left side, to this table."""
        if self._is_small:
            return df.join(F.broadcast(self.rows), list(on), how)
        # Rows with a null join key never match, so exclude them from the shuffle.
        joined = salted_join(df.filter(all_not_null(*on)), self.rows, on, how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            df.filter(f"NOT {all_not_null(*on)}"), allowMissingColumns=True
        )

    def matching(self, df: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Semi-join `df` to this table, by default on all the table's columns. A key range filter enables file skipping."""
        return self.join(
            df.filter(self._in_range), on or self.rows.columns, "left_semi"
        )


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    within: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table, using a broadcast join if its files are small and a salted join otherwise.

    `table` must be a single stored table, optionally filtered, projected or grouped, so that its file
    size is an upper bound. Alternatively, it must be no larger than `within`, which meets that requirement.
    """
    if _is_broadcastable(table if within is None else within):
        return df.join(F.broadcast(table), list(on), how)
    if df.isStreaming:
        # A stream cannot be sampled for hot keys; the micro-batch size bounds the rows per key instead.
        return df.join(table, list(on), how)
    return salted_join(df, table, on, how)


def _is_broadcastable(table: DataFrame) -> bool:
    files = table.inputFiles()
    if not 0 < len(files) <= MAX_BROADCAST_FILES:
        return False
    split_paths = (unquote(uri).rsplit("/", 1) for uri in files)
    return (
        sum(
            Folder(table.sparkSession, folder).size(name)
            for folder, name in split_paths
        )
        <= MAX_BROADCAST_BYTES
    )
