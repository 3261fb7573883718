"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.columns import row_key, unique_column_name, text_or_empty
from fleetledger.operators.skew import salted_join
from fleetledger.sources.scratch import materialize

MAX_BROADCAST_SOURCES = 100_000
# A document with more copies than this is replicated by several tasks.
COPIES_PER_TASK = 1_000


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Upsample or downsample documents so that each source's expected share of characters equals its normalized weight.

    By default, a source's weight is its size to the power 1 / `temperature`, so a temperature above 1 boosts
    small sources. If `weights` is given, unlisted sources are dropped and entries for sources with no text
    are ignored. The expected character count is `epochs` times that of the input. Each document's copy count
    is Poisson distributed with its source's sampling rate as the mean. It is derived from a hash of the id,
    text, source and `seed`, so it is the same across task retries and duplicate rows.

    Returns one row per copy, globally shuffled, with `rate`, `copy` (zero-based) and the sort key
    `shuffle_key`. Existing columns with these names are overwritten. A null source is treated as its own
    source, keyed by None. Documents are sampled regardless of length, including null and empty texts (size
    zero), but a source with no text at all is dropped. Empty input gives empty output.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    source_col, hash_col, count_col, start_col = (
        unique_column_name(docs, name)
        for name in ("source_key", "lot", "copies", "first_copy")
    )
    rates, n_sources, max_rate = _compute_sampling_rates(
        docs, weights, temperature, epochs
    )

    keyed_rows = docs.drop("rate").select(
        F.xxhash64("source").alias(source_col), F.struct("*").alias("row")
    )
    if n_sources <= MAX_BROADCAST_SOURCES:
        with_rates = keyed_rows.join(
            F.broadcast(rates.toDF(source_col, "rate")), source_col
        )
    else:
        with_rates = salted_join(
            keyed_rows, rates.toDF(source_col, "rate"), [source_col]
        )
    with_hashes = with_rates.select("row.*", "rate").withColumn(
        hash_col, row_key(F.col("source"), F.lit(seed))
    )
    uniform = (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52
    with_counts = with_hashes.withColumn(
        count_col, poisson_quantile(uniform, F.col("rate"))
    )

    batch_starts = F.when(
        F.col(count_col) > 0,
        F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_TASK)),
    )
    batches = with_counts.withColumn(start_col, F.explode(batch_starts))
    if max_rate > COPIES_PER_TASK:
        batches = batches.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            hash_col,
            start_col,
        )
    copy_indices = F.sequence(
        start_col, F.least(F.col(start_col) + COPIES_PER_TASK, count_col) - 1
    )
    copies = batches.withColumn("copy", F.explode(copy_indices)).withColumn(
        "shuffle_key", F.xxhash64(hash_col, "copy")
    )
    return copies.drop(hash_col, count_col, start_col).orderBy("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches `probability`. `mean` must be positive.

    To avoid underflow, probability masses are relative to the mass ten standard deviations below the mean.
    """
    margin = 10 * F.sqrt(mean)
    min_count = F.greatest(F.floor(mean - margin), F.lit(0))
    counts = F.sequence(min_count + 1, F.ceil(mean + margin) + 15)

    def accumulate_mass(target: Column) -> Column:
        def step(acc: Column, count: Column) -> Column:
            mass = acc.mass * mean / count
            updated = F.struct(
                count.alias("reached"),
                mass.alias("mass"),
                (acc.total + mass).alias("total"),
            )
            return F.when(
                acc.total < acc.goal, updated.withField("goal", acc.goal)
            ).otherwise(acc)

        one = F.lit(1.0)
        initial = F.struct(
            min_count.alias("reached"),
            one.alias("mass"),
            one.alias("total"),
            target.alias("goal"),
        )
        return F.aggregate(counts, initial, step)

    return accumulate_mass(probability * accumulate_mass(F.lit(math.inf)).total).reached


def _compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> tuple[DataFrame, int, float]:
    """Return the hash and sampling rate of each source in the mix, the total source count, and the maximum rate."""
    weight = F.pow("size", 1 / temperature)
    if weights is not None:
        named_weights = {
            name: float(value) for name, value in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            F.lit(list(named_weights.values())),
        )
        weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            F.try_element_at(weight_map, "source")
        )
    sizes = docs.groupBy("source").agg(F.sum(F.length(text_or_empty())).alias("size"))
    weight = F.when(F.col("size") > 0, weight).cast("double").alias("weight")
    source_stats = materialize(
        sizes.select(F.xxhash64("source").alias("source"), "size", weight)
    )

    density = F.try_divide("weight", "size")
    n_sources, total_size, total_weight, max_density = source_stats.agg(
        F.count("*"), F.sum("size"), F.sum("weight"), F.max(density)
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    rates = source_stats.select("source", (scale * density).alias("rate")).filter(
        "rate > 0"
    )
    return rates, n_sources, scale * (max_density or 0.0)
