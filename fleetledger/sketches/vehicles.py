"""HyperLogLog sketches and a Bloom filter of fleet VINs, which can be queried without the source rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.functions.expressions import derive, aggregate_by
from fleetledger.sources.store import Store
from fleetledger.vehicles.feed import parse_listed_records
from fleetledger.vehicles.master import HAS_KEY

RUN_SUMMARIES = "run_summaries"
VIN_FILTER = "known_vin_filter"

# 2^14 HyperLogLog registers: at most 16 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14

# A blocked Bloom filter, one table row per block. A VIN sets two bits in each word of one block,
# which uses 2 bytes per VIN and gives a false positive rate of about 0.15%.
BLOOM_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
VINS_PER_BLOCK = 16


def summarize_runs(records: DataFrame) -> DataFrame:
    """Count the records with a vehicle key and build an HLL sketch of their VINs, per run and country."""
    return aggregate_by(
        records.filter(HAS_KEY),
        ["run_id", "received_at", "country"],
        records="count(*)",
        vins=f"hll_sketch_agg(vin, {HLL_BITS})",
    )


def store_run_summaries(store: Store) -> None:
    """Upsert summaries of the currently staged runs. Summaries of runs already consumed by a load are retained."""
    records = parse_listed_records(store.read("vehicle_feed"), store.read("feed_runs"))
    store.table(RUN_SUMMARIES).upsert(summarize_runs(records), ["run_id"])


def estimate_distinct_vehicles(summaries: DataFrame) -> DataFrame:
    """Cube record counts and estimated distinct VINs by country and month. A null dimension means all values."""
    with_month = derive(summaries, feed_month="left(string(received_at), 7)")
    return with_month.cube("country", "feed_month").agg(
        F.expr("sum(records) AS records"),
        F.expr("hll_sketch_estimate(hll_union_agg(vins)) AS vehicles"),
    )


def _block_index_expr(num_blocks: int) -> str:
    return f"pmod(xxhash64(vin), {num_blocks}L)"


def _bit_mask_expr(word: str) -> str:
    """Return a SQL expression for the VIN's two-bit mask in the given Bloom filter word."""
    first_bit, second_bit = (
        f"shiftleft(1L, int(xxhash64(vin, '{word}', {bit}) & 63))" for bit in range(2)
    )
    return f"({first_bit} | {second_bit})"


def build_vin_filter(master: DataFrame) -> DataFrame:
    """Build a Bloom filter of the master's VINs as a DataFrame, so that it need not fit on a single node."""
    vins = master.filter("vin IS NOT NULL").select("vin")
    num_blocks = max(1, math.ceil(vins.count() / VINS_PER_BLOCK))
    word_aggs = {word: f"bit_or({_bit_mask_expr(word)})" for word in BLOOM_WORD_COLUMNS}
    return derive(
        aggregate_by(
            derive(vins, block=_block_index_expr(num_blocks)), ["block"], **word_aggs
        ),
        blocks=f"{num_blocks}L",
    )


def store_vin_filter(store: Store) -> None:
    """Rebuild the stored Bloom filter of known VINs from the vehicle master."""
    store.table(VIN_FILTER).replace(build_vin_filter(store.read("vehicle_master")))


def screen_vins(headers: DataFrame, vin_filter: DataFrame) -> DataFrame:
    """Flag each distinct invoice VIN with `maybe_known`, which is false only for VINs absent from the master."""
    num_blocks = next((row.blocks for row in vin_filter.select("blocks").take(1)), 1)
    vins = aggregate_by(headers.filter("vin IS NOT NULL"), ["vin"], invoices="count(*)")
    probed = derive(vins, block=_block_index_expr(num_blocks)).join(
        vin_filter, "block", "left"
    )
    all_bits_set = " AND ".join(
        f"({_bit_mask_expr(word)} & ~{word}) = 0" for word in BLOOM_WORD_COLUMNS
    )
    return probed.selectExpr(
        "vin", "invoices", f"({all_bits_set}) IS TRUE AS maybe_known"
    )
