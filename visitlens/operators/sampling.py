"""Hash-based sampling that is deterministic across task retries and reruns."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

_SLOT_BITS = 12
_MAX_POISSON_DRAW = 12  # The probability of a larger draw is below 1 in 10 billion.


def stratified_sample(
    df: DataFrame, *, key: str, stratum: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` rows from each stratum of n distinct keys.

    Null is a separate stratum. Adds ``sample_weight``, the number of rows a sampled row represents.

    The rows with the smallest hashes are selected. Each stratum is split into 4096 buckets by the
    leading bits of the hash. A row's rank in its stratum is the total size of the preceding buckets
    plus its rank in its own bucket, so no task sorts a whole stratum.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, got {one_in}")
    key_hash = xxhash64(lit(seed).cast("long"), key)
    bucket = struct(stratum, shiftright(key_hash, 64 - _SLOT_BITS).alias("number"))
    df = df.withColumn("_slot", bucket)

    by_stratum = Window.partitionBy(col("_slot")[stratum])
    buckets = (
        df.groupBy("_slot")
        .agg(count("*").alias("_units"))
        .select(
            "_slot",
            F.sum("_units").over(by_stratum).alias("_size"),
            (F.sum("_units").over(by_stratum.orderBy("_slot")) - col("_units")).alias(
                "_before"
            ),
        )
        .withColumn("_quota", ceil(col("_size") / one_in))
        .filter(col("_before") < col("_quota"))
    )
    rank = col("_before") + row_number().over(
        Window.partitionBy("_slot").orderBy(key_hash, key)
    )
    return (
        df.join(buckets, "_slot")
        .withColumns({"_place": rank, "sample_weight": col("_size") / col("_quota")})
        .filter(col("_place") <= col("_quota"))
        .drop("_slot", "_size", "_before", "_quota", "_place")
    )


def poisson_draw(*hash_cols: Column | str) -> Column:
    """Return a Poisson(1) draw determined only by the given columns.

    This gives a unit's frequency in a bootstrap resample, independently of all other units.
    """
    uniform = shiftrightunsigned(xxhash64(*hash_cols), 11) / float(2**53)
    probabilities = (
        math.exp(-1) / math.factorial(draw) for draw in range(_MAX_POISSON_DRAW)
    )
    zero_probability, *cdf_bounds = accumulate(probabilities)
    result = when(uniform < zero_probability, 0)
    for draw, bound in enumerate(cdf_bounds, start=1):
        result = result.when(uniform < bound, draw)
    return result.otherwise(_MAX_POISSON_DRAW)
