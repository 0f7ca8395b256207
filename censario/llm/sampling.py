"""Bounded stratified sampling for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.operators.skew import broadcast_if_small
from censario.storage import materialise


def sample_per_label(
    examples: DataFrame, limit: int, column: str = "text"
) -> DataFrame:
    """Sample at most ``limit`` distinct values of ``column`` per ``label``, with their ``draw``.

    ``draw`` is a hash of the value, so the sample is independent of row order and a heavily
    duplicated text counts once. Each label is first downsampled map-side to about the limit, then
    only the remaining hashes are aggregated to find the exact cutoff. Null labels are dropped.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)
    with_counts_df = examples.join(
        broadcast_if_small(examples.groupBy("label").count()), "label"
    )
    sampled_df = with_counts_df.filter(sample_key * F.col("count") < limit).select(
        column, "label", sample_key.alias("draw")
    )
    sampled_df = materialise(sampled_df.distinct(), "examples")
    smallest_keys = F.slice(F.sort_array(F.collect_list("draw")), 1, limit)
    cutoffs_df = broadcast_if_small(
        sampled_df.groupBy("label").agg(F.array_max(smallest_keys).alias("cutoff"))
    )
    return (
        sampled_df.join(cutoffs_df, "label")
        .filter(F.col("draw") <= F.col("cutoff"))
        .drop("cutoff")
    )
