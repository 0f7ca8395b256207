"""Shard a corpus by proportional stratified interleaving, preserving its source distribution.

Each source is shuffled by a seeded hash, and its rows are spaced evenly between 0 and 1. Sorting
all rows by that fraction interleaves the sources proportionally, so any contiguous range of rows,
including a shard or part of one, has the same source distribution as the full corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censario.operators.skew import join_summary

# Split each sort into this many ranges per shuffle partition to balance load across tasks.
_RANGES_PER_PARTITION = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's gapless zero-based index in its shard.

    Shard row counts differ by at most one. The result depends only on the ids, sources and seed,
    not on input partitioning. Rows with a null id are instead hashed on their other columns to
    avoid skew. A null source is treated as a separate source. Rows with duplicate ids each get a
    slot, but their relative order is unspecified. If there are fewer rows than shards, some shards
    are empty. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    source = F.col(source_column)
    seed_col = F.lit(seed)
    fallback_key = F.when(F.isnull(id_column), F.to_json(F.struct("*")))
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        F.struct(source).alias("stratum"),
        _uniform_hash(seed_col, F.col(id_column), source, fallback_key).alias("draw"),
        # A per-source offset prevents many small sources from mapping to the same fraction.
        _uniform_hash(source, seed_col).alias("phase"),
    )
    ranked_df = _add_row_numbers(
        hashed_df, ["stratum"], "draw", F.col("row")[id_column]
    )
    fraction = (F.col("number") + F.col("phase")) / F.col("total")
    spaced_df = ranked_df.select("row", "stratum", fraction.alias("fraction"))
    interleaved_df = _add_row_numbers(spaced_df, [], "fraction", F.col("stratum"))

    shard_expr = f"number * {n_shards} div total"
    slot_expr = f"number - (({shard_expr}) * total + {n_shards - 1}) div {n_shards}"
    row_with_shard = F.col("row").withField("shard", F.expr(shard_expr).cast("int"))
    return interleaved_df.select(
        row_with_shard.withField("slot", F.expr(slot_expr)).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields slot order.

    Large shards are written by multiple tasks. Raises an error if ``path`` already exists.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _uniform_hash(*columns: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _add_row_numbers(
    df: DataFrame, group_keys: list[str], sort_column: str, tiebreaker: Column
) -> DataFrame:
    """Add each row's zero-based ``number`` within its group and the group's ``total`` row count.

    ``sort_column`` is uniformly distributed between 0 and 1, so equal-width ranges split a group of
    any size evenly. Each range is sorted independently and offset by the cumulative count of the
    preceding ranges. Only these counts, one row per range, are ever shuffled to a single task.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn(
        "range", F.floor(F.col(sort_column) * n_partitions * _RANGES_PER_PARTITION)
    )
    group_window = Window.partitionBy(*group_keys)
    range_keys = [*group_keys, "range"]
    counts_df = df.groupBy(*range_keys).count()
    offsets_df = counts_df.select(
        *range_keys,
        (F.sum("count").over(group_window.orderBy("range")) - F.col("count")).alias(
            "start"
        ),
        F.sum("count").over(group_window).alias("total"),
    )
    rank_in_range = F.row_number().over(
        Window.partitionBy(*range_keys).orderBy(sort_column, tiebreaker)
    )
    return join_summary(df, offsets_df, range_keys).withColumn(
        "number", F.col("start") + rank_in_range - 1
    )
