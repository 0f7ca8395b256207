"""Skew-tolerant window functions.

A Spark window sorts each group in a single task, which becomes a bottleneck when one group holds a
large part of the table. ``apply_group_window`` detects such groups and range-partitions them into
blocks of consecutive rows. The window then runs within each block, and one summary row per block
propagates the result across block boundaries. All other groups use a standard window, and both
paths produce the same rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from censario.functions import ColumnOrName
from censario.functions.measures import null_to_zero
from censario.operators.skew import MAX_GROUP_ROWS, apply_by_group_size, join_summary
from censario.storage import materialise

_GROUP = "_group"
_BLOCK = "_block"
_SUMMARY = "_summary"
_CARRIED = "_carried"


class GroupWindow:
    """Window functions for groups that fit in one task. Each adds a column called ``name``."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._order = list(order)
        self._whole = Window.partitionBy(*keys)
        self._sorted = self._whole.orderBy(*order)

    def lag(self, df: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
        return df.withColumn(name, F.lag(value).over(self._sorted))

    def lead(self, df: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
        return df.withColumn(name, F.lead(value).over(self._sorted))

    def total(self, df: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
        return df.withColumn(name, F.sum(value).over(self._whole))

    def running_sum(self, df: DataFrame, name: str, value: ColumnOrName) -> DataFrame:
        """Add the cumulative sum up to and including each row, treating nulls as zero."""
        cumulative_window = self._sorted.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, null_to_zero(F.sum(value).over(cumulative_window)))

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        return self.running_sum(df, name, F.lit(1))

    def rank(self, df: DataFrame, name: str) -> DataFrame:
        """Rank rows by the first order column only, so that ties share a rank."""
        rank_window = self._whole.orderBy(self._order[0])
        return df.withColumn(name, F.rank().over(rank_window).cast("bigint"))


class _BlockWindow(GroupWindow):
    """A ``GroupWindow`` for groups that are range-partitioned into numbered blocks."""

    def __init__(self, order: Sequence[str]):
        super().__init__([_GROUP, _BLOCK], order)
        self._blocks = Window.partitionBy(_GROUP).orderBy(_BLOCK)

    def lag(self, df, name, value):
        last_value = F.max_by(value, F.struct(*self._order))
        return self._shift(df, name, value, F.lag, last_value)

    def lead(self, df, name, value):
        first_value = F.min_by(value, F.struct(*self._order))
        return self._shift(df, name, value, F.lead, first_value)

    def total(self, df, name, value):
        group_total = F.sum(_SUMMARY).over(Window.partitionBy(_GROUP))
        return self._carry(df, F.sum(value), group_total).withColumnRenamed(
            _CARRIED, name
        )

    def running_sum(self, df, name, value):
        preceding_blocks = self._blocks.rowsBetween(Window.unboundedPreceding, -1)
        offset_df = self._carry(
            df, F.sum(value), null_to_zero(F.sum(_SUMMARY).over(preceding_blocks))
        )
        block_sums_df = super().running_sum(offset_df, name, value)
        return block_sums_df.withColumn(name, F.col(name) + F.col(_CARRIED)).drop(
            _CARRIED
        )

    def rank(self, df, name):
        numbered_df = self.row_number(df, name).withColumn(
            "_tie", F.struct(self._order[0])
        )
        ranks_df = numbered_df.groupBy(_GROUP, "_tie").agg(F.min(name).alias(name))
        return join_summary(numbered_df.drop(name), ranks_df, [_GROUP, "_tie"]).drop(
            "_tie"
        )

    def _shift(self, df, name, value, shift_fn, boundary_value: Column) -> DataFrame:
        boundary_df = self._carry(
            df, boundary_value, shift_fn(_SUMMARY).over(self._blocks)
        )
        is_boundary = shift_fn(_BLOCK).over(self._sorted).isNull()
        shifted = F.when(is_boundary, F.col(_CARRIED)).otherwise(
            shift_fn(value).over(self._sorted)
        )
        return boundary_df.withColumn(name, shifted).drop(_CARRIED)

    def _carry(
        self, df: DataFrame, block_agg: Column, window_expr: Column
    ) -> DataFrame:
        """Evaluate ``window_expr`` over the block summaries and join it to each block's rows."""
        summaries_df = df.groupBy(_GROUP, _BLOCK).agg(block_agg.alias(_SUMMARY))
        block_values_df = summaries_df.select(
            _GROUP, _BLOCK, window_expr.alias(_CARRIED)
        )
        return df.join(
            materialise(block_values_df, "block-summaries"), [_GROUP, _BLOCK]
        )


def apply_group_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, GroupWindow], DataFrame],
    max_group_rows: int = MAX_GROUP_ROWS,
    *,
    ignores_copies: bool = False,
) -> DataFrame:
    """Apply ``transform(df, window)``, partitioning by ``keys`` and sorting by ascending ``order``.

    With no keys, the whole DataFrame is one group. ``transform`` may add columns and filter rows,
    but must preserve its input columns. Duplicate rows cannot be split across range partitions, so
    if they do not affect the result, set ``ignores_copies`` to deduplicate oversized groups first.
    """

    def apply_in_blocks(skewed_df: DataFrame) -> DataFrame:
        n_blocks = int(skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        skewed_df = skewed_df.distinct() if ignores_copies else skewed_df
        partitioned_df = skewed_df.repartitionByRange(
            n_blocks, *keys, *order
        ).withColumns(
            {_GROUP: F.struct(*keys or [F.lit(0)]), _BLOCK: F.spark_partition_id()}
        )
        # Range bounds come from a sample, so block IDs must be materialised before they are reused.
        blocks_df = materialise(partitioned_df, "blocks").repartitionById(
            n_blocks, _BLOCK
        )
        return transform(blocks_df, _BlockWindow(order)).drop(_GROUP, _BLOCK)

    return apply_by_group_size(
        df,
        keys,
        lambda regular_df: transform(regular_df, GroupWindow(keys, order)),
        apply_in_blocks,
        max_group_rows,
    )
