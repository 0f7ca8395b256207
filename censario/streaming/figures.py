"""Streaming jobs that keep figures up to date as revisions arrive out of order.

Each job is a min or max aggregation. These are insensitive to ordering and duplicates, need
constant state per key, and partially aggregate a hot key's rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from censario.functions.dates import in_years
from censario.functions.measures import nan_to_null, to_measure
from censario.model import feeds
from censario.model.feeds import FEED_SLICE_KEYS, LINE_ORDER, Feed
from censario.model.tables import Table
from censario.model.vocabulary import AGE_BANDS, CALENDAR_YEARS, SEXES, TOTAL
from censario.operators.constraints import all_not_null
from censario.operators.reshape import last_per_key, pivot_to_array, union_tagged
from censario.operators.skew import join_summary
from censario.plans.loading.screening import filter_from_first_year
from censario.plans.series import get_area_lookup, filter_valid_counts
from censario.storage import materialise
from censario.streaming.current_table import (
    STATE_BUCKETS,
    MergeOnReadTable,
    OrderedMergeOnReadTable,
    PartitionedMergeOnReadTable,
)
from censario.streaming.job import StreamJob

_FIGURE_COLUMNS = (*LINE_ORDER, *FEED_SLICE_KEYS, "sexo", "dato_n")
_SLICE_TYPES = {"tempo": "int", "cod_espazo": "bigint"}

NATURAL_GROWTH = Table(
    "natural_growth",
    {
        **_SLICE_TYPES,
        "births": "bigint",
        "deaths": "bigint",
        "natural_growth": "bigint",
    },
    key=FEED_SLICE_KEYS,
)
MUNICIPAL_FIGURES = Table(
    "municipal_figures",
    {"comarca": "string", **_SLICE_TYPES, "figure": "bigint"},
    key=("comarca", *FEED_SLICE_KEYS),
)
DISTRICT_TOTALS = Table(
    "district_totals",
    {
        "comarca": "string",
        "tempo": "int",
        "n_municipalities": "bigint",
        "population": "bigint",
    },
    key=("comarca", "tempo"),
)
SLICE_PROGRESS = Table(
    "slice_progress",
    {
        **_SLICE_TYPES,
        "n_cells": "int",
        "first_seen": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
    },
    key=FEED_SLICE_KEYS,
)


class LatestFiguresJob(StreamJob):
    """Keep the latest line for each cell of a feed. A withdrawn figure remains as a null value.

    A feed can have nearly as many cells as lines, and a state store would read and rewrite them one
    at a time, in partitions that cannot be split. The output table is therefore the job's only state.
    """

    keeps_state = False
    _KEPT = (*LINE_ORDER, "dato_n")

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        super().__init__(spark, folder)
        self.inputs = (feed.table.only(*_FIGURE_COLUMNS, *feed.labels),)
        self._cell = feed.cell_by_label
        table = Table(
            "latest_figures",
            feed.table.only(*self._cell, *self._KEPT).types,
            self._cell,
        )
        self._figures = OrderedMergeOnReadTable(spark, folder, table, LINE_ORDER)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.filter(all_not_null(self._cell)).writeStream.foreachBatch(
            self._store_batch
        )

    def result(self) -> DataFrame:
        value_col = nan_to_null("dato_n").alias("dato_n")
        return self._figures.read().select(*self._cell, "id_fila", value_col)

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._figures.update(
            last_per_key(batch_df, self._cell, LINE_ORDER, self._KEPT), batch_id
        )


class NaturalGrowthJob(StreamJob):
    """Compute births minus deaths per year and municipality, once both have arrived.

    The two streams are unioned into one aggregation that keeps the latest line of each. A
    stream-stream join would hold every line in state and cross join the revisions of both sides.
    """

    _SIDES = {"births": feeds.BIRTHS_FEED, "deaths": feeds.DEATHS_FEED}
    inputs = tuple(feed.table.only(*_FIGURE_COLUMNS) for feed in _SIDES.values())

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._growth = MergeOnReadTable(spark, folder, NATURAL_GROWTH)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        streams_by_side = {
            side: filter_valid_counts(filter_from_first_year(feed, lines_df))
            for (side, feed), lines_df in zip(self._SIDES.items(), streams)
        }
        agg_exprs = [
            _latest_figure(F.when(F.col("side") == side, _timestamped_value())).alias(
                side
            )
            for side in streams_by_side
        ]
        paired_df = (
            union_tagged("side", streams_by_side)
            .groupBy(*FEED_SLICE_KEYS)
            .agg(*agg_exprs)
            .dropna()
        )
        growth_df = paired_df.withColumn(
            "natural_growth", F.col("births") - F.col("deaths")
        )
        return _update_mode_writer(growth_df).foreachBatch(self._growth.update)

    def result(self) -> DataFrame:
        return self._growth.read()


class DistrictTotalsJob(StreamJob):
    """Compute each district's yearly population from the latest figure of each municipality.

    A correction must replace the previous figure in the total, which a chained streaming aggregation
    cannot do. Each batch therefore upserts the changed figures and recomputes the affected districts,
    reading only the partitions for their years and district buckets.
    """

    inputs = (feeds.POPULATION_FEED.table.only(*_FIGURE_COLUMNS),)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gazetteer_df: DataFrame,
        years: range = CALENDAR_YEARS,
        n_buckets: int = STATE_BUCKETS,
    ):
        super().__init__(spark, folder)
        self._districts = get_area_lookup(gazetteer_df, "comarca").toDF(
            "cod_espazo", "comarca"
        )
        self._years = years
        self._figures = PartitionedMergeOnReadTable(
            spark, folder, MUNICIPAL_FIGURES, F.col("tempo"), "comarca", n_buckets
        )
        self._totals = MergeOnReadTable(spark, folder, DISTRICT_TOTALS)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        by_slice = (
            filter_valid_counts(lines_df)
            .filter(in_years("tempo", self._years))
            .groupBy(*FEED_SLICE_KEYS)
        )
        figures_df = by_slice.agg(_latest_figure(_timestamped_value()).alias("figure"))
        return _update_mode_writer(figures_df).foreachBatch(self._store_batch)

    def result(self) -> DataFrame:
        return self._totals.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = materialise(
            batch_df.join(self._districts, "cod_espazo"), "changed-figures"
        )
        self._figures.update(changed_df, batch_id)
        key_columns = list(DISTRICT_TOTALS.key)
        stored_df = self._figures.read_parts(self._figures.parts_of(changed_df))
        changed_keys_df = changed_df.select(*key_columns).distinct()
        by_district = join_summary(
            stored_df, changed_keys_df, key_columns, "left_semi"
        ).groupBy(*key_columns)
        totals_df = by_district.agg(
            F.count("*").alias("n_municipalities"), F.sum("figure").alias("population")
        )
        self._totals.update(totals_df, batch_id)


class SliceCompletionJob(StreamJob):
    """Track how many of the 57 cells of each age slice have arrived, and when it was completed."""

    inputs = (feeds.AGE_FEED.table.only("recibido", *feeds.AGE_FEED.cell),)
    _LABELS = (*AGE_BANDS, TOTAL)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._progress = MergeOnReadTable(spark, folder, SLICE_PROGRESS)

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        n_expected = len(self._LABELS) * len(SEXES)
        cell_index = _label_index(self._LABELS, feeds.AGE.column) * len(
            SEXES
        ) + _label_index(SEXES, "sexo")
        cells_df = lines_df.filter(all_not_null(FEED_SLICE_KEYS)).withColumn(
            "cell_no", cell_index
        )
        arrival_times = F.array_compact(
            pivot_to_array("min(recibido)", "cell_no", n_expected)
        )
        slices_df = cells_df.groupBy(*FEED_SLICE_KEYS).agg(
            arrival_times.alias("arrivals")
        )
        n_cells = F.size("arrivals")
        progress_df = slices_df.filter(n_cells > 0).select(
            *FEED_SLICE_KEYS,
            n_cells.alias("n_cells"),
            F.array_min("arrivals").alias("first_seen"),
            F.when(n_cells == n_expected, F.array_max("arrivals")).alias(
                "completed_at"
            ),
        )
        return _update_mode_writer(progress_df).foreachBatch(self._progress.update)

    def result(self) -> DataFrame:
        return self._progress.read()


def _timestamped_value() -> Column:
    """Build a struct of the ordering columns followed by the value, so ``max`` picks the latest."""
    return F.struct(*LINE_ORDER, "dato_n")


def _latest_figure(timestamped_value: Column) -> Column:
    return to_measure(F.max(timestamped_value)["dato_n"]).cast("bigint")


def _label_index(labels: tuple[str, ...], column: str) -> Column:
    """Return the zero-based index of the column's value in ``labels``, or null if it is absent."""
    return F.nullif(F.array_position(F.lit(list(labels)), F.col(column)), F.lit(0)) - 1


def _update_mode_writer(df: DataFrame) -> DataStreamWriter:
    return df.writeStream.outputMode("update")
