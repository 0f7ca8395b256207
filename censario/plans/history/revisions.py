"""Reports on source revisions, which the load ignores because it keeps the first figure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from censario.functions.measures import (
    nan_to_null,
    null_to_zero,
    safe_ratio,
    to_measure,
)
from censario.model.feeds import FEED_SLICE_KEYS, LINE_ORDER, Feed
from censario.model.tables import SLICE_KEYS, Fact
from censario.model.vocabulary import SEXES
from censario.operators.constraints import all_not_null
from censario.operators.ordered import GroupWindow, apply_group_window
from censario.operators.skew import MAX_GROUP_ROWS
from censario.plans.loading.screening import with_feed_keys
from censario.plans.series import filter_valid_counts, get_latest_figures


def find_outdated_figures(fact: Fact, stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the stored measures that are null or differ from the latest figure in the feed."""
    latest_figures = get_latest_figures(
        filter_valid_counts(lines, SEXES), [*FEED_SLICE_KEYS, "sexo"], "id_descarga"
    )
    stored_value = F.coalesce(
        *(
            F.when(F.col("sexo") == sex, F.col(column))
            for sex, column in fact.measures.items()
        )
    )
    comparison = latest_figures.join(
        with_feed_keys(stored), list(FEED_SLICE_KEYS)
    ).select(
        *SLICE_KEYS,
        "sexo",
        stored_value.alias("stored_value"),
        F.col("figure").alias("newest_value"),
        "id_descarga",
    )
    return comparison.filter(~F.col("stored_value").eqNullSafe(F.col("newest_value")))


def compute_revision_sizes(feed: Feed, lines: DataFrame) -> DataFrame:
    """Summarise the differences between the first published and latest figures per year.

    A ``net_revision`` far from 0 indicates bias in the first figures. ``revised_share`` is the sum
    of absolute revisions divided by the sum of the first figures.
    """
    ordered_value = F.struct(*LINE_ORDER, "dato_n")
    first_value, latest_value = (
        to_measure(agg_func(ordered_value)["dato_n"]).cast("bigint")
        for agg_func in (F.min, F.max)
    )
    cells = (
        filter_valid_counts(lines, SEXES)
        .filter(all_not_null(feed.cell))
        .groupBy(*feed.cell)
    )
    cells = cells.agg(
        first_value.alias("first"), (latest_value - first_value).alias("revision")
    )
    abs_revision = F.abs("revision")
    return cells.groupBy("tempo").agg(
        F.count("*").alias("n_cells"),
        F.count_if(abs_revision > 0).alias("n_revised"),
        F.sum("revision").alias("net_revision"),
        F.max(abs_revision).alias("largest_revision"),
        safe_ratio(F.sum(abs_revision), F.sum("first")).alias("revised_share"),
    )


def build_version_history(
    feed: Feed, lines: DataFrame, max_cell_lines: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Build an SCD Type 2 history of each cell's values, with version numbers and validity periods.

    A repeatedly polled cell can have any number of lines. To handle this skew, cells with more than
    ``max_cell_lines`` lines are split across multiple tasks.
    """
    cell_keys = feed.cell_by_label
    # Wrap the value in a struct to distinguish a null value from the absence of a previous row.
    value = F.struct("dato_n")

    def assign_versions(df: DataFrame, window: GroupWindow) -> DataFrame:
        changes = window.lag(df, "before", value).filter(
            ~value.eqNullSafe(F.col("before"))
        )
        return window.lead(
            window.row_number(changes, "version_no"), "valid_to", "recibido"
        )

    keyed_lines = lines.filter(all_not_null(cell_keys))
    keyed_lines = keyed_lines.select(
        *cell_keys, *LINE_ORDER, nan_to_null("dato_n").alias("dato_n")
    )
    versions = apply_group_window(
        keyed_lines,
        cell_keys,
        LINE_ORDER,
        assign_versions,
        max_cell_lines,
        ignores_copies=True,
    )
    return versions.select(
        *cell_keys,
        F.col("version_no").cast("int"),
        "dato_n",
        F.col("recibido").alias("valid_from"),
        "valid_to",
    )


def compute_monthly_as_of_totals(lines: DataFrame) -> DataFrame:
    """Compute each year's overall total as of the end of every month with downloads.

    To avoid replicating figures for every month, each one contributes a delta in the month it
    arrives. The deltas are summed per year and month, then accumulated as a running total.
    """
    lines = lines.withColumn(
        "since", F.add_months(F.trunc(F.to_date("recibido"), "month"), 1)
    )
    monthly_figures = get_latest_figures(
        filter_valid_counts(lines), [*FEED_SLICE_KEYS, "since"]
    )
    prev_figure = F.lag("figure").over(
        Window.partitionBy(*FEED_SLICE_KEYS).orderBy("since")
    )
    deltas = monthly_figures.withColumn("before", prev_figure).groupBy("tempo", "since")
    deltas = deltas.agg(
        F.count_if(F.isnull("before")).alias("entered"),
        F.sum(F.col("figure") - null_to_zero("before")).alias("change"),
    )
    month_window = Window.partitionBy("tempo").orderBy("since")
    running_totals = deltas.withColumns(
        {
            "until": F.lead("since").over(month_window),
            "n_municipalities": F.sum("entered").over(month_window),
            "population": F.sum("change").over(month_window),
            "cut_offs": lines.select("since")
            .distinct()
            .agg(F.collect_list("since"))
            .scalar(),
        }
    )
    as_of, until = F.col("as_of"), F.col("until")
    return (
        running_totals.withColumn("as_of", F.explode("cut_offs"))
        .filter((as_of >= F.col("since")) & (until.isNull() | (as_of < until)))
        .select(as_of, "tempo", "n_municipalities", "population")
    )
