"""Insert new dimension members from the feeds. Existing members are never updated or renumbered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import null_to_zero
from censario.model.feeds import LINE_ORDER, Feed
from censario.model.tables import MUNICIPALITIES, Dimension, Table
from censario.operators.constraints import first_failed_rule
from censario.operators.matching import flag_new_rows, filter_new_rows
from censario.operators.ordered import apply_group_window
from censario.operators.reshape import first_per_key
from censario.operators.skew import join_summary
from censario.plans.loading.screening import filter_from_first_year, build_label_rules
from censario.sources.warehouse import Warehouse
from censario.storage import materialise

REJECTED_MEMBERS = Table(
    "refused_members",
    {
        "dimension": "string",
        "member_id": "bigint",
        "label": "string",
        "reason": "string",
    },
)


def sync_dimension(warehouse: Warehouse, feed: Feed, lines: DataFrame) -> DataFrame:
    """Insert the feed's new labels into its dimension, assigning ids in first-seen order.

    Returns the rejected labels, for ``record_rejected_members``.
    """
    breakdown = feed.breakdown
    dimension = feed.breakdown.dimension
    existing_df = warehouse.read(dimension)
    # Pre-aggregate cheaply so that the second aggregation sees only one row per label and download.
    label_arrivals = filter_from_first_year(feed, lines).groupBy(
        breakdown.column, "recibido"
    )
    label_arrivals = label_arrivals.agg(F.min("id_fila").alias("id_fila"))
    labels = first_per_key(
        label_arrivals, [breakdown.column], LINE_ORDER, LINE_ORDER
    ).select(
        F.lit(dimension.name).alias("dimension"),
        F.col(breakdown.column).alias(dimension.label),
        *LINE_ORDER,
        first_failed_rule(build_label_rules(breakdown)).alias("reason"),
    )
    candidates = materialise(
        filter_new_rows(labels, existing_df, [dimension.label]), "unseen-labels"
    )
    valid_labels = candidates.filter(F.isnull("reason"))
    if not valid_labels.isEmpty():
        add_labels(warehouse, dimension, valid_labels)
    return candidates.filter(F.isnotnull("reason")).select(
        "dimension",
        F.lit(None).cast("bigint").alias("member_id"),
        F.col(dimension.label).alias("label"),
        "reason",
    )


def add_labels(
    warehouse: Warehouse, dimension: Dimension, new_labels: DataFrame
) -> int:
    """Append distinct new labels with the next surrogate keys, in first-seen order."""
    max_id = warehouse.read(dimension).agg(null_to_zero(F.max(dimension.id))).scalar()
    numbered_df = apply_group_window(
        new_labels.withColumn("dimension", F.lit(dimension.name)),
        ["dimension"],
        LINE_ORDER,
        lambda rows, window: window.row_number(rows, "number"),
    )
    return warehouse.append(
        dimension, numbered_df.withColumn(dimension.id, max_id + F.col("number"))
    )


def register_municipalities(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Insert new codes into the municipality dimension, each with its first-seen name.

    Names stay unique: an existing name is never reused, and if new codes share a name the smallest
    code is kept. Returns the rejected codes, for ``record_rejected_members``.
    """
    existing_df = warehouse.read(MUNICIPALITIES)
    named_lines = lines.filter(
        F.col("cod_espazo").isNotNull()
        & (F.length("espazo") <= MUNICIPALITIES.label_length)
    )
    first_seen_names = first_per_key(
        named_lines, ["cod_espazo"], LINE_ORDER, ["espazo"]
    )
    new_members = filter_new_rows(
        first_seen_names.toDF(*MUNICIPALITIES.columns), existing_df, MUNICIPALITIES.key
    )
    min_code_per_name = new_members.groupBy("nombre").agg(
        F.min("id_municipio").alias("first_claim")
    )
    min_code_per_name = flag_new_rows(
        min_code_per_name, existing_df, ["nombre"], "is_free"
    )
    candidates = materialise(
        join_summary(new_members, min_code_per_name, ["nombre"]), "unseen-codes"
    )
    is_accepted = F.col("is_free") & (F.col("id_municipio") == F.col("first_claim"))
    warehouse.append(MUNICIPALITIES, candidates.filter(is_accepted))
    return candidates.filter(~is_accepted).select(
        F.lit(MUNICIPALITIES.name).alias("dimension"),
        F.col("id_municipio").alias("member_id"),
        F.col("nombre").alias("label"),
        F.lit("name_taken").alias("reason"),
    )


def record_rejected_members(warehouse: Warehouse, rejected_df: DataFrame) -> int:
    """Append the rejected members that are not already recorded and return the row count."""
    warehouse.create(REJECTED_MEMBERS)
    return warehouse.append(
        REJECTED_MEMBERS, rejected_df.subtract(warehouse.read(REJECTED_MEMBERS))
    )
