"""Deduplicate breakdown dimension members that are spelling variants of the same label.

The load matches labels exactly, so each spelling becomes a member, and the same value may be stored
under several of them. These are duplicates, so they are averaged rather than summed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import known, to_measure
from censario.functions.text import normalize_label
from censario.model.feeds import WITHHELD_MARKER
from censario.model.tables import SLICE_KEYS, Dimension, Fact, Table
from censario.operators.constraints import first_failed_rule
from censario.operators.skew import join_summary
from censario.plans.series import get_member_labels
from censario.sources.warehouse import Warehouse
from censario.storage import materialise

MERGED_MEMBERS = Table(
    "merged_members",
    {
        "dimension": "string",
        "member_id": "bigint",
        "label": "string",
        "surviving_id": "bigint",
    },
    key=("dimension", "member_id", "label"),
)


def get_orphan_table(fact: Fact) -> Table:
    """Return the quarantine table for fact rows with no municipality or no matching member."""
    return Table(f"quarantine_{fact.name}", {**fact.types, "reason": "string"})


def merge_variants(warehouse: Warehouse, fact: Fact) -> None:
    """Deduplicate to one member per label, keeping the smallest id, and one fact row per key.

    Only date partitions with changes are rewritten. The merge log and quarantined rows are written
    first and the dimension last, so an interrupted merge can safely be rerun.
    """
    dimension = fact.breakdown
    quarantine_table = get_orphan_table(fact)
    warehouse.create(MERGED_MEMBERS, quarantine_table)
    dimension_df = warehouse.read(dimension)
    members_df = materialise(_with_surviving_ids(dimension, dimension_df), "members")
    is_survivor = F.col(dimension.id) == F.col("surviving_id")
    duplicates_df = members_df.filter(~is_survivor).withColumnRenamed(
        dimension.id, "member_id"
    )
    warehouse.insert_ignore(
        MERGED_MEMBERS, duplicates_df.withColumn("dimension", F.lit(dimension.name))
    )

    rules = {
        "missing_key": F.isnotnull("id_municipio"),
        "unknown_member": F.isnotnull("label"),
    }
    fact_df = warehouse.read(fact).join(members_df, dimension.id, "left")
    fact_df = fact_df.withColumn("reason", first_failed_rule(rules))
    measures = fact.measures.values()
    is_clean = (
        F.isnull("reason")
        & is_survivor
        & (F.least(*measures, F.lit(0)) >= WITHHELD_MARKER)
    )
    merged_df = fact_df.groupBy(*SLICE_KEYS, "surviving_id", "reason").agg(
        *(_merge_measure(measure).alias(measure) for measure in measures),
        ((F.count("*") > 1) | ~F.bool_and(is_clean)).alias("changes"),
    )
    merged_df = materialise(
        merged_df.withColumnRenamed("surviving_id", dimension.id), "merged-rows"
    )
    changed_dates = [
        row.id_fecha
        for row in merged_df.filter("changes").select("id_fecha").distinct().collect()
    ]
    if changed_dates:
        orphans_df = fact_df.filter(F.isnotnull("reason")).select(
            *quarantine_table.columns
        )
        warehouse.append(
            quarantine_table, orphans_df.exceptAll(warehouse.read(quarantine_table))
        )
        warehouse.replace_dates(
            fact, changed_dates, merged_df.filter(F.isnull("reason"))
        )

    survivors_df = members_df.filter(is_survivor).withColumnRenamed(
        "label", dimension.label
    )
    if survivors_df.count() != dimension_df.count():
        warehouse.replace_members(dimension, survivors_df)


def _with_surviving_ids(dimension: Dimension, dimension_df: DataFrame) -> DataFrame:
    members_df = get_member_labels(dimension, dimension_df).withColumn(
        "folded", normalize_label("label")
    )
    min_ids_df = members_df.groupBy("folded").agg(
        F.min(dimension.id).alias("surviving_id")
    )
    return join_summary(members_df, min_ids_df, ["folded"]).drop("folded")


def _merge_measure(measure: str) -> Column:
    """Average the known counts, falling back to the withheld marker if any value is withheld."""
    return F.coalesce(
        to_measure(F.avg(known(measure))), F.when(F.min(measure) < 0, WITHHELD_MARKER)
    )
