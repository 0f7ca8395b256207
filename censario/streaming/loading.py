"""Continuous loading of a fact table from a streaming feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from censario.functions.measures import to_measure
from censario.model.feeds import DOWNLOAD_ORDER, Feed
from censario.model.tables import SLICE_KEYS, Table
from censario.operators.matching import filter_new_rows
from censario.operators.reshape import first_per_key
from censario.plans.loading import screening
from censario.plans.loading.screening import KnownKeys
from censario.plans.loading.summary import summarise_feed
from censario.sources.warehouse import Warehouse
from censario.streaming.current_table import STATE_BUCKETS, PartitionedMergeOnReadTable
from censario.streaming.job import StreamJob

# Partial aggregates per download and batch, for the slices that this stream owns.
CANDIDATE_ROWS = Table(
    "offers",
    {
        "id_fecha": "date",
        "id_municipio": "bigint",
        "recibido": "timestamp_ntz",
        "id_descarga": "bigint",
        "sexo": "string",
        "batch": "bigint",
        "total": "double",
        "n_lines": "bigint",
    },
    key=(*SLICE_KEYS, *DOWNLOAD_ORDER, "sexo", "batch"),
)


class ContinuousLoadJob(StreamJob):
    """Load a feed without a breakdown, taking each new slice from the oldest download containing it.

    That download may arrive after a newer one or span several batches. The job therefore stores
    every download's candidate rows, and updates a fact row it wrote when an older download or more
    lines arrive. Rows from other writers are never modified. Every step is idempotent, so a batch
    can be retried. A batch reads only the candidate partitions for its years and municipality buckets.

    If ``known_keys`` is omitted, each batch is validated against the warehouse's current dimensions.
    """

    keeps_state = False

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        feed: Feed,
        known_keys: KnownKeys | None = None,
        n_buckets: int = STATE_BUCKETS,
    ):
        if feed.breakdown:
            raise ValueError(
                f"{feed.name} has a breakdown; load its lines with load_feed"
            )
        super().__init__(warehouse.spark, folder)
        self.inputs = (feed.table,)
        self._warehouse = warehouse
        self._feed = feed
        self._known = known_keys
        self._offers = PartitionedMergeOnReadTable(
            self.spark,
            folder,
            CANDIDATE_ROWS,
            F.year("id_fecha"),
            "id_municipio",
            n_buckets,
        )
        warehouse.create(feed.fact, screening.get_quarantine_table(feed))

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return screening.offered_lines(self._feed, lines_df).writeStream.foreachBatch(
            self._load_batch
        )

    def result(self) -> DataFrame:
        """Return the fact rows inserted by this stream, each with its source download."""
        sources_df = first_per_key(
            self._offers.read(), SLICE_KEYS, DOWNLOAD_ORDER, ["id_descarga"]
        )
        return self._warehouse.read(self._feed.fact).join(sources_df, list(SLICE_KEYS))

    def _load_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        fact = self._feed.fact
        known_keys = self._known or KnownKeys.stored_in(self._warehouse)
        total = F.sum("value").alias("total")
        summary = summarise_feed(
            self._feed, batch_df, known_keys, [total], per=(*DOWNLOAD_ORDER, "sexo")
        )
        if summary.n_rejected:
            validated_df = summary.judged_lines()
            screening.quarantine_rejected_lines(
                self._warehouse, self._feed, validated_df, summary.rejected_ids
            )

        candidates_df = summary.fact_rows().withColumns(
            {"n_lines": F.col("n_valid"), "batch": F.lit(batch_id).cast("bigint")}
        )
        partitions = self._offers.parts_of(candidates_df)
        # Candidates are written before their fact rows, so a slice with none came from another writer.
        existing_df = self._warehouse.read_dates(fact, summary.dates)
        external_df = filter_new_rows(
            existing_df,
            self._offers.read_parts(partitions).select(*SLICE_KEYS).distinct(),
            SLICE_KEYS,
        )
        self._offers.update(
            filter_new_rows(candidates_df, external_df, SLICE_KEYS), batch_id
        )

        changed_df = self._changed_rows(self._offers.read_parts(partitions), batch_id)
        self._warehouse.upsert(fact, summary.dates, changed_df)

    def _changed_rows(self, candidates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the fact rows for slices whose oldest download received lines in this batch."""

        def sum_for_sex(sex: str, column: str) -> Column:
            return F.sum(F.when(F.col("sexo") == sex, F.col(column)))

        measures = self._feed.fact.measures
        mean_exprs = [
            to_measure(sum_for_sex(sex, "total") / sum_for_sex(sex, "n_lines")).alias(
                name
            )
            for sex, name in measures.items()
        ]
        in_batch = F.bool_or(F.col("batch") == batch_id).alias("in_batch")
        downloads_df = candidates_df.groupBy(*SLICE_KEYS, *DOWNLOAD_ORDER).agg(
            *mean_exprs, in_batch
        )
        oldest_df = first_per_key(
            downloads_df, SLICE_KEYS, DOWNLOAD_ORDER, [*measures.values(), "in_batch"]
        )
        return oldest_df.filter("in_batch")
