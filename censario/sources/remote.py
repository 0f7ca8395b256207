"""Fetch extracts from the statistics service for any number of municipalities.

A DataFrame of municipalities is batched into requests, which are distributed evenly across tasks.
The responses are returned as downloads for the CSV parser.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.functions.measures import nan_to_null
from censario.model.feeds import Feed
from censario.sources.csv_feed import split_downloads
from censario.sources.service import StatisticsService
from censario.storage import materialise


def download_dataset(
    service: StatisticsService,
    dataset: int,
    municipalities: DataFrame,
    labels: Sequence[str | int] = (),
) -> DataFrame:
    """Fetch a dataset for every ``id_municipio``, in the schema of the downloads table.

    Responses are materialised eagerly, so downstream actions do not call the service again.
    """

    def build_urls(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = service.addresses(dataset, batch.column(0).to_pylist(), labels)
            yield pa.record_batch({"url": pa.array(urls, pa.string())})

    def fetch_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url in (url for batch in batches for url in batch.column(0).to_pylist()):
            for page, body in enumerate(service.pages(url)):
                yield pa.record_batch(
                    {"url": [url], "page": [page], "contenido": [body]}
                )

    codes = (
        municipalities.select("id_municipio")
        .dropna()
        .distinct()
        .orderBy("id_municipio")
    )
    requests = codes.mapInArrow(build_urls, "url string").repartition(
        service.parallel_requests
    )
    pages = requests.mapInArrow(
        fetch_pages, "url string, page bigint, contenido binary"
    )
    downloads = pages.select(
        F.xxhash64("url", "page", "contenido").alias("id_descarga"),
        F.lit(dataset).alias("dataset"),
        "url",
        F.localtimestamp().alias("recibido"),
        "contenido",
    )
    return materialise(downloads, "downloads")


def extract_cells(
    service: StatisticsService,
    feed: Feed,
    municipalities: DataFrame,
    labels: Sequence[str | int] = (),
) -> DataFrame:
    """Fetch the selected cells and their values. Evaluation fails if any response is malformed."""
    lines = split_downloads(
        download_dataset(service, feed.dataset, municipalities, labels)
    )
    parse_error = F.coalesce(F.nullif("status", F.lit("ok")), "flaw")
    message = F.concat(F.lit(f"dataset {feed.dataset} cannot be read: "), parse_error)
    lines = lines.filter(
        F.when(parse_error.isNotNull(), F.raise_error(message)).otherwise(
            F.isnotnull("line")
        )
    )
    lines = lines.withColumnsRenamed({"label": column for column in feed.labels})
    cell_cols = [F.col(column).cast(feed.table.types[column]) for column in feed.cell]
    return lines.select(
        *cell_cols, nan_to_null(F.col("dato_n").cast("double")).alias("dato_n")
    )
