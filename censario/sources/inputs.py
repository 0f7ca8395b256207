"""Read job inputs from a folder of ``NAME.parquet`` tables or from a warehouse."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from censario.model.feeds import FEEDS, Feed
from censario.model.tables import Table
from censario.sources.warehouse import Warehouse, read_parquet
from censario.storage import exists


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its table's schema."""


@dataclass(frozen=True)
class InputReader:
    """Read tables from one or more read-only folders, using the first folder that has each table."""

    spark: SparkSession
    folder: str | Sequence[str]

    def has(self, table: Table) -> bool:
        return any(exists(self.spark, path) for path, _ in self._places(table))

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        candidates = self._places(table)
        path, warehouse = next(
            (c for c in candidates if exists(self.spark, c[0])), candidates[0]
        )
        if table.is_external:
            require_columns(self.spark, path, table)
        return (
            warehouse.read(table)
            if warehouse
            else read_parquet(self.spark, path, table)
        )

    def lines(self, feed: Feed) -> DataFrame:
        """Read the landing table of a feed."""
        return self.read(feed.table)

    def lines_by_feed(self, feeds: Iterable[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        return {feed: self.lines(feed) for feed in feeds}

    def _places(self, table: Table) -> list[tuple[str, Warehouse | None]]:
        """Return the table's candidate paths in lookup order, each with its warehouse, if any."""
        candidates = []
        for folder in [self.folder] if isinstance(self.folder, str) else self.folder:
            warehouse = Warehouse(self.spark, folder)
            candidates += [
                (f"{folder}/{table.name}.parquet", None),
                (warehouse.path(table), warehouse),
            ]
        return candidates


def require_columns(spark: SparkSession, path: str, table: Table) -> None:
    """Raise if a column is missing, as Spark would fill it with nulls that a load would then store."""
    actual_columns = spark.read.parquet(path).columns
    if missing := [column for column in table.columns if column not in actual_columns]:
        raise MissingColumnsError(f"{path} lacks {', '.join(missing)}")


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from an input folder, in the order given."""
    return [InputReader(spark, folder).read(table) for table in tables]
