"""A Parquet warehouse with one folder per table. Assumes a single writer per table at a time."""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from censario.model.tables import Dimension, Fact, Table
from censario.operators.matching import filter_new_rows, with_upsert_outcome
from censario.session import run_concurrently
from censario.sources.swaps import TableSwap
from censario.storage import (
    qualify_path,
    list_folder,
    make_folder,
    materialise,
    scratch_path,
)


class WarehouseUnreachableError(OSError):
    """Raised when the warehouse location is not accessible."""


@dataclass(frozen=True)
class Warehouse:
    """Read and write Parquet tables under ``location``.

    If ``schema`` is set, the tables are also registered in the session catalog and kept in sync, so
    that SQL and dashboard clients can query them.
    """

    spark: SparkSession
    location: str
    schema: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, *, in_catalog: bool = False) -> Warehouse:
        """Return a new, empty warehouse in the shared folder."""
        schema = f"censario_{secrets.token_hex(8)}" if in_catalog else None
        return cls(spark, scratch_path(spark, "warehouse"), schema)

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Create the schema and ``tables`` if they do not exist."""
        try:
            for table in tables:
                make_folder(self.spark, self.path(table))
        except (OSError, Py4JJavaError, PySparkException) as error:
            raise WarehouseUnreachableError(
                f"cannot reach the warehouse at {self.location}"
            ) from error
        if self.schema:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS `{self.schema}` {self._at(self.location)}"
            )
            for table in tables:
                self._declare(table)

    def read(self, table: Table) -> DataFrame:
        if table.partition_by:
            return self._with_pending_swap(
                table, read_parquet(self.spark, self.path(table), table)
            )
        swap = TableSwap.pending(self.spark, self._journal(table))
        return read_parquet(self.spark, swap.path if swap else self.path(table), table)

    def read_dates(self, fact: Fact, dates: Sequence[dt.date]) -> DataFrame:
        """Read the given date partitions of a fact table without listing files in the others."""
        path = self.path(fact)
        existing_dates = set(self._dates_in(path))
        partition_paths = [
            f"{path}/{_partition_dir_name(date)}"
            for date in dates
            if date in existing_dates
        ]
        reader = self.spark.read.schema(fact.ddl).option("basePath", path)
        df = reader.parquet(*partition_paths).selectExpr(*fact.columns)
        return self._with_pending_swap(fact, df).filter(_date_predicate(dates))

    def read_declared(self, table: Table) -> DataFrame:
        """Read a table through the catalog, moving its partition columns back to the front."""
        catalog_df = self.spark.table(self._catalog_name(table))
        return catalog_df.select(
            *table.partition_by, *catalog_df.drop(*table.partition_by).columns
        )

    def append(self, table: Table, df: DataFrame) -> int:
        """Append ``df``, matching columns by name, and return the number of rows written."""
        self._finish_swap(table)
        observation = Observation()
        observed_df = _range_partition_and_sort(table, df).observe(
            observation, F.count("*").alias("n_rows")
        )
        _build_writer(table, observed_df).mode("append").save(self.path(table))
        self._refresh(table)
        return observation.get["n_rows"]

    def insert_ignore(self, table: Table, df: DataFrame) -> int:
        """Append the rows whose key is not in the table yet. ``df`` must be unique by key."""
        return self.append(table, filter_new_rows(df, self.read(table), table.key))

    def upsert(self, fact: Fact, dates: Sequence[dt.date], df: DataFrame) -> int:
        """Upsert the rows of ``df`` for ``dates`` and return the number inserted or updated.

        ``df`` must be unique by key. Only partitions with updated rows are rewritten; the others
        are appended to or left untouched.
        """
        self._finish_swap(fact)
        existing_df = self.read_dates(fact, dates)
        df = df.filter(_date_predicate(dates)).select(*fact.columns)
        outcomes_df = with_upsert_outcome(df, existing_df, fact.key)
        changes_df = materialise(
            outcomes_df.filter(F.col("outcome") != "unchanged"), "changes"
        )
        change_counts = changes_df.groupBy("id_fecha", "outcome").count().collect()
        updated_dates = [
            row.id_fecha for row in change_counts if row.outcome == "updated"
        ]
        if updated_dates:
            unchanged_df = filter_new_rows(existing_df, changes_df, fact.key)
            self.replace_dates(
                fact,
                updated_dates,
                unchanged_df.unionByName(changes_df.drop("outcome")),
            )
        if any(row.id_fecha not in updated_dates for row in change_counts):
            self.append(fact, changes_df.filter(~_date_predicate(updated_dates)))
        return sum(row["count"] for row in change_counts)

    def replace_year(self, fact: Fact, year: int, df: DataFrame) -> None:
        """Overwrite all of the fact table's partitions in ``year`` with that year's rows of ``df``."""
        df = materialise(df.filter(F.year("id_fecha") == year), "replacement")
        dates = {row.id_fecha for row in df.select("id_fecha").distinct().collect()}
        self._finish_swap(fact)
        dates |= {date for date in self._dates_in(self.path(fact)) if date.year == year}
        self.replace_dates(fact, sorted(dates), df)

    def replace_dates(
        self, fact: Fact, dates: Sequence[dt.date], df: DataFrame
    ) -> None:
        """Overwrite the fact table's partitions for ``dates`` with the matching rows of ``df``.

        If the write is interrupted, ``read`` returns either all the old rows or all the new ones.
        """
        self._swap_in(fact, df.filter(_date_predicate(dates)), dates)

    def replace_members(self, dimension: Dimension, df: DataFrame) -> None:
        """Overwrite the dimension table with ``df``, with the same guarantee as ``replace_dates``."""
        self._swap_in(dimension, df)

    def _swap_in(
        self, table: Table, df: DataFrame, dates: Sequence[dt.date] = ()
    ) -> None:
        self._finish_swap(table)
        swap = TableSwap(self.spark, self._journal(table))
        _build_writer(table, _range_partition_and_sort(table, df)).save(swap.path)
        # A partition that ends up with no rows is staged as an empty folder.
        for date in dates:
            make_folder(self.spark, f"{swap.path}/{_partition_dir_name(date)}")
        swap.mark_ready()
        self._finish_swap(table)

    def _finish_swap(self, table: Table) -> None:
        """Apply any pending swap by writing its staged rows over the table. This is idempotent."""
        if not (swap := TableSwap.pending(self.spark, self._journal(table))):
            return
        staged_df = read_parquet(self.spark, swap.path, table)
        writer = _build_writer(table, _range_partition_and_sort(table, staged_df))
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").save(
            self.path(table)
        )
        for partition_dir in map(_partition_dir_name, self._dates_in(swap.path)):
            if not list_folder(self.spark, f"{swap.path}/{partition_dir}"):
                empty_df = staged_df.drop("id_fecha").limit(0)
                empty_df.write.mode("overwrite").parquet(
                    f"{self.path(table)}/{partition_dir}"
                )
        self._refresh(table)
        swap.mark_done()

    def _with_pending_swap(self, table: Table, df: DataFrame) -> DataFrame:
        if not (swap := TableSwap.pending(self.spark, self._journal(table))):
            return df
        staged_df = read_parquet(self.spark, swap.path, table)
        return df.filter(~_date_predicate(self._dates_in(swap.path))).unionByName(
            staged_df
        )

    def _journal(self, table: Table) -> str:
        return f"{self.location}/_swaps/{table.name}"

    def _dates_in(self, path: str) -> list[dt.date]:
        partition_specs = (
            name.partition("=") for name in list_folder(self.spark, path)
        )
        return [
            dt.date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == "id_fecha"
        ]

    def _catalog_name(self, table: Table) -> str:
        return f"`{self.schema}`.{table.name}"

    def _at(self, path: str) -> str:
        """Build an absolute LOCATION clause, as the catalog resolves relative paths in the schema."""
        escaped_path = (
            qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped_path}'"

    def _declare(self, table: Table) -> None:
        if self.spark.catalog.tableExists(self._catalog_name(table)):
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self._catalog_name(table)} ({table.ddl}) "
            f"USING parquet {partition_clause} {self._at(self.path(table))}"
        )
        self._refresh(table)

    def _refresh(self, table: Table) -> None:
        if self.schema and table.partition_by:
            self.spark.catalog.recoverPartitions(self._catalog_name(table))
        elif self.schema:
            self.spark.catalog.refreshTable(self._catalog_name(table))


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet table with all columns, including partition columns, in declared order."""
    df = spark.read.schema(table.ddl).parquet(path)
    return df if df.columns == table.columns else df.selectExpr(*table.columns)


def create_scratch_warehouse(
    spark: SparkSession, seed_data: dict[Table, DataFrame]
) -> Warehouse:
    """Create a scratch warehouse populated with ``seed_data``, for jobs whose input is read-only."""
    warehouse = Warehouse.scratch(spark)
    warehouse.create(*seed_data)
    run_concurrently(
        spark, *(partial(warehouse.append, *item) for item in seed_data.items())
    )
    return warehouse


def _range_partition_and_sort(table: Table, df: DataFrame) -> DataFrame:
    """Cast to the table's schema and, if it is clustered, range-partition and sort by key.

    This gives few files per date, enables data skipping and keeps each slice in a single file.
    Files are committed atomically, so even a failure mid-commit leaves no slice partially written.
    """
    typed_df = df.selectExpr(
        *(f"CAST({name} AS {type_})" for name, type_ in table.types.items())
    )
    if not table.cluster_by:
        return typed_df
    return typed_df.repartitionByRange(*table.cluster_by).sortWithinPartitions(
        *table.key
    )


def _build_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    # Hadoop stages output under the attempt ID. With the default ID of 0, a write would also commit
    # the files staged by a killed application, duplicating their rows.
    return (
        df.write.format("parquet")
        .partitionBy(*table.partition_by)
        .option("maxRecordsPerFile", 0)
        .option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**31 - 1)
        )
    )


def _partition_dir_name(date: dt.date) -> str:
    return f"id_fecha={date}"


def _date_predicate(dates: Sequence[dt.date]) -> Column:
    date_literals = ", ".join(f"DATE '{date}'" for date in dates)
    return F.expr(f"id_fecha IN ({date_literals})") if dates else F.lit(False)
