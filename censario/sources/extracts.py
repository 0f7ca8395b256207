"""Publish extracts for downstream tools.

Each extract has its own subfolder, which is overwritten on every publish. Subfolders that were not
published by this module are never overwritten.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from censario.model.tables import Table
from censario.storage import list_folder, make_folder

# RFC 4180 quoting, with text preserved exactly. Null is an empty field, and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def publish_parquet(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as the Parquet table ``name`` under ``folder``, and read it back."""
    path = _register_output_path(df.sparkSession, folder, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_csv(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as UTF-8 CSV files, partitioned by ``partition_by``."""
    path = _register_output_path(df.sparkSession, folder, name)
    if partition_by:
        # Unlike repartition, rebalance splits a skewed partition across several tasks.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``publish_csv`` output, failing if a header or value does not match the table's schema."""
    # By default the reader also converts "" to null. A random null token prevents that.
    reader = spark.read.schema(table.ddl).options(
        **_CSV_OPTIONS,
        nullValue=secrets.token_hex(16),
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return reader.csv(f"{folder}/{table.name}").select(*table.columns)


def _register_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Register ``name`` as a published output of ``folder`` and return its path."""
    registry_dir = f"{folder}/_published"
    make_folder(spark, registry_dir)
    if name in list_folder(spark, folder) and name not in list_folder(
        spark, registry_dir
    ):
        raise FileExistsError(f"{folder}/{name} exists and is not an earlier edition")
    make_folder(spark, f"{registry_dir}/{name}")
    return f"{folder}/{name}"
