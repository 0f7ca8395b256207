"""Helpers for running vectorised Python over a DataFrame in size-bounded Arrow slices."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import censario
from censario.llm.arrays import slice_by_weight
from censario.storage import qualify_path, scratch_path, write_file

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_SIZE = 1 << 17

# Per-row overhead added to the text length, so that slices of empty texts are also bounded.
_ROW_SIZE = 64

Columns = Sequence[pa.Array | np.ndarray]


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per session, so it need not be installed there."""
    package = Path(censario.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.write(module, module.relative_to(package.parent))
    path = qualify_path(spark, scratch_path(spark, "library") + ".zip")
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def sanitize_text(column: str) -> Column:
    """Cast to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def slice_by_size(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about ``size`` bytes or list elements, or of a single oversized value."""
    is_list = pa.types.is_nested(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return slice_by_weight(lengths.to_numpy() + _ROW_SIZE, size)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def with_arrow_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``source``.

    There is no shuffle, and only ``source`` is sent to Python. All rows are preserved, including
    duplicates. Existing columns with the same names are replaced; the others are unchanged.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for part in slice_by_size(values, slice_size):
                yield to_record_batch(
                    compute(values[part]), arrow_schema
                ).to_struct_array()

    # Marked nondeterministic so Spark does not inline the UDF into a later filter and run it twice.
    computed = F.arrow_udf(compute_in_slices, output_schema).asNondeterministic()(
        source
    )
    temp_column = f"computed_{uuid.uuid4().hex}"
    fields = {field: F.col(temp_column)[field] for field in output_schema.names}
    return df.withColumn(temp_column, computed).withColumns(fields).drop(temp_column)
