"""The month and calendar dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from censario.functions.dates import dates_in_year, in_years
from censario.model.tables import CALENDAR, MONTHS
from censario.model.vocabulary import CALENDAR_YEARS, MONTH_NAMES
from censario.sources.inputs import InputReader
from censario.sources.warehouse import Warehouse

# Feed years outside this range are treated as typos.
PLAUSIBLE_YEARS = range(1900, 2101)


def build_months(spark: SparkSession) -> DataFrame:
    """Build the month dimension with Spanish and Galician names."""
    columns = [F.lit(list(values)) for values in zip(*MONTH_NAMES)]
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.inline(F.arrays_zip(*columns))).toDF(*MONTHS.columns)


def expand_years_to_days(years: DataFrame) -> DataFrame:
    """Return one calendar row for every day of each ``anio`` in ``years``."""
    month_names = build_months(years.sparkSession).toDF(
        "mes", "mes_nombre", "mes_nombre_gl"
    )
    days = years.select(
        "anio", F.explode(dates_in_year("anio")).alias("id_fecha")
    ).withColumns(
        {
            "mes": F.month("id_fecha"),
            "dia": F.dayofmonth("id_fecha"),
            "trimestre": F.quarter("id_fecha"),
        }
    )
    return days.join(F.broadcast(month_names), "mes").select(*CALENDAR.columns)


def build_daily_calendar(
    spark: SparkSession, years: range = CALENDAR_YEARS
) -> DataFrame:
    """Build the daily calendar for a range of years."""
    years_df = spark.range(years.start, years.stop, numPartitions=1)
    return expand_years_to_days(years_df.select(F.col("id").cast("int").alias("anio")))


def read_calendar_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calendar from ``data_dir``, or build the default one if it is missing."""
    inputs = InputReader(spark, data_dir)
    return (
        inputs.read(CALENDAR) if inputs.has(CALENDAR) else build_daily_calendar(spark)
    )


def extend_calendar(warehouse: Warehouse, lines: DataFrame) -> int:
    """Insert the missing calendar days for every plausible year in ``lines``."""
    years = lines.filter(in_years("tempo", PLAUSIBLE_YEARS)).select(
        F.col("tempo").alias("anio")
    )
    return warehouse.insert_ignore(CALENDAR, expand_years_to_days(years.distinct()))
