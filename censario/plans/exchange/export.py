"""Export warehouse data to CSV files or a SQL database for clients that cannot read Parquet."""

from pyspark.sql import DataFrame

from censario.model.tables import SLICE_KEYS, STAR_SCHEMA, Table
from censario.operators.reporting import star_join
from censario.sources.extracts import publish_csv
from censario.sources.jdbc import Database
from censario.sources.warehouse import Warehouse

POPULATION_EXTRACT = Table(
    "population_extract",
    {
        "id_fecha": "date",
        "id_municipio": "bigint",
        "anio": "int",
        "nombre": "string",
        "comarca": "string",
        "provincia": "string",
        "poblacion_total": "int",
        "hombres": "int",
        "mujeres": "int",
    },
    key=SLICE_KEYS,
    partition_by=("anio",),
)


def export_population(
    population: DataFrame, calendar: DataFrame, gazetteer: DataFrame, output_dir: str
) -> None:
    """Write the denormalised population fact as CSV under ``output_dir``, partitioned by year."""
    extract = POPULATION_EXTRACT
    denormalised = star_join(population, calendar.select("id_fecha", "anio"), gazetteer)
    publish_csv(
        denormalised.select(*extract.columns),
        output_dir,
        extract.name,
        extract.partition_by,
    )


def sync_warehouse_to_database(
    warehouse: Warehouse, database: Database
) -> dict[str, int]:
    """Add missing tables and rows, dimensions first, and return the rows inserted per table."""
    inserted_counts = {}
    for table in STAR_SCHEMA:
        database.create(table)
        inserted_counts[table.name] = database.insert_ignore(
            table, warehouse.read(table)
        )
    return inserted_counts
