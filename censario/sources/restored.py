"""Read a warehouse restored from a dump, where tables of the same kind are combined in one file."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from censario.model import tables
from censario.model.tables import Table
from censario.sources.inputs import InputReader


def _define_combined_table(name: str, *source_tables: Table) -> Table:
    types = {
        column: sql_type
        for table in source_tables
        for column, sql_type in table.types.items()
    }
    return Table(name, {"table_name": "string", **types})


RESTORED_LABELS = _define_combined_table(
    "restored_labels", tables.AGE_GROUPS, tables.BIRTHPLACE_GROUPS
)
RESTORED_FACTS = _define_combined_table("restored_facts", *tables.FACTS)


@dataclass(frozen=True)
class RestoredWarehouse:
    """A restored dump without enforced constraints, so keys may be null, duplicated or orphaned."""

    inputs: InputReader

    def read(self, table: Table) -> DataFrame:
        """Read a fact table or a breakdown dimension."""
        df = self.inputs.read(
            RESTORED_FACTS if table in tables.FACTS else RESTORED_LABELS
        )
        return df.filter(F.col("table_name") == table.name).select(*table.columns)
