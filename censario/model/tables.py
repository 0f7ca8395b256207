"""The star schema: five dimensions, five yearly fact tables and their constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from censario.model.vocabulary import MEN, TOTAL, WOMEN

# A slice is the set of rows in a fact table for one municipality and year.
SLICE_KEYS = ("id_fecha", "id_municipio")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema, constraints and storage layout.

    Parquet does not enforce constraints, so loads validate their input against these definitions
    and the warehouse audit checks stored rows against them. Each table in ``parents`` is referenced
    by a foreign key with the same name as its primary key. Rows with the same ``cluster_by`` values
    are written to one file. External tables are written by other systems, so their files may not
    match the declared schema.
    """

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    is_external: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.types.items()
        )

    def only(self, *columns: str) -> Table:
        """Return a projection of the table for reading ``columns``, with no constraints or layout."""
        types = {column: self.types[column] for column in columns}
        return Table(self.name, types, is_external=self.is_external)


class Dimension(Table):
    """A dimension table whose members each have an id and a unique label."""

    @classmethod
    def of(
        cls, name: str, id_column: str, label_column: str, max_length: int
    ) -> Dimension:
        return cls(
            name,
            {id_column: "bigint", label_column: "string"},
            key=(id_column,),
            required=(label_column,),
            unique=(label_column,),
            max_length={label_column: max_length},
        )

    @property
    def id(self) -> str:
        return self.key[0]

    @property
    def label(self) -> str:
        return self.unique[0]

    @property
    def label_length(self) -> int:
        return self.max_length[self.label]


class Fact(Table):
    """A fact table of counts by year, municipality and an optional breakdown dimension."""

    @classmethod
    def of(cls, name: str, total_column: str, *breakdowns: Dimension) -> Fact:
        parents = (CALENDAR, MUNICIPALITIES, *breakdowns)
        key_types = {
            column: parent.types[column] for parent in parents for column in parent.key
        }
        return cls(
            name,
            {**key_types, total_column: "int", "hombres": "int", "mujeres": "int"},
            key=tuple(key_types),
            parents=parents,
            partition_by=("id_fecha",),
            cluster_by=SLICE_KEYS,
        )

    @property
    def total(self) -> str:
        return self.columns[len(self.key)]

    @property
    def breakdown(self) -> Dimension | None:
        return next(iter(self.parents[len(SLICE_KEYS) :]), None)

    @property
    def measures(self) -> dict[str, str]:
        """The mapping from sex label to measure column."""
        return {TOTAL: self.total, MEN: "hombres", WOMEN: "mujeres"}


MONTHS = Table(
    "dim_mes",
    {"id_mes": "int", "nombre_es": "string", "nombre_gl": "string"},
    key=("id_mes",),
    required=("nombre_es", "nombre_gl"),
    max_length={"nombre_es": 20, "nombre_gl": 20},
)
CALENDAR = Table(
    "dim_fecha",
    {
        "id_fecha": "date",
        "anio": "int",
        "mes": "int",
        "mes_nombre": "string",
        "mes_nombre_gl": "string",
        "dia": "int",
        "trimestre": "int",
    },
    key=("id_fecha",),
    required=("anio",),
    max_length={"mes_nombre": 20, "mes_nombre_gl": 20},
)
MUNICIPALITIES = Dimension.of("dim_municipio", "id_municipio", "nombre", 100)
AGE_GROUPS = Dimension.of("dim_grupo_edad", "id_grupo_edad", "rango", 20)
BIRTHPLACE_GROUPS = Dimension.of(
    "dim_lugar_nacimiento", "id_lugar_nacimiento", "nombre", 100
)

POPULATION = Fact.of("fact_poblacion", "poblacion_total")
BIRTHS = Fact.of("fact_nacimientos", "nacimientos_total")
DEATHS = Fact.of("fact_defunciones", "defunciones_total")
POPULATION_BY_AGE = Fact.of("fact_poblacion_edad", "poblacion_total", AGE_GROUPS)
POPULATION_BY_BIRTHPLACE = Fact.of(
    "fact_poblacion_lugar", "poblacion_total", BIRTHPLACE_GROUPS
)

DIMENSIONS = (MONTHS, CALENDAR, MUNICIPALITIES, AGE_GROUPS, BIRTHPLACE_GROUPS)
FACTS = (POPULATION, BIRTHS, DEATHS, POPULATION_BY_AGE, POPULATION_BY_BIRTHPLACE)
STAR_SCHEMA = (*DIMENSIONS, *FACTS)

# The full municipality dimension as supplied and stored, including district and province.
GAZETTEER = replace(
    MUNICIPALITIES,
    types={**MUNICIPALITIES.types, "comarca": "string", "provincia": "string"},
)
