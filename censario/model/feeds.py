"""The five statistics feeds and their feed-specific load configuration.

Feeds are in long format: each *line* (row) holds one value for one *cell*. A cell is keyed by year
(``tempo``), municipality (``cod_espazo``), sex and, in two feeds, a breakdown label.
"""

from dataclasses import dataclass

from censario.model import tables
from censario.model.tables import Dimension, Fact, Table

# Feed columns that identify a slice: year and municipality.
FEED_SLICE_KEYS = ("tempo", "cod_espazo")

# Sort keys that order lines and downloads from oldest to newest.
LINE_ORDER = ("recibido", "id_fila")
DOWNLOAD_ORDER = ("recibido", "id_descarga")

# Sentinel that most fact tables store for a value that was published empty.
WITHHELD_MARKER = -1

# Maps feed columns to the CSV header names common to all datasets.
CSV_HEADERS = {
    "sexo": "Sexo",
    "cod_tempo": "CodTempo",
    "tempo": "Tempo",
    "cod_espazo": "CodEspazo",
    "espazo": "Espazo",
    "dato_n": "DatoN",
    "dato_t": "DatoT",
}

LINE_COLUMN_TYPES = {
    "id_fila": "bigint",
    "id_descarga": "bigint",
    "recibido": "timestamp_ntz",
    "sexo": "string",
    "cod_tempo": "string",
    "tempo": "int",
    "cod_espazo": "bigint",
    "espazo": "string",
    "dato_n": "double",
    "dato_t": "string",
}

# Raw downloads, before they are parsed into lines.
DOWNLOADS = Table(
    "feed_files",
    {
        "id_descarga": "bigint",
        "dataset": "int",
        "url": "string",
        "recibido": "timestamp_ntz",
        "contenido": "binary",
    },
    key=("id_descarga",),
    is_external=True,
)


@dataclass(frozen=True)
class Breakdown:
    """A categorical feed column, its CSV header name and the dimension populated from it.

    ``service_codes`` are the codes used to request the standard labels from the statistics service.
    """

    name: str
    column: str
    header: str
    dimension: Dimension
    service_codes: tuple[int, ...]


@dataclass(frozen=True)
class Feed:
    """A dataset of the statistics service and its target fact table.

    Lines before ``first_year`` are filtered out. Missing values are stored as ``missing_as``;
    if that is None, their lines are skipped.
    """

    name: str
    dataset: int
    fact: Fact
    breakdown: Breakdown | None = None
    first_year: int | None = 2000
    missing_as: int | None = WITHHELD_MARKER

    @property
    def labels(self) -> tuple[str, ...]:
        """The breakdown label column as a tuple, empty if the feed has no breakdown."""
        return (self.breakdown.column,) if self.breakdown else ()

    @property
    def cell(self) -> tuple[str, ...]:
        """The key columns that identify a cell."""
        return (*FEED_SLICE_KEYS, "sexo", *self.labels)

    @property
    def cell_by_label(self) -> tuple[str, ...]:
        """The cell key columns in report order, with the breakdown label before sex."""
        return (*FEED_SLICE_KEYS, *self.labels, "sexo")

    @property
    def table(self) -> Table:
        """The feed's landing table, with the warehouse's string length limits."""
        max_length = {"espazo": tables.MUNICIPALITIES.label_length}
        if self.breakdown:
            max_length[self.breakdown.column] = self.breakdown.dimension.label_length
        types = LINE_COLUMN_TYPES | dict.fromkeys(self.labels, "string")
        return Table(
            self.name,
            types,
            required=self.cell,
            max_length=max_length,
            is_external=True,
        )


AGE = Breakdown(
    "age", "grupo_idade", "Grupos de idade", tables.AGE_GROUPS, (*range(1, 19), 22)
)
BIRTHPLACE = Breakdown(
    "birthplace",
    "lugar_nacemento",
    "Lugar de nacemento",
    tables.BIRTHPLACE_GROUPS,
    (1, 2, 3, 4, 5),
)

POPULATION_FEED = Feed(
    "feed_poblacion", 589, tables.POPULATION, first_year=None, missing_as=None
)
BIRTHS_FEED = Feed("feed_nacimientos", 57, tables.BIRTHS)
DEATHS_FEED = Feed("feed_defunciones", 30, tables.DEATHS)
AGE_FEED = Feed("feed_edad", 142, tables.POPULATION_BY_AGE, AGE)
BIRTHPLACE_FEED = Feed("feed_lugar", 143, tables.POPULATION_BY_BIRTHPLACE, BIRTHPLACE)

# Listed in load order.
FEEDS = (POPULATION_FEED, BIRTHS_FEED, DEATHS_FEED, AGE_FEED, BIRTHPLACE_FEED)
