"""Generate a small input folder covering the edge-case values that the input schemas allow.

All places, figures and malformed files here are synthetic test data.
"""

import datetime as dt
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from censario.functions.measures import INT_MAX, INT_MIN
from censario.model import feeds, tables
from censario.model.vocabulary import AGE_BANDS, BIRTHPLACES, SEXES
from censario.sources.restored import RESTORED_FACTS, RESTORED_LABELS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

MUNICIPALITY_ROWS = [
    (1, "Zurbalén", "Alta", "Norte"),
    (2, "Albrexo", "Alta", "Norte"),
    (3, "Drovaña, A", "Alta", "Sur"),
    (4, ' "Quoted", and padded ', "", ""),
    (5, "", None, "Sur"),
    (6, "Two\r\nlines\\N", "Baixa\n", None),
    (-7, "null", "alta", "Norte"),
    (2**62, "Lonxe 🌍", None, None),
]
MUNICIPALITY_CODES = [code for code, *_ in MUNICIPALITY_ROWS] + [90, 91, 92]
AGE_GROUPS = [
    (3 * index + 2, label) for index, label in enumerate([*AGE_BANDS[::-1], "Total"])
]
AGE_GROUPS.append((1, "y" * 21))

EDGE_CASE_VALUES = {
    "tempo": [
        None,
        0,
        -5,
        24,
        1899,
        1900,
        1999,
        2001,
        2026,
        2100,
        20240,
        INT_MAX,
        INT_MIN,
    ],
    "cod_espazo": [None, 0, 93, 94, 95, 2**63 - 1, -(2**63)],
    "sexo": [None, "", "total", "Total ", "Mujeres"],
    "espazo": [
        None,
        "",
        "Albrexo",
        "Shared",
        "Other",
        "x" * 100,
        "x" * 101,
        "🌍" * 100,
        'a\n"b",',
    ],
    "dato_n": [None, math.nan, math.inf, -math.inf, 0.0, -1.0, -2.5, 2.5, 1e300]
    + [INT_MAX + offset for offset in (0.0, 0.25, 0.5)]
    + [INT_MIN - offset for offset in (-1.0, 0.25, 0.5)],
    "dato_t": [
        None,
        "",
        "..",
        "1.234",
        "1234.567",
        "12.34",
        "-7,5",
        "7,",
        " 7",
        "7\n",
        "٧",
    ],
    "grupo_idade": [
        None,
        "",
        " ",
        "5-9 ",
        "85 E  MÁIS",
        "85\xa0e mais",
        "y" * 20,
        "y" * 21,
    ],
    "lugar_nacemento": [
        None,
        "",
        "NA",
        "TOTAL",
        "Mesmo\nconcello",
        "Total,",
        "z" * 100,
        "z" * 101,
    ],
}
EDGE_CASE_MEASURES = [None, -1, 0, INT_MAX, INT_MIN]
EDGE_CASE_DATES = [
    dt.date(1990, 1, 1),
    dt.date(2010, 7, 1),
    dt.date(2022, 6, 30),
    dt.date(2025, 12, 31),
]

HEADER = "Sexo,CodTempo,Tempo,CodEspazo,Espazo,DatoN,DatoT"
EDGE_CASE_RECORDS = [
    'Total,2003,2003,1,"Zur, ""o vello""",12.5,"12,5"',
    '"Homes","2003","2003","2","NA","null",""',
    "Homes,2003,2003,0003, padded\x85 ,-0.5,x",
    'Mulleres,2003,2003,4,5" wide,7,7',
    'Total,2003,2003,5,"cut off,8,8',
    'Total,2003,2003,5,"closed"early,8,8',
    "Total,2003,2003,5,short,8",
    "Total,2003,2003,5,long,8,8,",
    "Total,2003,2003(p),6,a,9,9",
    "Total,2003,2147483648,6,a,9,9",
    "Total,2003,2003,9223372036854775808,a,9,9",
    "Total,2003,2003,6,a,1e3,9",
    "Total,2003,2003,-7,a,9999999999,9",
    "Total,2003, 2003,90,a,9,9",
    ",,,,,,",
    " ",
    "",
]
EDGE_CASE_BODIES = [
    None,
    "",
    "\n",
    "<html>\n<p>Sorry, try later</p>",
    HEADER,
    "\n" + HEADER,
    '"' + HEADER,
    '"Sexo","CodTempo","Tem',
    "CodEspazo,Tempo\n4,2003\n77,2003",
    "\r\n".join([HEADER, *EDGE_CASE_RECORDS]),
    "\n".join([HEADER, *EDGE_CASE_RECORDS[::-1]]),
    f"{HEADER}\r\nTotal,2003,2003,3,a,4,4\r",
    f'{HEADER}\nTotal,2003,2003,3,"{'a,""' * 5000}",4,4',
]


def to_arrow_table(table: tables.Table, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    records = [dict(zip(table.columns, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, schema)


def write_table(folder: Path, table: tables.Table, rows: list[tuple]) -> None:
    pq.write_table(to_arrow_table(table, rows), folder / f"{table.name}.parquet")


def write_edge_case_inputs(folder: Path, seed: int = 0) -> str:
    for table, rows in _generate_all_tables(random.Random(seed)):
        write_table(folder, table, rows)
    return str(folder)


def write_empty_inputs(folder: Path) -> str:
    for table, _ in _generate_all_tables(random.Random(0)):
        write_table(folder, table, [])
    return str(folder)


def _generate_all_tables(rng: random.Random):
    base_tables = dict(_generate_base_tables(rng))
    yield from base_tables.items()
    yield RESTORED_LABELS, _generate_restored_labels(rng)
    yield RESTORED_FACTS, _generate_restored_facts(rng, base_tables)


def _generate_base_tables(rng: random.Random):
    yield tables.GAZETTEER, MUNICIPALITY_ROWS
    yield tables.AGE_GROUPS, AGE_GROUPS
    yield feeds.DOWNLOADS, _generate_downloads(rng)
    for fact in (tables.POPULATION, tables.BIRTHS, tables.DEATHS):
        yield fact, _generate_fact_rows(rng, range(2004, 2026), [()], oddness=0.1)
    band_ids = [(band_id,) for band_id, _ in AGE_GROUPS] + [(1000,)]
    age_rows = _generate_fact_rows(
        rng, (2012, 2016, 2017, 2021, 2022), band_ids, oddness=0.01
    )
    single_band_rows = [
        (dt.date(2019, 1, 1), code, 2, 1, 1, 0) for code in MUNICIPALITY_CODES
    ]
    yield tables.POPULATION_BY_AGE, age_rows + single_band_rows
    for feed in feeds.FEEDS[:3]:
        yield feed.table, _generate_feed_lines(
            rng, feed, range(2001, 2027), [()], oddness=0.04
        )
    for feed, labels in (
        (feeds.AGE_FEED, AGE_BANDS),
        (feeds.BIRTHPLACE_FEED, BIRTHPLACES),
    ):
        labels = [(label,) for label in (*labels, "Total")]
        yield feed.table, _generate_feed_lines(
            rng, feed, (2017, 2019, 2022, 2024), labels, oddness=0.02
        )


def _generate_fact_rows(
    rng: random.Random, years, members, oddness: float
) -> list[tuple]:
    def sample_measure(baseline: int):
        return (
            rng.choice(EDGE_CASE_MEASURES)
            if rng.random() < oddness
            else baseline + rng.randrange(6)
        )

    dates = [dt.date(year, 1, 1) for year in years] + EDGE_CASE_DATES
    return [
        (date, code, *member, sample_measure(20), sample_measure(9), sample_measure(9))
        for date, code, member in itertools.product(
            dates, MUNICIPALITY_CODES[:-2], members
        )
        if rng.random() > oddness
    ]


def _generate_feed_lines(
    rng: random.Random, feed: feeds.Feed, years, labels, oddness: float
) -> list[tuple]:
    timestamps = [dt.datetime(2026, month, 1) for month in (1, 2, 4, 7)]
    timestamps.append(dt.datetime(2026, 3, 31, 23, 59, 59, 999999))
    cells = list(itertools.product(years, MUNICIPALITY_CODES, SEXES, labels))
    rows = []
    for index, (year, code, sex, label) in enumerate(
        cells + rng.sample(cells, len(cells) // 2)
    ):
        download_id = index // 20
        received_at = (
            timestamps[download_id % len(timestamps)]
            if rng.random() > oddness
            else timestamps[0]
        )
        count = rng.randrange(40)
        default_values = (
            sex,
            str(year),
            year,
            code,
            f"Name {code}",
            float(count),
            str(count),
            *label,
        )
        line = dict(
            zip(
                feed.table.columns,
                (index * 7919 % 10007, download_id, received_at, *default_values),
            )
        )
        for column in feed.table.columns:
            if column in EDGE_CASE_VALUES and rng.random() < oddness:
                line[column] = rng.choice(EDGE_CASE_VALUES[column])
        rows += [tuple(line.values())] * rng.choice((1, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _generate_restored_labels(rng: random.Random) -> list[tuple]:
    ids = [None, *range(12)]
    members = AGE_GROUPS + [
        (rng.choice(ids), label) for label in EDGE_CASE_VALUES["grupo_idade"] * 2
    ]
    table_names = (
        tables.AGE_GROUPS.name,
        tables.BIRTHPLACE_GROUPS.name,
        "DIM_GRUPO_EDAD",
    )
    return [
        (table_name, *member, *rng.choice(members))
        for table_name in table_names
        for member in members
    ]


def _generate_restored_facts(rng: random.Random, base_tables: dict) -> list[tuple]:
    """Copy the base fact tables with rows randomly dropped, duplicated and modified.

    The population-by-age table is also copied under other table names.
    """
    copies = [(fact, fact.name) for fact in tables.FACTS if fact in base_tables]
    copies += [
        (tables.POPULATION_BY_AGE, table_name)
        for table_name in (tables.FACTS[-1].name, "other")
    ]
    rows = []
    for fact, table_name in copies:
        for source_row in base_tables[fact]:
            for _ in range(rng.choice((0, 1, 1, 1, 2))):
                row = dict(
                    zip(fact.columns, source_row), id_lugar_nacimiento=rng.randrange(12)
                )
                if rng.random() < 0.3:
                    row[rng.choice(RESTORED_FACTS.columns[2:])] = rng.choice(
                        EDGE_CASE_MEASURES
                    )
                rows.append((table_name, *map(row.get, RESTORED_FACTS.columns[1:])))
    return rows


def _generate_downloads(rng: random.Random) -> list[tuple]:
    files = [(589, body) for body in EDGE_CASE_BODIES]
    files += [
        (dataset, f"{HEADER}\nTotal,2003,2003,1,a,1,1") for dataset in (57, 142, 7)
    ]
    files.append(
        (143, f'Lugar de nacemento,{HEADER},Notas\n"No país",Total,,2003,1,a,N/A,,')
    )
    selections = ["9915:1:2:3:3", "2:1:2,9915:4:x:-7", "9915:1,2:5", "9915:", "nothing"]
    return [
        (
            download_id,
            dataset,
            f"https://stats.example/{dataset}/{rng.choice(selections)}",
            dt.datetime(2026, 7, rng.choice((1, 2))),
            body if body is None else body.encode("latin-1"),
        )
        for download_id, (dataset, body) in enumerate(files)
    ]
