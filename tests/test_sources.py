"""Tests for CSV downloads, the statistics service, exports and the SQL database."""

import csv
import io
import itertools
import random
from http.client import HTTPResponse
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from censario.model.feeds import BIRTHPLACE_FEED, POPULATION_FEED
from censario.model.tables import AGE_GROUPS, DEATHS, GAZETTEER, POPULATION
from censario.plans.exchange.export import POPULATION_EXTRACT, export_population
from censario.plans.loading.calendar import build_daily_calendar
from censario.sources import csv_feed, remote
from censario.sources.extracts import publish_parquet, publish_csv, read_csv
from censario.sources.service import StatisticsService
from tests.awkward_inputs import HEADER
from tests.rows import (
    make_downloads_df,
    make_df,
    year_start,
    make_municipalities_df,
    collect_sorted_rows,
)


def test_parser_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    columns = [*HEADER.split(","), "Notas"]
    bodies = []
    expected = []
    for download_id in range(1, 41):
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            rng.sample(columns, len(columns)),
            quoting=rng.choice(
                [csv.QUOTE_ALL, csv.QUOTE_MINIMAL, csv.QUOTE_NONNUMERIC]
            ),
            lineterminator=rng.choice(["\n", "\r\n"]),
        )
        writer.writeheader()
        for code in range(10):
            name = "".join(rng.choices('añÿ ,"\\\t\x85\xa0', k=rng.randint(1, 8)))
            writer.writerow(
                {"CodEspazo": code, "Espazo": name, "DatoN": code / 4, "Notas": name}
            )
            expected.append((download_id, code, name, code / 4))
        bodies.append(buffer.getvalue())
    valid_df = csv_feed.filter_valid_lines(
        csv_feed.parse_downloads(make_downloads_df(spark, *bodies))
    )
    assert (
        collect_sorted_rows(valid_df, "id_descarga", "cod_espazo", "espazo", "dato_n")
        == expected
    )


def test_parser_reports_skipped_files_once_and_ignores_header_only_files(spark):
    downloads_df = make_downloads_df(
        spark, None, "", "Sexo,Tempo\nTotal,2020\nTotal,2021", HEADER
    )
    parsed_df = csv_feed.parse_downloads(downloads_df)
    assert collect_sorted_rows(
        parsed_df, "id_descarga", "line_no", "tempo", "reason"
    ) == [
        (1, 0, None, "empty"),
        (2, 0, None, "empty"),
        (3, 0, None, "bad_header"),
    ]


def test_large_file_is_split_across_partitions_and_matches_parsed_download(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.files.maxPartitionBytes": "2000"})
    records = [
        f'Total,,2020,{code},"Fulxén, {code}",{code % 9 or "x"},' for code in range(400)
    ]
    bodies = {
        "large file": "\r\n".join([HEADER, *records]),
        "none": "",
        "page": "<html>\n<p>",
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.csv").write_bytes(body.encode("latin-1"))
    parsed_df = csv_feed.parse_lines(csv_feed.split_files(spark, str(tmp_path), 589))
    expected_df = csv_feed.parse_downloads(make_downloads_df(spark, *bodies.values()))
    compare_cols = expected_df.drop("id_descarga", "recibido").columns
    assert collect_sorted_rows(parsed_df, *compare_cols) == collect_sorted_rows(
        expected_df, *compare_cols
    )
    assert collect_sorted_rows(parsed_df.filter("line_no = 0"), "reason") == [
        ("bad_header",),
        ("empty",),
    ]
    assert parsed_df.selectExpr("spark_partition_id()").distinct().count() > 5


def test_response_is_paginated_at_line_boundaries():
    body = b"header\n" + b"".join(b"line %d\n" % i for i in range(100)) + b"last"
    chunks = [body[start : start + 5] for start in range(0, len(body), 5)]
    pages = [
        *StatisticsService("", page_bytes=50, transport=lambda url: chunks).pages("")
    ]
    assert all(page.startswith(b"header\nl") and len(page) < 80 for page in pages)
    assert (
        b"header\n" + b"".join(page.removeprefix(b"header\n") for page in pages) == body
    )


def test_single_municipality_download_uses_one_task_per_label(spark):
    def fake_transport(url):
        yield str(TaskContext.get().partitionId()).encode()

    service = StatisticsService("", transport=fake_transport, labels_per_request=1)
    downloads_df = remote.download_dataset(
        service, 143, make_municipalities_df(spark, 7), [1, 2, 3]
    )
    responses = collect_sorted_rows(downloads_df, "url", "contenido")
    assert [url for url, _ in responses] == [
        f"/143/2:{label},9915:7" for label in (1, 2, 3)
    ]
    assert len({bytes(partition_id) for _, partition_id in responses}) == 3


def test_request_url_encodes_label_and_municipality_filters():
    service = StatisticsService("https://stats.example/csv/")
    assert service.address(589, [7, 8]) == "https://stats.example/csv/589/9915:7:8"
    assert service.address(143, [7], [1, "a:b, c"]).endswith(
        "/143/2:1:a%3Ab%2C%20c,9915:7"
    )


@pytest.mark.parametrize(
    "places_per_request, page_bytes", [(1, 1 << 16), (7, 1), (100, 100)]
)
def test_extract_is_independent_of_request_and_page_size(
    spark, places_per_request, page_bytes
):
    header = f"{HEADER},Lugar de nacemento\n"

    def fake_transport(url):
        codes = [int(code) for code in url.partition("9915:")[2].split(":")]
        assert len(codes) <= places_per_request
        yield header.encode()
        for code in codes:
            yield from [f"Total,,2020,{code},,{code}E9,,País\n".encode("latin-1")] * (
                code % 3
            )

    service = StatisticsService(
        "stand-in", places_per_request, 3, page_bytes, fake_transport
    )
    cells_df = remote.extract_cells(
        service, BIRTHPLACE_FEED, make_municipalities_df(spark, *range(30))
    )
    expected = [
        (2020, c, "Total", "País", c * 1e9) for c in range(30) for _ in range(c % 3)
    ]
    assert collect_sorted_rows(cells_df) == expected


def test_extract_fails_on_missing_or_malformed_response(spark, tmp_path):
    service = StatisticsService(tmp_path.as_uri())
    with pytest.raises(PySparkException, match="No such file"):
        remote.extract_cells(service, POPULATION_FEED, make_municipalities_df(spark, 1))

    (tmp_path / "589").mkdir()
    (tmp_path / "589" / "9915:1").write_text("<html>")
    with pytest.raises(PySparkException, match="cannot be read: bad_header"):
        remote.extract_cells(
            service, POPULATION_FEED, make_municipalities_df(spark, 1)
        ).count()


def test_truncated_response_raises_connection_error(monkeypatch):
    # Simulate a response whose body is shorter than its Content-Length.
    raw_response = io.BytesIO(b"HTTP/1.1 200 OK\r\nContent-Length: 14\r\n\r\nDatoN\n13")
    response = HTTPResponse(SimpleNamespace(makefile=lambda mode: raw_response))
    response.begin()
    monkeypatch.setattr(
        "censario.sources.service.urlopen", lambda url, timeout: response
    )
    with pytest.raises(ConnectionError, match="6 bytes"):
        list(StatisticsService("https://stats.example").pages("589"))


def test_export_overwrites_previous_export(spark, tmp_path):
    gazetteer_df = make_df(spark, GAZETTEER, [(1, "Place 1", "", None)])
    for years in ((2020, 2021), (2021, 2022)):
        population_df = make_df(
            spark, POPULATION, [(year_start(year), 1, 5, None, 2) for year in years]
        )
        export_population(
            population_df, build_daily_calendar(spark), gazetteer_df, str(tmp_path)
        )
    partition_dirs = (tmp_path / POPULATION_EXTRACT.name).glob("anio=*")
    assert sorted(path.name for path in partition_dirs) == ["anio=2021", "anio=2022"]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), POPULATION_EXTRACT)) == [
        (year_start(year), 1, year, "Place 1", "", None, 5, None, 2)
        for year in (2021, 2022)
    ]


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    chars = [
        '"',
        ",",
        " ",
        "\\",
        "\r",
        "\n",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "ñ",
        "N",
    ]
    texts = [
        "".join(parts) for n in range(4) for parts in itertools.product(chars, repeat=n)
    ]
    rows = [(code, text, None, text) for code, text in enumerate(texts)]
    publish_csv(make_df(spark, GAZETTEER, rows), str(tmp_path), GAZETTEER.name)
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), GAZETTEER)) == rows


def test_publish_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unrelated_file = tmp_path / "places" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        publish_parquet(make_municipalities_df(spark, 1), str(tmp_path), "places")
    assert unrelated_file.exists()
