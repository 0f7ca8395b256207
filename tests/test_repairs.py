"""Tests for crash-safe overwrites, merging label variants, and diffing two warehouses."""

from pathlib import Path

import pytest

from censario.model.feeds import BIRTHS_FEED
from censario.model.tables import AGE_GROUPS, BIRTHS, POPULATION_BY_AGE
from censario.plans.loading.corrections import merge_revisions
from censario.plans.loading.variants import (
    MERGED_MEMBERS,
    merge_variants,
    get_orphan_table,
)
from censario.plans.quality.comparison import diff_warehouses
from censario.sources.swaps import TableSwap
from censario.sources.warehouse import Warehouse, read_parquet, create_scratch_warehouse
from tests.rows import (
    make_df,
    year_start,
    make_known_keys,
    make_feed_line,
    collect_sorted_rows,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def make_warehouse(spark, rows_by_table) -> Warehouse:
    return create_scratch_warehouse(
        spark,
        {table: make_df(spark, table, rows_by_table[table]) for table in rows_by_table},
    )


def list_data_files(warehouse, *tables) -> set[Path]:
    return {
        file for table in tables for file in Path(warehouse.path(table)).rglob("part-*")
    }


@pytest.mark.parametrize("was_ready", [False, True])
def test_interrupted_overwrite_loses_no_rows(spark, monkeypatch, was_ready):
    old_rows = [
        (year_start(2020), 1, 8, 4, 4),
        (year_start(2021), 1, 3, 1, 2),
        (year_start(2021), 2, 7, 3, 4),
    ]
    new_rows = [old_rows[0], (year_start(2021), 1, 5, 1, 2), old_rows[2]]
    warehouse = make_warehouse(spark, {BIRTHS: old_rows})
    lines_df = make_df(spark, BIRTHS_FEED, [make_feed_line(2021, 1, "Total", 5)])
    original_mark_ready = TableSwap.mark_ready

    def crash(swap):
        if was_ready:
            # Worst case: the partition's old files are deleted and the new ones are not yet in place.
            original_mark_ready(swap)
            for file in Path(warehouse.path(BIRTHS), "id_fecha=2021-01-01").iterdir():
                file.unlink()
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(TableSwap, "mark_ready", crash)
        merge_revisions(warehouse, BIRTHS_FEED, lines_df, make_known_keys(spark, 1, 2))
    assert collect_sorted_rows(warehouse.read(BIRTHS)) == (
        new_rows if was_ready else old_rows
    )

    merge_revisions(warehouse, BIRTHS_FEED, lines_df, make_known_keys(spark, 1, 2))
    assert (
        collect_sorted_rows(read_parquet(spark, warehouse.path(BIRTHS), BIRTHS))
        == new_rows
    )


def test_merge_variants_is_idempotent_after_interrupted_attempt(spark, monkeypatch):
    labels = [(2, "85 e máis"), (2, None), (5, " 85 E\xa0 MAIS"), (7, "0-4")]
    labels += [(8, None), (None, "no id")]
    variant_rows = [
        (year_start(2020), 1, 2, 4, -1, None),
        (year_start(2020), 1, 5, 5, -7, None),
    ]
    orphan_rows = [
        (year_start(2020), None, 2, 1, 1, 0),
        *[(year_start(2021), 1, 8, 1, 1, 0)] * 2,
    ]
    valid_row = (year_start(2019), 1, 7, 9, 4, 5)
    warehouse = make_warehouse(
        spark,
        {
            AGE_GROUPS: labels,
            POPULATION_BY_AGE: [*variant_rows, *orphan_rows, valid_row],
        },
    )
    (untouched_file,) = (
        f
        for f in list_data_files(warehouse, POPULATION_BY_AGE)
        if "2019-" in f.parent.name
    )

    def crash(*args):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "replace_dates", crash)
        merge_variants(warehouse, POPULATION_BY_AGE)
    merge_variants(warehouse, POPULATION_BY_AGE)
    files_after_merge = list_data_files(warehouse, AGE_GROUPS, POPULATION_BY_AGE)
    merge_variants(warehouse, POPULATION_BY_AGE)

    assert (
        list_data_files(warehouse, AGE_GROUPS, POPULATION_BY_AGE)
        == files_after_merge
        > {untouched_file}
    )
    assert collect_sorted_rows(warehouse.read(POPULATION_BY_AGE)) == [
        valid_row,
        (year_start(2020), 1, 2, 5, -1, None),
    ]
    assert collect_sorted_rows(warehouse.read(AGE_GROUPS)) == [
        (2, "85 e máis"),
        (7, "0-4"),
    ]
    assert collect_sorted_rows(
        warehouse.read(MERGED_MEMBERS), "member_id", "surviving_id"
    ) == [(5, 2)]
    orphan_reasons = collect_sorted_rows(
        warehouse.read(get_orphan_table(POPULATION_BY_AGE)), "reason"
    )
    assert orphan_reasons == [
        ("missing_key",),
        ("unknown_member",),
        ("unknown_member",),
    ]


def test_warehouses_are_compared_by_label_not_surrogate_key(spark):
    def make_age_warehouse(age_group_id: int, totals: list[tuple]) -> Warehouse:
        rows = [
            (year_start(2020), code, age_group_id, total, 1, 1)
            for code, total in totals
        ]
        return make_warehouse(
            spark, {AGE_GROUPS: [(age_group_id, "0-4")], POPULATION_BY_AGE: rows}
        )

    stored = make_age_warehouse(1, [(1, 2), (2, 2), (3, -1), (4, None), (None, 2)])
    restored = make_age_warehouse(
        9, [(1, 2), (3, None), (4, None), (4, None), (5, 2), (None, 2)]
    )
    diff_df = diff_warehouses(stored.read, restored.read, [POPULATION_BY_AGE])
    assert collect_sorted_rows(diff_df, "id_municipio", "label", "status") == [
        (2, "0-4", "only_stored"),
        (3, "0-4", "changed"),
        (4, "0-4", "repeated"),
        (5, "0-4", "only_restored"),
    ]
