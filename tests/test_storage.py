from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airtide.schema import SchemaError, from_records
from airtide.sources import files
from airtide.sources.table import Table
from tests.tables import HOUR, START

SCHEMA = {
    "location_id": "bigint",
    "datetime": "timestamp_ntz",
    "id": "bigint",
    "value": "double",
}


@pytest.fixture(params=[False, True], ids=["parquet", "csv"])
def table(spark, tmp_path, request):
    return Table(spark, str(tmp_path / "a table"), SCHEMA, as_csv=request.param)


def rows(spark, *triples):
    """Build a single-location DataFrame from (day, id, value) tuples."""
    records = [
        dict(zip(SCHEMA, (1, START + timedelta(day), *rest))) for day, *rest in triples
    ]
    return from_records(spark, records, SCHEMA)


def content(df):
    return sorted(
        ((row.datetime - START).days, row.id, row.value) for row in df.collect()
    )


def test_upsert_resolves_conflicts_by_sort_order_not_arrival_order(spark, table):
    for batch in (
        [(0, 5, 1.0), (1, 1, 2.0)],
        [(0, 4, 3.0), (1, 2, None), (2, 3, 4.0)],
    ) * 2:
        table.upsert(rows(spark, *batch), [F.desc("id")])
    assert content(table.read()) == [(0, 5, 1.0), (1, 2, None), (2, 3, 4.0)]


def test_upsert_does_not_rewrite_files_for_other_days(spark, table):
    table.upsert(rows(spark, (0, 1, 1.0)), [F.desc("id")])
    initial_files = set(table.files())
    table.upsert(rows(spark, (9, 2, 1.0)), [F.desc("id")])
    table.upsert(rows(spark, (9, 3, 1.0)), [F.desc("id")])
    assert initial_files < set(table.files()) and len(table.files()) == 2
    assert content(table.read_near(rows(spark, (9, 0, 0.0)))) == [(9, 3, 1.0)]


@pytest.mark.parametrize("interleave", [False, True])
def test_insert_absent_never_updates_existing_rows(spark, table, interleave):
    table.insert_absent(rows(spark, (1, 1, None)))
    initial_files = set(table.files())
    table.insert_absent(rows(spark, (0, 2, 2.0), (1, 3, 3.0), (2, 4, 4.0)), interleave)
    assert content(table.read()) == [(0, 2, 2.0), (1, 1, None), (2, 4, 4.0)]
    assert initial_files.isdisjoint(table.files()) == interleave


def test_late_row_rewrites_only_the_affected_file(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, as_csv=True)
    for day in (0, 10.5, 20):
        table.insert_absent(rows(spark, (day, 1, 1.0)))
    first, middle, last = table.files()
    table.insert_absent(rows(spark, (10.25, 2, 2.0)), interleave=True)
    files_after = table.files()
    assert (files_after[0], files_after[-1]) == (
        first,
        last,
    ) and middle not in files_after
    lines = [
        line for path in files_after for line in Path(path).read_text().splitlines()[1:]
    ]
    assert len(lines) == 4 and lines == sorted(lines)


def test_upserts_compact_small_files(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    for hour in range(6):
        table.upsert(rows(spark, (hour / 24, hour, 1.0)), [F.desc("id")])
    assert len(table.files()) == 2
    assert content(table.read()) == [(0, hour, 1.0) for hour in range(6)]


def test_replace_deletes_rows_and_preserves_earlier_snapshots(spark, table):
    table.overwrite(rows(spark, (0, 1, 1.0), (1, 2, 2.0), (2, 3, 3.0)))
    snapshot_df = table.read()
    scope_df = rows(spark, (0, 0, 0.0), (1, 0, 0.0)).select("datetime")
    table.replace(scope_df, rows(spark, (1, 9, 9.0)))
    assert content(table.read()) == [(1, 9, 9.0), (2, 3, 3.0)]
    assert len(content(snapshot_df)) == 3


def list_part_files(table):
    return set(Path(table.path).rglob("part-*"))


def test_replayed_writes_are_no_ops(spark, table):
    first_df = rows(spark, (0, 1, 1.0), (1, 1, None))
    second_df = rows(spark, (1, 2, None), (2, 2, 3.0))
    for batch_df in (first_df, second_df):
        table.upsert(batch_df, [F.desc("id")])
    state_before = table.version(), list_part_files(table)
    table.upsert(first_df.union(second_df), [F.desc("id")])
    table.insert_absent(first_df)
    table.insert_absent(second_df, interleave=True)
    table.replace(second_df.select("datetime"), second_df)
    assert (table.version(), list_part_files(table)) == state_before


@pytest.mark.parametrize("size", [100, 50_000])
def test_small_upsert_write_volume_is_independent_of_table_size_until_compaction(
    spark, tmp_path, size
):
    def make_locations_df(num_locations, new_id):
        template_df = rows(spark, (0, new_id, 0.0)).drop("location_id")
        return template_df.withColumn(
            "location_id", F.expr(f"explode(sequence(1L, {num_locations}))")
        )

    table = Table(spark, str(tmp_path), SCHEMA)
    table.overwrite(make_locations_df(size, 1))
    files_before = list_part_files(table)
    table.upsert(make_locations_df(3, 2), [F.desc("id")])
    # Three new rows, plus the keys of the three rows they supersede.
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_part_files(table) - files_before
        )
        == 6
    )
    assert dict(table.read().groupBy("id").count().collect()) == {1: size - 3, 2: 3}

    table.upsert(make_locations_df(size // 2, 3), [F.desc("id")])
    assert sum(file.rows for file in table.version().files) == size
    assert dict(table.read().groupBy("id").count().collect()) == {
        1: size // 2,
        3: size // 2,
    }


def test_upsert_writes_batch_once_unless_it_has_stale_rows(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), SCHEMA)
    writes = []
    original_write = Table._write
    table.overwrite(rows(spark, *[(day, 5, 0.0) for day in range(20)]))
    monkeypatch.setattr(
        Table,
        "_write",
        lambda *args: writes.append(original_write(*args)) or writes[-1],
    )
    table.upsert(rows(spark, (0, 6, 1.0), (20, 6, 1.0)), [F.desc("id")])
    assert [sum(file.rows for file in written_files) for written_files in writes] == [2]

    files_before = list_part_files(table)
    table.upsert(rows(spark, (1, 4, 2.0), (2, 5, 2.0), (21, 1, 2.0)), [F.desc("id")])
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_part_files(table) - files_before
        )
        == 1
    )
    unchanged = [(day, 5, 0.0) for day in range(1, 20)]
    assert content(table.read()) == [
        (0, 6, 1.0),
        *unchanged,
        (20, 6, 1.0),
        (21, 1, 2.0),
    ]


@pytest.mark.parametrize("newest", [1, 2, 3, 64, 1_000])
def test_latest_version_lookup_needs_few_existence_checks(
    spark, tmp_path, monkeypatch, newest
):
    (tmp_path / "versions").mkdir()
    for version in range(1, newest + 1):
        (tmp_path / "versions" / f"{version:010d}.json").write_text("[]")
    calls, original_exists = [], files.exists
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert (
        Table(spark, str(tmp_path), SCHEMA).version().number == newest
        and len(calls) <= 20
    )


def test_values_and_timestamps_round_trip(spark, table):
    values = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, 2e23, None]
    timestamps = [
        START + 26.5 * HOUR + timedelta(microseconds=i) for i in range(len(values))
    ]
    records = [
        dict(zip(SCHEMA, (1, ts, 1, value))) for ts, value in zip(timestamps, values)
    ]
    source_df = from_records(spark, records, SCHEMA)
    table.overwrite(source_df)
    assert table.read().orderBy("datetime").collect() == source_df.collect()


def test_schema_mismatch_is_rejected_before_writing(spark, table):
    invalid_df = (
        rows(spark, (0, 1, 1.0)).withColumn("value", F.lit("1")).drop("datetime")
    )
    with pytest.raises(
        SchemaError, match="datetime is absent.*value is string, expected double"
    ):
        table.overwrite(invalid_df)
    with pytest.raises(FileNotFoundError):
        table.read_existing()


def test_uncommitted_write_is_not_visible_to_readers(spark, table, monkeypatch):
    table.overwrite(rows(spark, (0, 1, 1.0)))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "publish_text", lambda *_: 1 / 0)
        table.upsert(rows(spark, (0, 2, 2.0)), [F.desc("id")])
    assert content(table.read()) == [(0, 1, 1.0)]


def test_concurrent_write_from_stale_version_fails(spark, table, monkeypatch):
    stale_version = table.version()
    table.overwrite(rows(spark, (0, 1, 1.0)))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(Table, "version", lambda _: stale_version)
        table.overwrite(rows(spark, (0, 2, 2.0)))
    assert content(table.read()) == [(0, 1, 1.0)]
