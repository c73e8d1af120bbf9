import re
import shutil
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from lanetally.plans.inputs import read_counts, get_or_create_working_table
from lanetally.runtime import (
    collect_bounded,
    materialize,
    materialize_as_table,
    get_checkpoint_dir,
)
from lanetally.session import build_session
from lanetally.sources.counts import RUNNING_TOTALS_MERGE, get_count_table
from lanetally.sources.store import Warehouse
from tests import tables
from tests.compare import collect_sorted_rows
from tests.events import logged_work
from tests.stops import stop_at_rename


def make_daily_counts_df(spark, vehicle_count, days=(0, 1, 2)):
    return tables.make_counts_df(
        spark, [tables.make_count_row(96 * day, vehicle_count) for day in days]
    ).drop("id")


def collect_vehicle_counts(df):
    return [
        vehicle_count for (vehicle_count,) in collect_sorted_rows(df, "vehicle_count")
    ]


def try_read_raw_parquet(spark, path):
    """Return the vehicle counts read by ``spark.read.parquet``, or None if directory structures conflict."""
    try:
        return collect_vehicle_counts(spark.read.parquet(path))
    except Exception as exc:
        assert "CONFLICTING_DIRECTORY_STRUCTURES" in str(exc)
        return None


def test_table_is_readable_as_plain_parquet_and_archives_replaced_rows(
    spark, warehouse
):
    table = warehouse.table("numbers")
    assert table.append(spark.range(2), {"step": 1, "origin": "test"}) == 2
    table.append(spark.range(2, 3))
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.folder}/numbers.parquet"), "id"
    ) == [(0,), (1,), (2,)]
    table.replace(spark.range(7, 8), {"step": 2})

    reopened = warehouse.table("numbers")
    assert (reopened.version, reopened.marks) == (
        3,
        {"step": 2, "origin": "test", "last_rewrite": 3},
    )
    assert (
        collect_sorted_rows(reopened.read())
        == collect_sorted_rows(spark.read.parquet(table.path), "id")
        == [(7,)]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.folder}/_replaced/numbers*"), "id"
    ) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ("append", [1, 1, 1, 2, 2, 2, 9, 9]),
        ("replace", [9, 9]),
        ("replace_periods", [1, 2, 9, 9]),
    ],
)
def test_write_is_atomic_when_interrupted_at_any_rename(
    spark, warehouse, change, expected
):
    period_args = [["2024-03-18", "2024-03-19"]] if change == "replace_periods" else []
    initial_counts, snapshots = [1, 1, 1, 2, 2, 2], []
    for rename_number in count(1):
        table = get_count_table(warehouse, f"counts{rename_number}")
        for vehicle_count in (1, 2):
            table.append(make_daily_counts_df(spark, vehicle_count))
        with stop_at_rename(rename_number) as failed_renames:
            getattr(table, change)(
                make_daily_counts_df(spark, 9, (0, 1)),
                *period_args,
                marks={"changed": True},
            )

        table = get_count_table(warehouse, f"counts{rename_number}")
        snapshots.append(collect_vehicle_counts(table.read()))
        assert snapshots[-1] == (
            expected if "changed" in table.marks else initial_counts
        )
        assert try_read_raw_parquet(spark, table.path) in (snapshots[-1], None)
        assert (
            change == "replace_periods"
            or try_read_raw_parquet(spark, table.folder) == snapshots[-1]
        )
        table.mark({})
        assert (
            collect_vehicle_counts(table.read())
            == try_read_raw_parquet(spark, table.path)
            == snapshots[-1]
        )
        if not failed_renames:
            break
    assert snapshots[0] == initial_counts and snapshots[-1] == expected


@pytest.mark.parametrize("merge", [None, RUNNING_TOTALS_MERGE])
def test_time_filter_prunes_day_partitions(spark, warehouse, tmp_path, setting, merge):
    for vehicle_count in (1, 2):
        get_count_table(warehouse, merge=merge).append(
            make_daily_counts_df(spark, vehicle_count, range(5))
        )
    counts_df = read_counts(
        spark,
        warehouse.folder,
        start="2024-03-19",
        end="2024-03-19 23:45",
        category="car",
    )
    with setting("spark.sql.maxMetadataStringLength", "1000"), setting(
        "spark.sql.parquet.filterPushdown", "false"
    ):
        with logged_work(spark, tmp_path / "events") as metrics:
            assert sum(row.vehicle_count for row in counts_df.collect()) == 3
        plan = counts_df._jdf.queryExecution().executedPlan().toString()
    assert metrics.rows_read == 2 and "EqualTo(category,car)" in plan
    assert re.search(
        r"PartitionFilters: \[[^]]*stored_day[^]]* >= 2024-03-19[^]]* <= 2024-03-19",
        plan,
    )


def test_table_is_readable_without_archive_or_staging_dirs(spark, warehouse, tmp_path):
    warehouse.table("numbers").append(spark.range(2))
    warehouse.table("numbers").replace(spark.range(0))
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_replaced", "_incoming"),
    )
    assert Warehouse(spark, f"{tmp_path}/copy").table("numbers").read().isEmpty()


def test_commit_marker_size_does_not_grow_with_table(spark, warehouse):
    table = warehouse.table("numbers")
    for number in range(5):
        table.append(spark.range(number, number + 1))
    markers = Path(table.path.removeprefix("file:")).rglob("*.json")
    assert len({marker.stat().st_size for marker in markers}) == 1


def test_externally_written_files_are_not_overwritten(spark, tmp_path):
    data_dir = tables.write(
        tmp_path, traffic_counts=tables.assign_ids([tables.make_count_row(0, 1)])
    )
    with pytest.raises(FileExistsError, match="not stored by this library"):
        get_count_table(Warehouse(spark, data_dir)).replace(
            tables.make_counts_df(spark, [])
        )
    assert read_counts(spark, data_dir).count() == 1


def test_table_opens_at_latest_version(warehouse):
    table = warehouse.table("marks", "id bigint")
    for version in range(1, 14):
        table.mark({"number": version})
        assert warehouse.table("marks").marks == {"number": version}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    failing_expr = when(col("id") < 90, col("id")).otherwise(raise_error("halfway"))
    with pytest.raises(Exception, match="halfway"):
        table.replace(spark.range(100).select(failing_expr.alias("id")))
    assert collect_sorted_rows(warehouse.table("numbers").read()) == [(0,)]


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    first_writer = warehouse.table("numbers")
    second_writer = warehouse.table("numbers")
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert warehouse.table("numbers").read().count() == 1


def test_missing_table_reads_as_empty_only_if_schema_is_known(warehouse):
    assert warehouse.table("absent", "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_partition_overwrite_preserves_files_and_ids_of_other_days(spark, warehouse):
    table = get_count_table(warehouse)
    table.append(
        tables.make_counts_df(
            spark, [tables.make_count_row(slot, 1) for slot in (0, None, 96)]
        )
    )
    unaffected_files = {
        file for file in table.read().inputFiles() if "=2024-03-19/" not in file
    }
    table.replace_periods(
        tables.make_counts_df(spark, [tables.make_count_row(100, 2)]).drop("id"),
        ["2024-03-19"],
    )
    assert collect_sorted_rows(table.read(), "id", "vehicle_count") == [
        (1, 1),
        (4, 1),
        (8, 2),
    ]
    assert len(unaffected_files) == 2 and unaffected_files < set(
        table.read().inputFiles()
    )


def test_working_table_is_independent_of_source_and_supports_partition_overwrite(
    spark, tmp_path, warehouse
):
    data_dir = tables.write(
        tmp_path,
        traffic_counts=tables.assign_ids(
            [tables.make_count_row(slot, 1) for slot in (0, 96)]
        ),
    )
    table = get_or_create_working_table(data_dir, warehouse)
    tables.write(tmp_path, traffic_counts=[tables.make_count_row(97, 1, id=99)])
    assert collect_sorted_rows(table.read(["2024-03-19"]), "id") == [(4,)]
    assert all("/warehouse/" in file for file in table.read().inputFiles())
    table.replace_periods(table.read().limit(0), ["2024-03-19"])
    assert collect_sorted_rows(
        get_or_create_working_table(data_dir, warehouse).read(), "id"
    ) == [(1,)]
    assert spark.read.parquet(f"{data_dir}/traffic_counts.parquet").count() == 3


@pytest.mark.parametrize("files", [1, 3])
def test_working_table_copy_shuffles_only_single_file_source(
    spark, tmp_path, warehouse, files
):
    rows = tables.assign_ids([tables.make_count_row(96 * day, day) for day in range(6)])
    for part in range(files):
        data_dir = tables.write(tmp_path / "data", traffic_counts=rows[part::files])
    with logged_work(spark, tmp_path / "events") as metrics:
        table = get_or_create_working_table(data_dir, warehouse)
    assert collect_sorted_rows(table.read(), "id", "vehicle_count") == [
        (row["id"], row["vehicle_count"]) for row in rows
    ]
    assert bool(metrics.bytes_shuffled) == (files == 1)


def test_working_table_preserves_source_partition_columns(spark, tmp_path, warehouse):
    counts_df = tables.make_counts_df(
        spark, [tables.make_count_row(0, 1, category="bus")]
    )
    counts_df.write.partitionBy("category").parquet(
        f"{tmp_path}/traffic_counts.parquet"
    )
    assert collect_sorted_rows(
        get_or_create_working_table(str(tmp_path), warehouse).read(), "category"
    ) == [("bus",)]


@pytest.mark.parametrize(
    "name", ["..", "../outside", "/etc", "a b*[é]{x}:=%41", "_hidden"]
)
def test_table_path_stays_inside_warehouse_for_any_name(spark, warehouse, name):
    saved_df = warehouse.save(name, spark.range(3))
    assert saved_df.count() == 3
    warehouse_dir = Path(warehouse.folder.removeprefix("file:"))
    assert (
        Path(warehouse.path(name).removeprefix("file:")).resolve().parent
        == warehouse_dir
    )


def test_warehouse_defaults_to_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in Warehouse(spark).folder


def test_checkpoint_dir_follows_config_changes(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    build_session(settings={"spark.checkpoint.dir": f"{tmp_path}/moved/"})
    try:
        assert get_checkpoint_dir(spark) == get_checkpoint_dir(spark)
        assert materialize(spark.range(3)).count() == 3
    finally:
        build_session(settings={"spark.checkpoint.dir": original_dir})
    assert list((tmp_path / "moved").rglob("part-*"))
    assert original_dir in get_checkpoint_dir(spark)


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(12):
        df, _ = materialize_as_table(df.join(df, "id"))
    assert (
        df.count() == 3
        and df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**63
    )
