"""Tests for table publishing, overwrites, appends and upserts."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows
from tests.frames import create_df
from tillhouse.operators.layout import small_tasks
from tillhouse.plans.queries import fact_sales_clustered_layout
from tillhouse.plans.tables import FACT_SALES
from tillhouse.session import run_in_parallel
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.runs import append_stream
from tillhouse.streaming.updates import append_updates, compact, updates_table, upsert

SAMPLE_TABLE = Table(
    "gold", "things", "The shop's things", {"owner_team": "Analytics"}, key=("id",)
)


def create_sample_df(spark, *rows):
    return create_df(spark, "id int, n bigint", rows)


def test_publish_overwrites_rows_and_schema_and_retains_previous_versions(
    spark, warehouse
):
    warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))
    version = warehouse.publish(
        SAMPLE_TABLE, create_df(spark, "name string", [("a",), ("b",)])
    )
    assert (version.number, version.notes) == (2, {"rows": 2})
    assert_same_rows(spark.table(warehouse.sql_name(SAMPLE_TABLE)), [("a",), ("b",)])
    assert_same_rows(warehouse.read(SAMPLE_TABLE, 1), [(1, 1)])
    assert len(warehouse.superseded_folders(SAMPLE_TABLE, keep_versions=1)) == 1
    assert warehouse.superseded_folders(SAMPLE_TABLE) == []


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    log_table = SAMPLE_TABLE.companion("log", "")
    warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))
    warehouse.append(log_table, create_sample_df(spark, (1, 1)))
    failing_df = spark.range(100).selectExpr(
        "int(id)", "if(id = 99, raise_error('stop'), id) AS n"
    )
    for write, table in (
        (warehouse.publish, SAMPLE_TABLE),
        (warehouse.append, log_table),
    ):
        with pytest.raises(PySparkException):
            write(table, failing_df)
        assert_same_rows(warehouse.read(table), [(1, 1)])
        assert len(warehouse.superseded_folders(table)) == 1


def test_attach_registers_tables_with_comment_and_properties(spark, warehouse):
    warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.catalog}_later")
    other_warehouse.attach()
    name = other_warehouse.sql_name(SAMPLE_TABLE)
    assert spark.catalog.getTable(name).description == SAMPLE_TABLE.comment
    properties_df = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(
        "key NOT LIKE 'option.%'"
    )
    assert dict(properties_df.collect()) == SAMPLE_TABLE.properties
    assert_same_rows(spark.table(name), [(1, 1)])


def test_publish_does_not_drop_managed_table_with_same_name(spark, warehouse):
    create_sample_df(spark, (5, 5)).write.saveAsTable(warehouse.sql_name(SAMPLE_TABLE))
    other_warehouse = Warehouse(spark, f"{warehouse.root}-other", warehouse.catalog)
    with pytest.raises(ValueError, match="not an external table"):
        other_warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))
    assert_same_rows(spark.table(warehouse.sql_name(SAMPLE_TABLE)), [(5, 5)])


def test_commit_increments_latest_version_number(spark, warehouse):
    assert warehouse.version(SAMPLE_TABLE) is None
    for number in range(1, 19):
        assert (
            warehouse.commit(
                SAMPLE_TABLE, create_sample_df(spark).schema, "data", {}
            ).number
            == number
        )


def test_streaming_table_ignores_orphan_files_from_failed_tasks(spark, warehouse):
    target_table = SAMPLE_TABLE.companion("copy", "")
    warehouse.append(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))
    append_stream(warehouse, target_table, warehouse.read_stream(SAMPLE_TABLE))
    pq.write_table(
        create_sample_df(spark, (9, 9)).toArrow(),
        urlparse(warehouse.path(target_table, "data", "part-lost.parquet")).path,
    )
    warehouse.refresh(target_table)
    for df in (
        warehouse.read(target_table),
        spark.table(warehouse.sql_name(target_table)),
    ):
        assert_same_rows(df, [(1, 1)])


def test_read_missing_table_raises_lookup_error(warehouse):
    with pytest.raises(LookupError, match="gold.things"):
        warehouse.read(SAMPLE_TABLE)


def test_append_supports_concurrency_idempotent_loads_and_schema_evolution(
    spark, warehouse
):
    assert (
        run_in_parallel(
            spark,
            [lambda: warehouse.append(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))]
            * 4,
        )
        == [1] * 4
    )
    assert spark.table(warehouse.sql_name(SAMPLE_TABLE)).count() == 4
    evolved_df = create_df(spark, "id int, note string", [(2, "x")])
    assert [warehouse.append(SAMPLE_TABLE, evolved_df, "monday") for _ in range(2)] == [
        1,
        0,
    ]
    assert_same_rows(
        spark.table(warehouse.sql_name(SAMPLE_TABLE)),
        [(1, 1, None)] * 4 + [(2, None, "x")],
    )
    assert warehouse.superseded_folders(SAMPLE_TABLE, keep_versions=1) == []
    with pytest.raises(ValueError, match="stored as"):
        warehouse.append(SAMPLE_TABLE, create_df(spark, "id string", []))


def test_append_only_table_streams_each_row_exactly_once(spark, warehouse):
    target_table = SAMPLE_TABLE.companion("copy", "")
    for row in [(1, 1), (2, 2)]:
        warehouse.append(SAMPLE_TABLE, create_sample_df(spark, row))
        assert (
            append_stream(warehouse, target_table, warehouse.read_stream(SAMPLE_TABLE))
            == 1
        )
    assert (
        append_stream(warehouse, target_table, warehouse.read_stream(SAMPLE_TABLE)) == 0
    )
    assert_same_rows(spark.table(warehouse.sql_name(target_table)), [(1, 1), (2, 2)])


def test_upsert_writes_only_changed_rows_and_is_idempotent(spark, warehouse):
    upsert(
        warehouse,
        SAMPLE_TABLE,
        create_sample_df(spark, *((n, 1) for n in range(20_000))),
        0,
        ["n"],
    )
    for _ in range(2):
        upsert(
            warehouse,
            SAMPLE_TABLE,
            create_sample_df(spark, (7, 5), (8, 1), (9, 0)),
            1,
            ["n"],
        )
    assert warehouse.read(updates_table(SAMPLE_TABLE)).count() == 20_001
    expected = [(n, 5 if n == 7 else 1) for n in range(20_000)]
    assert_same_rows(warehouse.read(SAMPLE_TABLE), expected)
    assert_same_rows(spark.table(warehouse.sql_name(SAMPLE_TABLE)), expected)


def test_live_table_is_defined_once_and_readable_from_another_catalog(spark, warehouse):
    append_updates(
        warehouse, SAMPLE_TABLE, create_sample_df(spark, (1, 1), (2, 2), (None, 3)), 0
    )
    append_updates(
        warehouse,
        SAMPLE_TABLE,
        create_sample_df(spark, (1, 9), (None, 4)).selectExpr("*", "n = 9 AS removed"),
        1,
    )
    assert (
        warehouse.current(SAMPLE_TABLE).number
        == warehouse.current(updates_table(SAMPLE_TABLE)).number
        == 1
    )
    other_warehouse = Warehouse(spark, warehouse.root, f"{warehouse.catalog}_later")
    other_warehouse.attach()
    assert_same_rows(
        spark.sql(f"SELECT * FROM {other_warehouse.sql_name(SAMPLE_TABLE)}"),
        [(2, 2), (None, 4)],
    )


def test_compaction_removes_superseded_rows_without_changing_query_results(
    spark, warehouse, monkeypatch
):
    table = Table(
        "silver", "by_tens", key=("id",), partition_by="coalesce(id DIV 10, 0)"
    )
    batches = {
        -1: [],
        8: [(1, 1), (2, 1), (30, 1), (None, 1)],
        9: [(1, 2), (2, 0), (None, 2)],
        10: [(30, 0), (4, 3)],
    }
    for batch_id, rows in batches.items():
        append_updates(
            warehouse,
            table,
            create_sample_df(spark, *rows).selectExpr("*", "n = 0 AS removed"),
            batch_id,
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warehouse, "commit", lambda *_: 1 / 0)
        compact(warehouse, table)
    for removed_count in (4, 0):
        assert compact(warehouse, table) == removed_count
        assert_same_rows(
            spark.table(warehouse.sql_name(table)), [(1, 2), (4, 3), (None, 2)]
        )
    assert (
        spark.table(warehouse.sql_name(updates_table(table))).count()
        == sum(map(len, batches.values())) - 4
    )

    append_updates(warehouse, table, create_sample_df(spark, (99, 9)), 10)
    upsert(warehouse, table, create_sample_df(spark, (1, 1), (2, 1), (4, 5)), 11, ["n"])
    assert_same_rows(
        spark.table(warehouse.sql_name(table)), [(1, 2), (2, 1), (4, 5), (None, 2)]
    )


def test_partitioning_adds_no_column_and_supports_selective_reads(spark, warehouse):
    table = Table("silver", "by_tens", partition_by="id DIV 10")
    for _ in range(2):
        warehouse.append(
            table, create_sample_df(spark, *((n, n) for n in range(-20, 120)))
        )
    assert (
        spark.table(warehouse.sql_name(table)).columns
        == warehouse.read(table).columns
        == ["id", "n"]
    )
    pruned_df = warehouse.read_near(
        table, create_sample_df(spark, (15, 0), (-20, 0), (999, 0))
    )
    assert_same_rows(pruned_df, [(n, n) for n in (-20, *range(10, 20))] * 2)
    assert warehouse.read_near(table, create_sample_df(spark)).isEmpty()


def test_partition_pruning_applies_across_loads(spark, warehouse):
    table = Table("silver", "by_tens", partition_by="id DIV 10")
    warehouse.append(table, create_sample_df(spark))
    assert warehouse.read_near(table, create_sample_df(spark, (15, 0))).isEmpty()
    for n in range(2):
        warehouse.append(table, create_sample_df(spark, (11, n), (25, n)), f"load-{n}")
    # Write a corrupt file so that any scan of this partition fails.
    corrupt_path = warehouse.path(
        table, warehouse.current(table).folder, "load-1", "part=2", "broken.parquet"
    )
    warehouse.files.write_text(corrupt_path, "not Parquet")
    pruned_df = warehouse.read_near(table, create_sample_df(spark, (15, 0)))
    assert_same_rows(pruned_df, [(11, 0), (11, 1)])
    plan = pruned_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "array_contains("
        in plan.partition("PartitionFilters: ")[2].partition("PushedFilters")[0]
    ), plan


def test_cleanup_only_deletes_folders_written_by_current_run(spark, warehouse):
    warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, 1)))
    other_warehouse = Warehouse(spark, warehouse.root, warehouse.catalog)
    for n in (2, 3):
        other_warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, n)))
    remaining_folders = other_warehouse.discard_own(
        other_warehouse.superseded_folders(SAMPLE_TABLE, keep_versions=1)
    )
    first_version_path = other_warehouse.path(
        SAMPLE_TABLE, other_warehouse.version(SAMPLE_TABLE, 1).folder
    )
    assert (
        remaining_folders
        == other_warehouse.superseded_folders(SAMPLE_TABLE, keep_versions=1)
        == [first_version_path]
    )


def test_sql_reads_latest_published_version(spark, warehouse):
    for n in (1, 2):
        warehouse.publish(SAMPLE_TABLE, create_sample_df(spark, (1, n)))
        assert_same_rows(spark.table(warehouse.sql_name(SAMPLE_TABLE)), [(1, n)])


def read_keys_per_file(df):
    files = [
        pq.read_table(Path(urlparse(uri).path), columns=["store_id", "product_id"])
        for uri in df.inputFiles()
    ]
    return sorted(
        [(row["store_id"] or "", row["product_id"]) for row in file.to_pylist()]
        for file in files
    )


def test_clustered_files_are_sorted_with_disjoint_key_ranges(spark, medium_dir):
    layout_df = fact_sales_clustered_layout(spark, medium_dir)
    keys_per_file = read_keys_per_file(layout_df)
    all_keys = [key for keys in keys_per_file for key in keys]
    assert all_keys == sorted(all_keys)
    assert len(keys_per_file) >= 4 and max(map(len, keys_per_file)) <= len(all_keys) / 2
    assert sorted(
        count for _, count in layout_df.groupBy("file_name").count().collect()
    ) == sorted(map(len, keys_per_file))


def test_filter_on_clustering_column_skips_unrelated_files(spark, warehouse):
    table = Table("gold", "clustered", key=("id",), cluster_by=("store_id",))
    df = warehouse.store(
        table, spark.range(8000).selectExpr("id", "string(id % 80) AS store_id")
    )
    df = df.filter("store_id = '7'")
    assert len(df.collect()) == 100
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 8000 / 3


def test_clustering_splits_skewed_key_across_files(spark, warehouse):
    table = Table("gold", "hot", key=("id",), cluster_by=("store_id", "product_id"))
    skewed_df = spark.range(9000).selectExpr(
        "id", "string(if(id % 2 = 0, 5, id)) AS store_id", "'1' AS product_id"
    )
    assert (
        max(map(len, read_keys_per_file(warehouse.store(table, skewed_df)))) < 9000 / 4
    )


def test_large_appended_file_is_split_across_small_tasks(spark, warehouse):
    warehouse.append(
        SAMPLE_TABLE, spark.range(0, 3_000_000, 1, 1).selectExpr("xxhash64(id) AS id")
    )
    with small_tasks(spark):
        task_row_counts = (
            warehouse.read(SAMPLE_TABLE)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(count for _, count in task_row_counts) == 3_000_000
        and max(count for _, count in task_row_counts) < 2_500_000
    )
