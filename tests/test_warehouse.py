from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import orc
from pyspark.sql import functions as F

from tests.awkward_data import TEXTS
from tests.small_shop import D1, D2, D3
from tests.support import (
    list_data_files,
    create_df,
    collect_sorted_rows,
    stopping,
    stopping_mid_swap,
)
from tests.test_plans import explain_plan
from tillhouse import files
from tillhouse.days import Span
from tillhouse.schema import ODS_CATEGORY, ODS_USER, Field, Table
from tillhouse.scratch import materialize, scratch_scope, get_shared_dir
from tillhouse.sources.compaction import compact, get_partition_file_stats
from tillhouse.sources.journal import Replacement
from tillhouse.sources.layout import repartition_by_file_counts
from tillhouse.sources.warehouse import Warehouse

PARTITIONED_TABLE = Table(
    "dws_numbers", "It's numbers per day", (Field("n", "bigint", "A number"),)
)
UNPARTITIONED_TABLE = Table(
    "dwd_numbers", "Numbers", PARTITIONED_TABLE.fields, partitioned=False
)
UPSERT_TABLE = Table(
    "dwd_states",
    "A text per number",
    (*PARTITIONED_TABLE.fields, Field("text", "string", "A text")),
    upsert_by=("n",),
)


def inject_task_failure(df):
    return df.withColumn(
        "n", F.when(F.col("n") > 0, F.raise_error("made-up task failure"))
    )


def test_replace_days_overwrites_only_specified_partitions(spark, warehouse):
    warehouse.replace_days(
        PARTITIONED_TABLE,
        create_df(spark, PARTITIONED_TABLE.schema, [(1, D1), (2, D2), (3, D3)]),
    )
    warehouse.replace_days(
        PARTITIONED_TABLE,
        warehouse.read(PARTITIONED_TABLE)
        .filter("n = 2")
        .selectExpr("dt", "n * 10 AS n"),
        days=[D2, D3],
    )
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [(1, D1), (20, D2)]
    assert {
        orc.ORCFile(path).compression for path in list_data_files(warehouse.root)
    } == {"SNAPPY"}


def test_failed_write_preserves_existing_rows(spark, warehouse):
    warehouse.replace_day(PARTITIONED_TABLE, create_df(spark, "n bigint", [(1,)]), D1)
    warehouse.publish(UNPARTITIONED_TABLE, warehouse.read(PARTITIONED_TABLE), as_of=D1)
    with pytest.raises(Exception, match="made-up task failure"):
        warehouse.replace_day(
            PARTITIONED_TABLE,
            inject_task_failure(warehouse.read(PARTITIONED_TABLE)),
            D1,
        )
    with pytest.raises(Exception, match="made-up task failure"):
        warehouse.publish(
            UNPARTITIONED_TABLE,
            inject_task_failure(warehouse.read(UNPARTITIONED_TABLE)),
            as_of=D2,
        )

    for reader in (warehouse, Warehouse.private(spark, warehouse.root)):
        assert collect_sorted_rows(reader.read(PARTITIONED_TABLE)) == [(1, D1)]
        assert (
            collect_sorted_rows(reader.read(UNPARTITIONED_TABLE)),
            reader.as_of(UNPARTITIONED_TABLE),
        ) == ([(1,)], D1)


def test_publish_preserves_snapshot_for_existing_readers(spark, warehouse):
    warehouse.publish(UNPARTITIONED_TABLE, create_df(spark, "n bigint", [(1,)]))
    old_df = warehouse.read(UNPARTITIONED_TABLE)
    old_location = warehouse.location(UNPARTITIONED_TABLE)
    warehouse.publish(UNPARTITIONED_TABLE, old_df.selectExpr("n + 1 AS n"))
    assert collect_sorted_rows(old_df) == [(1,)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT n FROM {warehouse.name(UNPARTITIONED_TABLE)}")
    ) == [(2,)]
    assert warehouse.superseded(UNPARTITIONED_TABLE) == [old_location]


def test_read_sees_data_published_by_another_warehouse_instance(spark, warehouse):
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE)) == []
    Warehouse.private(spark, warehouse.root).publish(
        UNPARTITIONED_TABLE, create_df(spark, "n bigint", [(1,)])
    )
    assert collect_sorted_rows(warehouse.read(UNPARTITIONED_TABLE)) == [(1,)]


def test_raw_text_round_trip_preserves_values(spark, warehouse):
    texts = [*TEXTS, "a\r\nb", "\x1bn\x1b\n\\n", '"', "n" * 50_000]
    users = [
        (user_id, text, None, text, None, text, D1)
        for user_id, text in enumerate(texts)
    ]
    warehouse.replace_days(ODS_USER, create_df(spark, ODS_USER.schema, users))
    assert collect_sorted_rows(warehouse.read(ODS_USER)) == users


def test_externally_written_partitions_are_visible_once_registered(warehouse):
    warehouse.create()
    for day in (D1, D2):
        partition_dir = Path(
            warehouse.location(ODS_CATEGORY).removeprefix("file:"), f"dt={day}"
        )
        partition_dir.mkdir()
        (partition_dir / "part-0").write_text("1,Books,\\N\n")
    files_before = list_data_files(warehouse.root)
    assert collect_sorted_rows(warehouse.read(ODS_CATEGORY)) == []

    warehouse.add_day(ODS_CATEGORY, date.fromisoformat(D2))
    assert collect_sorted_rows(warehouse.read(ODS_CATEGORY)) == [(1, "Books", None, D2)]
    warehouse.discover_days(ODS_CATEGORY)
    warehouse.add_day(ODS_CATEGORY, D2)
    assert collect_sorted_rows(warehouse.read(ODS_CATEGORY), "dt") == [(D1,), (D2,)]
    assert list_data_files(warehouse.root) == files_before


def test_unclosed_quote_affects_only_one_line_and_raw_file_is_splittable(
    spark, warehouse
):
    partition_dir = Path(warehouse.location(ODS_USER).removeprefix("file:"), f"dt={D1}")
    partition_dir.mkdir(parents=True)
    names = ['"bob' if user_id == 1 else "n" * 10_000 for user_id in range(1000)]
    (partition_dir / "part-0").write_text(
        "".join(f"{user_id},{name},1,a,b,c\n" for user_id, name in enumerate(names))
    )
    users_df = warehouse.read(ODS_USER)
    assert collect_sorted_rows(users_df, "user_id") == [
        (user_id,) for user_id in range(1000)
    ]
    assert users_df.select(F.spark_partition_id()).distinct().count() > 1


def test_raw_date_range_uses_partition_dirs_and_skips_empty_partitions(
    spark, warehouse, monkeypatch
):
    warehouse.replace_days(
        ODS_CATEGORY,
        create_df(
            spark, ODS_CATEGORY.schema, [(1, "a", 0, day) for day in (D1, D2, D3)]
        ),
    )
    warehouse.replace_day(ODS_CATEGORY, create_df(spark, ODS_CATEGORY.schema, []), D3)
    monkeypatch.setattr(warehouse, "read", None)
    assert warehouse.raw.span(ODS_CATEGORY) == Span(D1, D2)


@pytest.mark.parametrize(
    "stop",
    ["before the commit", "mid-swap", "before a table is marked", "while cleaning up"],
)
def test_multi_table_replacement_is_atomic(spark, warehouse, monkeypatch, stop):
    warehouse.replace_days(
        PARTITIONED_TABLE,
        create_df(spark, PARTITIONED_TABLE.schema, [(1, D1), (2, D2), (3, D3)]),
    )
    old_rows = ([(1, D1), (2, D2), (3, D3)], [])
    new_rows = ([(3, D3), (10, D1)], [(2, "moved", D2)])
    fault_injectors = {
        "before the commit": stopping(monkeypatch, files, "touch"),
        "mid-swap": stopping_mid_swap(monkeypatch),
        "before a table is marked": stopping(
            monkeypatch, files, "touch", after_calls=2
        ),
        "while cleaning up": stopping(monkeypatch, files, "remove_own", after_calls=1),
    }
    with fault_injectors[stop]:
        warehouse.replace_together(
            Replacement(
                PARTITIONED_TABLE,
                warehouse.read(PARTITIONED_TABLE)
                .filter("n = 1")
                .selectExpr("n * 10 AS n", "dt"),
                [D1, D2],
            ),
            Replacement(
                UPSERT_TABLE,
                warehouse.read(PARTITIONED_TABLE)
                .filter("n = 2")
                .withColumn("text", F.lit("moved")),
                [D2],
            ),
        )

    reopened = Warehouse.private(spark, warehouse.root)
    expected = old_rows if stop == "before the commit" else new_rows
    assert (
        tuple(
            collect_sorted_rows(reopened.read(table))
            for table in (PARTITIONED_TABLE, UPSERT_TABLE)
        )
        == expected
    )
    for table, expected_rows in zip((PARTITIONED_TABLE, UPSERT_TABLE), expected):
        reopened.settle(table)
        assert collect_sorted_rows(spark.table(reopened.name(table))) == expected_rows


def test_clear_discards_interrupted_replacement(spark, warehouse, monkeypatch):
    with stopping_mid_swap(monkeypatch):
        warehouse.replace_together(
            Replacement(
                PARTITIONED_TABLE,
                create_df(spark, PARTITIONED_TABLE.schema, [(1, D1)]),
                [D1],
            )
        )
    warehouse.clear(PARTITIONED_TABLE)
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == []


@pytest.mark.parametrize("markers_written", range(3))
def test_upserts_defer_partition_rewrites_to_crash_safe_merge(
    spark, warehouse, monkeypatch, markers_written
):
    warehouse.replace_days(
        UPSERT_TABLE,
        create_df(
            spark,
            UPSERT_TABLE.schema,
            [(1, "a", D1), (2, "b", D1), (3, "c", D2), (4, "d", D3)],
        ),
    )
    base_files = list_data_files(warehouse.root)
    for rows in (
        [(1, "x", D2), (5, "e", D2)],
        [(1, "y", D2), (2, None, D1)],
        [(1, "y", D2), (2, None, D1)],
    ):
        warehouse.upsert(
            UPSERT_TABLE,
            create_df(spark, UPSERT_TABLE.schema, rows),
            keep=F.col("text").isNotNull(),
        )
    expected = [(1, "y", D2), (3, "c", D2), (4, "d", D3), (5, "e", D2)]
    assert collect_sorted_rows(warehouse.read(UPSERT_TABLE)) == expected
    assert list_data_files(warehouse.root, "**/dt=*/part-*") == base_files

    with stopping(monkeypatch, files, "touch", after_calls=markers_written):
        warehouse.settle(UPSERT_TABLE)
    reopened = Warehouse.private(spark, warehouse.root)
    assert collect_sorted_rows(reopened.read(UPSERT_TABLE)) == expected
    reopened.settle(UPSERT_TABLE)
    assert collect_sorted_rows(spark.table(reopened.name(UPSERT_TABLE))) == expected
    assert list_data_files(warehouse.root, f"**/dt={D3}/part-*") <= base_files


def test_retention_expires_only_generations_and_upserts_from_current_run(
    spark, warehouse
):
    other_run_dir = Path(
        warehouse.location(UNPARTITIONED_TABLE).removeprefix("file:")
    ).with_name("gen-1")
    other_run_dir.mkdir(parents=True)
    other_run_dir.with_name("published-1-").touch()
    warehouse.keep_generations = warehouse.fold_every = 2
    for i in range(4):
        warehouse.publish(UNPARTITIONED_TABLE, create_df(spark, "n bigint", [(i,)]))
        warehouse.upsert(
            UPSERT_TABLE, create_df(spark, UPSERT_TABLE.schema, [(i % 3, str(i), D1)])
        )
    assert [
        Path(location).name for location in warehouse.superseded(UNPARTITIONED_TABLE)
    ] == ["gen-1", "gen-4"]
    assert [Path(location).name for location in warehouse.superseded(UPSERT_TABLE)] == [
        "gen-3",
        "gen-4",
    ]
    assert collect_sorted_rows(warehouse.read(UPSERT_TABLE), "n", "text") == [
        (0, "3"),
        (1, "1"),
        (2, "2"),
    ]


@pytest.mark.parametrize("table", [UPSERT_TABLE, ODS_CATEGORY], ids=["curated", "raw"])
def test_compaction_merges_small_files_and_recovers_from_crash(
    spark, warehouse, monkeypatch, table
):
    columns = [
        "id AS n",
        "id AS category_id",
        "0 AS parent_id",
        "'a\\n' || id AS text",
        "text AS category_name",
    ]
    df = spark.range(3000, numPartitions=6).selectExpr(
        *columns, f"array('{D1}', '{D2}', '{D3}')[id % 3] AS dt"
    )
    warehouse.replace_days(table, df, clustered=True)
    rows_before = collect_sorted_rows(warehouse.read(table))
    half_partition_bytes = (
        get_partition_file_stats(warehouse, table)[D1].byte_cnt // 2 + 1
    )

    assert compact(warehouse, table, Span(D1, D1), half_partition_bytes) == [D1]
    assert compact(warehouse, table, Span(D1, D1), 1) == []
    with stopping_mid_swap(monkeypatch):
        compact(warehouse, table, Span(D2, D2))
    assert compact(warehouse, table, Span(D2, D2)) == []
    d1_file_count, d2_file_count, d3_file_count = (
        stats.file_cnt for stats in get_partition_file_stats(warehouse, table).values()
    )
    assert d1_file_count <= 2 and (d2_file_count, d3_file_count) == (1, 6)
    assert collect_sorted_rows(warehouse.read(table)) == rows_before


def test_catalog_stores_column_and_table_comments(spark, warehouse):
    assert all(
        column.description
        for column in spark.catalog.listColumns(warehouse.name(ODS_USER))
    )
    assert (
        spark.catalog.getTable(warehouse.name(PARTITIONED_TABLE)).description
        == PARTITIONED_TABLE.comment
    )


def test_two_warehouses_cannot_share_database_names(spark, warehouse, tmp_path):
    warehouse.name(PARTITIONED_TABLE)
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.prefix).name(
            PARTITIONED_TABLE
        )


def test_scratch_scope_cleans_up_only_data_materialized_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = materialize(outer_df).inputFiles()
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in inner_files)
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    def create_mock_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert get_shared_dir(create_mock_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_mock_session(None))


def test_repartition_by_file_counts_does_not_shuffle_a_row_id_column(spark):
    df = spark.range(600, numPartitions=3).selectExpr(
        "id AS n", f"array('{D1}', '{D2}')[id % 2] AS dt"
    )
    repartitioned_df = repartition_by_file_counts(df, {D1: 1, D2: 3})
    assert "_nondeterministic" not in explain_plan(repartitioned_df)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(df)
    tasks_per_day = dict(
        collect_sorted_rows(
            repartitioned_df.select("dt", F.spark_partition_id())
            .distinct()
            .groupBy("dt")
            .count()
        )
    )
    assert tasks_per_day[D1] == 1 and tasks_per_day[D2] <= 3
