"""Test versioned tables, catalog tables and scratch directories."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from millrace.functions.clock import DAY, HOUR
from millrace.schemas import LONG, TEXT, make_struct_type
from millrace.sources import catalog, files, versioned
from millrace.sources.versioned import (
    UNDATED_PARTITION,
    IdempotencyKey,
    KeyedTable,
    VersionedTable,
    collect_partition_names,
)
from millrace.sources.workspace import materialize, scratch_scope, get_shared_dir
from tests.building import T0, make_df
from tests.comparing import assert_same_rows

SCHEMA = "t long, n long"
SUNDAY = date(2022, 11, 6)
MONDAY = date(2022, 11, 7)


@pytest.fixture
def by_day(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, versioned.day_partition("t"))
    table.add(
        make_df(spark, SCHEMA, [(T0, 1), (T0 + DAY, 2), (None, 3)]),
        IdempotencyKey("first"),
    )
    return table


def test_day_partitions_are_read_and_replaced_independently(spark, by_day):
    monday_files = by_day.read([MONDAY]).inputFiles()
    by_day.replace(make_df(spark, SCHEMA, [(T0 + 5, 10)]), [SUNDAY])
    assert_same_rows(by_day.read(), [(T0 + 5, 10), (T0 + DAY, 2), (None, 3)])
    assert_same_rows(by_day.read([UNDATED_PARTITION, date(1999, 1, 1)]), [(None, 3)])
    assert by_day.read([MONDAY]).inputFiles() == monday_files and len(monday_files) == 1
    expected = [str(SUNDAY), str(MONDAY), UNDATED_PARTITION]
    assert (
        sorted(collect_partition_names(by_day.read(), by_day.partition))
        == by_day.partitions()
        == expected
    )
    assert [Path(path).parent.name for path in by_day.unused_folders()] == [str(SUNDAY)]
    by_day.replace(make_df(spark, SCHEMA, []), [MONDAY])
    assert_same_rows(by_day.read(), [(T0 + 5, 10), (None, 3)])


def test_appends_are_idempotent(spark, by_day):
    new_df = make_df(spark, SCHEMA, [(T0, 4)])
    for idempotency_key in [
        IdempotencyKey("first"),
        *(IdempotencyKey("other", n) for n in (0, 0, 1, 2, 3, 1)),
    ]:
        by_day.add(new_df, idempotency_key)
    assert by_day.read().count() == 3 + 4


def test_failed_write_leaves_table_unchanged(spark, by_day):
    original_rows = by_day.read().collect()
    with pytest.raises(PySparkException):
        by_day.replace(by_day.read().withColumn("n", F.expr("n DIV (n - 2)")))
    assert_same_rows(by_day.read(), original_rows)


def test_interruption_before_commit_leaves_table_unchanged(spark, by_day, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    original_rows = by_day.read().collect()
    new_df = make_df(spark, SCHEMA, [(T0, 4)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", interrupt)
        by_day.add(new_df, IdempotencyKey("second"))
    assert_same_rows(by_day.read(), original_rows)
    by_day.add(new_df, IdempotencyKey("second"))
    assert_same_rows(by_day.read(), [*original_rows, (T0, 4)])


def test_commit_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "commit")
    files.create_text(spark, path, "first é")
    with pytest.raises(FileExistsError):
        files.create_text(spark, path, "second")
    assert files.read_text(spark, path) == "first é"


def add_up(rows):
    return rows.groupBy("t").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("max_writes", [1, 3])
def test_keyed_table_returns_one_row_per_key_with_bounded_file_count(
    spark, tmp_path, max_writes
):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, add_up, versioned.day_partition("t"), max_writes
    )
    assert not table.partitions() and table.read().isEmpty()
    table.add(make_df(spark, SCHEMA, [(T0 + DAY, 7)]), IdempotencyKey("history"))
    for batch_id in range(5):
        table.add(make_df(spark, SCHEMA, [(T0, 1)]), IdempotencyKey("stream", batch_id))
        assert_same_rows(table.read(), [(T0, batch_id + 1), (T0 + DAY, 7)])
        assert len(table.read([SUNDAY]).inputFiles()) <= max_writes


def test_repeated_appends_keep_metadata_bounded_and_other_partitions_unchanged(
    spark, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, versioned.hour_partition("t"), 3, grace=0
    )
    table.add(
        spark.range(T0, T0 + HOUR).selectExpr("id AS t", "1 AS n"),
        IdempotencyKey("history"),
    )
    history_files = set(table.read().inputFiles())
    pointer_sizes = []
    for batch_id in range(20):
        table.add(
            make_df(spark, SCHEMA, [(T0 + HOUR, 1)]), IdempotencyKey("stream", batch_id)
        )
        pointer_sizes.append(max(tmp_path.glob("pointers/*.json")).stat().st_size)
    assert max(pointer_sizes) - min(pointer_sizes) <= 2
    assert len(list(tmp_path.glob("pointers/*.json"))) <= 8
    assert len(list(tmp_path.rglob("*.parquet"))) <= 4
    assert (
        history_files < set(table.read().inputFiles())
        and table.read().count() == HOUR + 20
    )


def test_table_instance_expires_only_its_own_files_after_grace_period(spark, by_day):
    reopened_table = VersionedTable(spark, by_day.folder, SCHEMA, by_day.partition)
    for n in (7, 8):
        reopened_table.replace(make_df(spark, SCHEMA, [(T0, n)]))
    assert len(reopened_table.unused_folders()) == 4
    reopened_table.expire(grace=0)
    assert len(reopened_table.unused_folders()) == 3
    assert_same_rows(by_day.read(), [(T0, 8)])


def test_external_table_can_be_refreshed_dropped_and_recreated(spark, tmp_path):
    table_dir = str(tmp_path)
    schema = make_struct_type(n=LONG, always_null=TEXT)
    (tmp_path / "first.json").write_text('{"n": 1}\n')
    catalog.register_json_table(spark, "landed", table_dir, schema)
    catalog.register_json_table(spark, "landed", table_dir + "/", schema)
    assert_same_rows(spark.table("landed"), [(1, None)])

    (tmp_path / "second.json").write_text("{}\n")
    assert spark.table("landed").count() == 1
    assert catalog.refreshed_table(spark, "landed").count() == 2

    with pytest.raises(ValueError, match="already exists"):
        catalog.register_json_table(spark, "landed", f"{table_dir}/elsewhere", schema)
    catalog.drop_external_table(spark, "landed")
    catalog.drop_external_table(spark, "landed")
    catalog.register_json_table(spark, "landed", table_dir, schema)
    assert spark.table("landed").count() == 2


def test_external_table_accepts_relative_path(spark, tmp_path):
    (tmp_path / "first.json").write_text('{"n": 1}\n')
    for _ in range(2):
        catalog.register_json_table(
            spark, "nearby", os.path.relpath(tmp_path), make_struct_type(n=LONG)
        )
    assert_same_rows(spark.table("nearby"), [(1,)])


def test_drop_external_table_rejects_managed_table(spark):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.drop_external_table(spark, "managed")
    assert spark.table("managed").count() == 1


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(rows):
        return Path(urlparse(rows.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_scope():
        scoped_file = get_first_input_file(materialize(spark.range(3)))
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert unscoped_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_dir(session) == "hdfs:///shared"
