"""Tests for publishing warehouse tables and managing scratch storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tallyhouse.errors import ConcurrentChangeError, MissingTableError
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_block, resolve_shared_folder
from tallyhouse.sources.warehouse import Warehouse
from tests.builders import collect_row_counts, count_rows_in_new_files, collect_rows


def values(spark, rows, columns="id, name"):
    return spark.sql(f"SELECT * FROM VALUES {rows} AS t({columns})").coalesce(1)


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    with warehouse.release() as release:
        release.replace("t", values(spark, "(1, 'a')"))
    original_df = warehouse.read("t")
    for _ in range(5):
        with warehouse.release() as release:
            release.replace("t", release.read("t").selectExpr("id + 1 AS id"))
    assert collect_rows(Warehouse(spark, warehouse.root).read("t")) == [(6,)]
    assert collect_rows(original_df) == [(1, "a")]


def test_failed_release_publishes_no_tables(spark, warehouse):
    with warehouse.release() as release:
        release.replace("t", values(spark, "(1, 'a')"))
    with pytest.raises(KeyboardInterrupt), warehouse.release() as release:
        release.append("t", values(spark, "(2, 'b')"))
        release.replace("other", values(spark, "(3, 'c')"))
        raise KeyboardInterrupt
    assert collect_rows(warehouse.read("t")) == [(1, "a")]
    with pytest.raises(MissingTableError):
        warehouse.read("other")


def test_append_resolves_columns_by_name_and_preserves_existing_files(spark, warehouse):
    with warehouse.release() as release:
        release.append("t", values(spark, "(1L, 'a')"))
        existing_files = set(release.read("t").inputFiles())
        release.append("t", values(spark, "('b', true, 2)", "name, flag, id"))
    assert warehouse.read("t").dtypes == [
        ("id", "bigint"),
        ("name", "string"),
        ("flag", "boolean"),
    ]
    assert sorted(collect_rows(warehouse.read("t"))) == [(1, "a", None), (2, "b", True)]
    assert existing_files < set(warehouse.read("t").inputFiles())


def test_reload_preserves_schema(spark, warehouse):
    with warehouse.release() as release:
        release.replace("t", values(spark, "(1L, 'a')"))
        release.reload("t", values(spark, "('b', 2, 0.5)", "name, id, surplus"))
    assert warehouse.read("t").dtypes == [("id", "bigint"), ("name", "string")]
    assert collect_rows(warehouse.read("t")) == [(2, "b")]


def test_upsert_writes_only_updated_rows_when_keys_span_all_files(spark, warehouse):
    with warehouse.release() as release:
        release.replace(
            "t", spark.range(0, 1_000, 1, 10).selectExpr("id", "'old' AS name")
        )
    existing_files = set(warehouse.read("t").inputFiles())
    with warehouse.release() as release:
        release.upsert(
            "t", spark.range(0, 1_000, 100).selectExpr("id", "'new' AS name"), ["id"]
        )

    assert collect_row_counts(warehouse.read("t"), "name") == {
        ("old",): 990,
        ("new",): 10,
    }
    assert count_rows_in_new_files(warehouse.read("t"), existing_files) == 10
    assert not warehouse.unused_folders()


def test_last_write_wins_after_patch_merge_and_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.warehouse._MOST_PATCHES", 3)
    with warehouse.release() as release:
        release.upsert("t", values(spark, "(1, 'a'), (5, 'x'), (5, 'y')"), ["id"])
        release.upsert("t", values(spark, "(2, 'b'), (3, 'c'), (NULL, 'd')"), ["id"])
        release.append("t", values(spark, "(1, 'also'), (2, 'gone'), (3, 'also')"))
        release.upsert("t", values(spark, "(2, 'B'), (NULL, 'D'), (4, 'e')"), ["id"])
        release.upsert("t", values(spark, "(4, 'E'), (5, 'Z')"), ["id"])
    expected = [
        (1, "a"),
        (1, "also"),
        (2, "B"),
        (3, "c"),
        (3, "also"),
        (None, "D"),
        (4, "E"),
        (5, "Z"),
    ]
    assert collect_row_counts(warehouse.read("t")) == dict.fromkeys(expected, 1)
    assert len(warehouse.tables().versions["t"].patches) == 2

    with warehouse.release() as release:
        release.compact("t")
    assert collect_row_counts(warehouse.read("t")) == dict.fromkeys(expected, 1)
    assert len(warehouse.read("t").inputFiles()) == 1


def test_concurrent_releases_conflict_only_on_same_table(spark, warehouse):
    other_writer = Warehouse(spark, warehouse.root)
    with warehouse.release() as slow_release, other_writer.release() as quick_release:
        slow_release.replace("t", values(spark, "(1, 'slow')"))
        quick_release.replace("other", values(spark, "(1, 'quick')"))
    assert set(warehouse.tables().versions) == {"t", "other"}

    with pytest.raises(
        ConcurrentChangeError
    ), warehouse.release() as slow_release, other_writer.release() as quick_release:
        slow_release.append("t", values(spark, "(2, 'slow')"))
        quick_release.replace("t", values(spark, "(3, 'quick')"))
    assert collect_rows(warehouse.read("t")) == [(3, "quick")]


def test_replaced_folders_are_listed_but_not_removed(spark, warehouse):
    for _ in range(2):
        with warehouse.release() as release:
            release.replace("t", values(spark, "(1, 'a')"))
    (unused_folder,) = warehouse.unused_folders()
    assert list(Path(unused_folder).glob("*.parquet"))
    assert Path(unused_folder).name not in warehouse.read("t").inputFiles()[0]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = resolve_shared_folder(
        spark.conf.get("spark.checkpoint.dir", None), spark.sparkContext.master
    )
    assert all(
        checkpoint_dir in path
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_block_deletes_only_its_own_tables(spark):
    def write_scratch_table():
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    existing_path = write_scratch_table()
    with scratch_block(spark):
        scoped_paths = run_concurrently(
            spark, [write_scratch_table, write_scratch_table]
        )
    assert [
        path.exists() for path in (existing_path, *scoped_paths, write_scratch_table())
    ] == [True, False, False, True]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    assert resolve_shared_folder("hdfs:///shared", master) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_shared_folder(None, master)
