"""Test that results are unchanged when tasks fail partway and are retried, as after executor loss."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.llm import queries, token_files
from tests.builders import collect_row_counts


@pytest.fixture(scope="module")
def source(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture
def fail_first_attempt(tmp_path):
    """Yield a function that fails a task's first attempt, and assert on teardown that a failure was injected."""
    marker_path = str(tmp_path / "failed")

    def inject_failure():
        if TaskContext.get().attemptNumber() == 0:
            Path(marker_path).touch()
            raise OSError("a failure made up for this test")
        return True

    yield inject_failure
    assert Path(marker_path).exists()


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicates,
        queries.training_mixture,
        queries.shuffled_shards,
        queries.boilerplate_removal,
        queries.nearest_neighbours,
    ],
)
def test_write_task_retries_do_not_change_results(
    spark, source, monkeypatch, fail_first_attempt, query
):
    expected = collect_row_counts(query(spark, source))
    dataframe_cls = type(spark.range(0))
    get_writer = dataframe_cls.write.fget
    fail_once_udf = F.udf(fail_first_attempt, "boolean").asNondeterministic()
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: get_writer(df.where(fail_once_udf()))),
    )

    assert collect_row_counts(query(spark, source)) == expected


def test_token_file_write_is_idempotent_on_retry(
    spark, source, tmp_path, monkeypatch, fail_first_attempt
):
    def pack_and_read(dir_name):
        rows = collect_row_counts(
            queries.packed_tokens(spark, source, str(tmp_path / dir_name))
        )
        return rows, {
            file.name: file.read_bytes()
            for file in (tmp_path / dir_name).iterdir()
            if file.is_file()
        }

    expected = pack_and_read("undisturbed")
    write_file = token_files._write_file

    def write_and_fail(*args):
        entry = write_file(*args)
        fail_first_attempt()
        return entry

    monkeypatch.setattr(token_files, "_write_file", write_and_fail)

    assert pack_and_read("retried") == expected
