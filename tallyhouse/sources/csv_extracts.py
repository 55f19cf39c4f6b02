"""Read a directory of CSV files as text lines so that large files can be split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 files in `folder` as lines, preserving line order within each task.

    The columns are `file_path`, `line_text` (without the line ending or byte-order mark), and
    `first_block`, which is true for rows from the file's first input split.
    """
    return spark.read.text(
        str(folder), lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
        "_metadata.file_block_start = 0 AS first_block",
    )


def list_skipped_files(
    spark: SparkSession, folder: str
) -> list[tuple[str, str | None]]:
    """Return `(uri, reason)` for each file that `read_lines` skips. The reason is None for empty files.

    Spark ignores names that start with an underscore or a dot, or end in `._COPYING_`. Marker and
    checksum files created by Spark's own writers are not extracts, so they are not reported.
    """
    return [
        (uri, "hidden file name" if size else None)
        for path_parts, uri, size in Folder(spark.sparkContext, str(folder)).files()
        if (not size or any(map(_is_hidden, path_parts)))
        and not _is_marker_file(path_parts[-1])
    ]


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.startswith("_")
        and "=" not in name
        or name.endswith("._COPYING_")
    )


def _is_marker_file(name: str) -> bool:
    return name == "_SUCCESS" or name.startswith(".") and name.endswith(".crc")
