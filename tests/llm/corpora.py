"""Small synthetic corpora and shared assertions for the tests."""

import random
import re
from string import ascii_lowercase

import pyarrow as pa

# Names that collide with the operators' internal columns or that need quoting.
COLLIDING_COLUMN_NAMES = (
    "row",
    "id_key",
    "text_key",
    "row_key",
    "copy",
    "leaf",
    "bytes",
    "start",
    "runs",
    "count",
    "a.b",
)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "Zoë naïve \U0001f600 ÉCOLE\x00 x\x85y"),
    (None, "a text without an id"),
    (None, None),
    (905, "first text under one id"),
    (905, "second text under one id"),
    *[(906, "the same row three times")] * 3,
    (-(2**63), "the smallest id"),
]


def generate_text(seed, num_words, line_words=12):
    """Generate lines of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(ascii_lowercase + "é", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, *extra_columns):
    """Build a DataFrame of doc_id, text and `extra_columns`, plus a map column and the colliding columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    colliding_exprs = (f"'mine' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .selectExpr("*", "map('k', 1) AS meta", *colliding_exprs)
    )


def assert_extra_columns_preserved(rows):
    assert rows
    assert all(
        row.meta == {"k": 1}
        and all(row[name] == "mine" for name in COLLIDING_COLUMN_NAMES)
        for row in rows
    )


def assert_no_python_udfs(plan):
    assert not re.search("Python|Pandas|Arrow", plan)
