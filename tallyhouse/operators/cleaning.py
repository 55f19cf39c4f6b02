"""Load validation rules that split staged rows into accepted and rejected rows.

A row is *invalid* if a key or required column is null, or if a money or date string fails to parse.
Valid rows that are equal after conversion are *duplicates* and count once. Valid rows that differ
but share a key have a *conflicting key*; there is no tiebreaker, so all are rejected.

Rows are compared with an aggregation rather than a window. Partial aggregation reduces each key to
one row per task before the shuffle, so a null or duplicate key on a third of the table causes no skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conversions import converted
from tallyhouse.functions.rows import fingerprint
from tallyhouse.model import Table
from tallyhouse.operators.combining import join_lookup
from tallyhouse.sources.scratch import materialize, observe_metrics

CONFLICTING_KEY = "conflicting key"

# The `verdict` for a valid row whose key is unique among valid rows.
SINGLE_ROW_KEY = "single"

_MATERIALIZE_BY_VERDICT = partial(
    materialize, purpose="judged-rows", folders_by="verdict"
)

# Maximum number of keys to fetch with an IN filter, which lets the scan skip row groups.
KEYS_BY_VALUE = 1_000


def accepted_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Validate and deduplicate staged rows in one pass, returning the typed accepted rows.

    Columns that the caller does not use are pruned before the shuffle.
    """
    per_key = _aggregate_by_key(
        staged, table, {name: name for name in table.attributes}
    )
    return per_key.where("accepted").selectExpr(*table.columns)


def get_valid_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return typed valid rows with their `fingerprint`, including duplicates and conflicts. Supports streaming."""
    # Filter with explode: predicate pushdown would make a regular filter evaluate the conversions twice.
    valid_rows = _to_typed_rows(staged, table).selectExpr(
        "*", "explode(IF(valid, array(0), NULL)) AS kept"
    )
    return valid_rows.drop("valid", "kept")


class StagingValidation:
    """Validate a staging table and materialize every row once with its `verdict`.

    The first scan shuffles only keys and fingerprints to find duplicate keys and check whether their
    rows conflict. The second joins that result to the full rows. The output is partitioned by
    `verdict`, so unique rows need no further processing and only duplicates are shuffled again.

    Args:
        store: Writes the typed rows partitioned by `verdict` and reads them back. It may add columns.

    Attributes:
        staged_rows: Row count observed during the first scan.
    """

    def __init__(
        self,
        staged: DataFrame,
        table: Table,
        store: Callable[[DataFrame], DataFrame] = _MATERIALIZE_BY_VERDICT,
    ):
        self._staged, self._table = staged, table
        per_key, metrics = observe_metrics(
            _aggregate_by_key(staged, table, {}), staged_rows="nvl(sum(staged_rows), 0)"
        )
        duplicate_keys = materialize(per_key.where("staged_rows > 1"), "shared-keys")
        self.staged_rows: int = metrics.get["staged_rows"]

        converted_rows = _with_conversions(
            join_lookup(
                staged, duplicate_keys, table.key, "left", row_counts="staged_rows"
            ),
            table,
        )
        verdict_expr = f"IF(flaws != '' OR NOT accepted, 'rejected', IF(copies > 1, 'repeated', '{SINGLE_ROW_KEY}')) AS verdict"
        rejection_fields = ", ".join(
            [
                f"IF(flaws = '', '{CONFLICTING_KEY}', flaws) AS reject_reason",
                *table.converted,
            ]
        )
        self._judged = store(
            converted_rows.selectExpr(
                "*", f"{_reject_reason(table)} AS flaws", verdict_expr
            ).selectExpr(
                *_typed_columns(table),
                f"IF(verdict = 'rejected', struct({rejection_fields}), NULL) AS rejection",
                "verdict",
            )
        )

    def accepted(self) -> DataFrame:
        """Return the typed, deduplicated accepted rows, with each row's staged count in `copies`."""
        return (
            self._with_verdict(SINGLE_ROW_KEY)
            .selectExpr("*", "1L AS copies")
            .unionByName(self.repeated())
        )

    def repeated(self) -> DataFrame:
        """Return the `accepted` rows that were staged more than once."""
        duplicates = self._with_verdict("repeated")
        return duplicates.groupBy(duplicates.columns).agg(F.expr("count(*) AS copies"))

    def rejected(self) -> DataFrame:
        """Return all rejected rows, including duplicates, with their raw staged values and `reject_reason`."""
        columns = (
            f"rejection.{name}" if name in self._table.converted else name
            for name in self._table.columns
        )
        return self._judged.where("verdict = 'rejected'").selectExpr(
            *columns, "rejection.reject_reason"
        )

    def refused(self, reasons: DataFrame) -> DataFrame:
        """Return the accepted rows whose key has a `reject_reason` in `reasons`, in the same form as `rejected`."""
        converted_rows = _with_conversions(
            join_lookup(self._staged, reasons, self._table.key), self._table
        )
        return converted_rows.where(f"{_reject_reason(self._table)} = ''").selectExpr(
            *self._table.columns, "reject_reason"
        )

    def _with_verdict(self, verdict: str) -> DataFrame:
        return self._judged.where(F.col("verdict") == verdict).drop(
            "rejection", "verdict"
        )


def count_rejection_reasons(staged: DataFrame, table: Table) -> DataFrame:
    """Return the `row_count` for each `reject_reason` that a load would produce."""
    row_reasons = _with_conversions(staged, table).selectExpr(
        f"{_reject_reason(table)} AS reject_reason", "1L AS copies"
    )
    conflicts = _aggregate_by_key(staged, table, {}).where("NOT accepted")
    reasons = row_reasons.unionByName(
        conflicts.selectExpr(f"'{CONFLICTING_KEY}' AS reject_reason", "copies")
    )
    return (
        reasons.groupBy("reject_reason")
        .agg(F.expr("sum(copies) AS row_count"))
        .where("reject_reason != ''")
    )


def accepted_rows_where(
    staged: DataFrame, table: Table, condition: Column
) -> DataFrame:
    """Return accepted rows that match a condition on unconverted columns, validating only the matching keys.

    Filtering alone would miss a conflict with a row that fails the condition, so all staged rows
    for the matching keys are fetched.
    """
    (key,) = table.key
    matching_keys = staged.where(condition).select(key).dropna().distinct()
    key_values = [row[key] for row in matching_keys.take(KEYS_BY_VALUE + 1)]
    if len(key_values) <= KEYS_BY_VALUE:
        candidates = staged.where(F.col(key).isin(key_values))
    else:
        candidates = join_lookup(staged, matching_keys, table.key, "left_semi")
    return accepted_rows(candidates, table).where(condition)


def first_accepted_rows(staged: DataFrame, table: Table, n: int) -> DataFrame:
    """Return the `n` accepted rows with the smallest keys, ordered by key.

    The smallest staged keys are validated first, falling back to the full table only if too few
    of them are accepted.
    """
    (key,) = table.key
    upper_bound = (
        staged.select(key)
        .dropna()
        .orderBy(key)
        .limit(n + KEYS_BY_VALUE)
        .agg(F.max(key))
        .first()[0]
    )
    candidates = accepted_rows(staged.where(F.col(key) <= F.lit(upper_bound)), table)
    return (
        (candidates if candidates.count() >= n else accepted_rows(staged, table))
        .orderBy(key)
        .limit(n)
    )


def _with_conversions(staged: DataFrame, table: Table) -> DataFrame:
    return staged.withColumns(
        {f"typed_{name}": converted(table, name) for name in table.converted}
    )


def _validation_checks(table: Table) -> dict[str, str]:
    """Map each validation failure reason to its SQL predicate over the output of `_with_conversions`."""
    null_checks = {f"missing {name}": f"{name} IS NULL" for name in table.never_null}
    parse_checks = {
        f"unreadable {name}": f"{name} IS NOT NULL AND typed_{name} IS NULL"
        for name in table.converted
    }
    return null_checks | parse_checks


def _reject_reason(table: Table) -> str:
    """Build SQL over `_with_conversions` that lists a row's failed checks. Valid rows get an empty string."""
    reasons = ", ".join(
        f"IF({predicate}, '{reason}', NULL)"
        for reason, predicate in _validation_checks(table).items()
    )
    return f"concat_ws(', ', {reasons})"


def _typed_columns(table: Table) -> list[str]:
    return [
        f"typed_{name} AS {name}" if name in table.converted else name
        for name in table.columns
    ]


def _to_typed_rows(staged: DataFrame, table: Table) -> DataFrame:
    """Return the typed columns with a `valid` flag and a row `fingerprint`."""
    valid_expr = f"NOT ({' OR '.join(_validation_checks(table).values())}) AS valid"
    typed_rows = _with_conversions(staged, table).selectExpr(
        *_typed_columns(table), valid_expr
    )
    return typed_rows.withColumn("fingerprint", fingerprint(table.columns))


def _aggregate_by_key(
    staged: DataFrame, table: Table, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate by key: total count (`staged_rows`), valid count (`copies`) and `value_exprs` over the valid rows.

    `accepted` is true if the valid rows are identical, false if they conflict and null if there are
    none. Invalid rows are nulled out rather than filtered, for the reason given in `get_valid_rows`.
    """
    masked_exprs = (
        f"IF(valid, {sql}, NULL) AS {name}"
        for name, sql in {"fingerprint": "fingerprint", **value_exprs}.items()
    )
    return (
        _to_typed_rows(staged, table)
        .selectExpr(*table.key, *masked_exprs)
        .groupBy(*table.key)
        .agg(
            F.expr("min(fingerprint) = max(fingerprint) AS accepted"),
            F.expr("count(fingerprint) AS copies"),
            F.expr("count(*) AS staged_rows"),
            *(F.expr(f"max({name}) AS {name}") for name in value_exprs),
        )
    )
