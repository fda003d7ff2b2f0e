"""Declarative data tests: row rules, unique keys and relationships.

Tests are batched by type. Rules on the same table share a scan, and all uniqueness tests share one
shuffle of 8-byte hashes. Values are aggregated before joining, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.functions.text import quoted, quoted_list
from keelstar.operators.frames import aggregate, derive, union_by_name
from keelstar.operators.periods import join_to_spine
from keelstar.operators.sizing import choose_join_strategy
from keelstar.runtime import materialize

TableReader = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Rule:
    """Row-level test. Each row where the SQL condition is false is a failure, reported by its ``column`` value."""

    name: str
    table: str
    column: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """Uniqueness test. Each duplicated combination of values among the rows matching ``where`` is a failure."""

    name: str
    table: str
    columns: tuple[str, ...]
    where: str = "true"


@dataclass(frozen=True)
class Parent:
    """The column referenced by a relationship, restricted to the rows matching ``where``."""

    table: str
    column: str
    where: str = "true"


@dataclass(frozen=True)
class Relationship:
    """Referential integrity test. Each row whose value is missing from the parent is a failure."""

    name: str
    table: str
    column: str
    parent: Parent


DataTest = Rule | Unique | Relationship


def not_null(table: str, column: str) -> Rule:
    """Build a test that the column contains no nulls."""
    return Rule(
        _build_test_name("not_null", table, column),
        table,
        column,
        f"{column} IS NOT NULL",
    )


def max_length(table: str, column: str, max_chars: int) -> Rule:
    """Build a test that no value in the column is longer than ``max_chars``."""
    return Rule(
        _build_test_name("max_length", table, column),
        table,
        column,
        f"length({column}) <= {max_chars:d}",
    )


def unique(table: str, *columns: str) -> Unique:
    """Build a test that the columns form a unique key. Rows with a null in any of them are ignored."""
    return Unique(_build_test_name("unique", table, *columns), table, columns)


def relationship(table: str, column: str, parent: Parent) -> Relationship:
    """Build a test that every value in the column exists in the parent. Nulls are ignored."""
    return Relationship(
        _build_test_name("relationships", table, column), table, column, parent
    )


def find_failing_values(
    tests: Sequence[DataTest], read_table: TableReader
) -> DataFrame:
    """Return one row per test and failing value: ``test_name``, ``value``, ``row_count`` and ``failures``."""
    read_table = cache(read_table)
    columns = ["'' AS test_name", "'' AS value", "0L AS row_count", "0L AS failures"]
    return union_by_name(
        [
            read_table(tests[0].table).where("false").selectExpr(*columns),
            *_find_rule_violations(
                [test for test in tests if isinstance(test, Rule)], read_table
            ),
            *_find_duplicate_values(
                [test for test in tests if isinstance(test, Unique)], read_table
            ),
            *(
                _find_orphaned_values(test, read_table)
                for test in tests
                if isinstance(test, Relationship)
            ),
        ]
    )


def run_tests(tests: Sequence[DataTest], read_table: TableReader) -> DataFrame:
    """Run the tests and return one row per test name with ``failures``, ``failed_values`` and ``passed``."""
    failing_values = find_failing_values(tests, read_table)
    failure_counts = aggregate(
        failing_values,
        ["test_name"],
        failures="sum(failures)",
        failed_values="count(*)",
    )
    names = quoted_list(dict.fromkeys(test.name for test in tests))
    all_tests = failing_values.sparkSession.sql(
        f"SELECT explode(array({names})) AS test_name"
    )
    return join_to_spine(all_tests, failure_counts, ["test_name"]).selectExpr(
        "*", "failures = 0 AS passed"
    )


def _find_rule_violations(
    rules: Sequence[Rule], read_table: TableReader
) -> Iterator[DataFrame]:
    def find_table_violations(table: str) -> DataFrame:
        table_rules = [rule for rule in rules if rule.table == table]
        stack_args = ", ".join(
            f"{quoted(rule.name)}, string({rule.column}), {rule.condition}"
            for rule in table_rules
        )
        invalid_df = read_table(table).where(
            " OR ".join(f"NOT ({rule.condition})" for rule in table_rules)
        )
        return invalid_df.selectExpr(
            f"stack({len(table_rules)}, {stack_args}) AS (test_name, value, holds)"
        ).where("NOT holds")

    if rules:
        violations = union_by_name(
            map(find_table_violations, dict.fromkeys(rule.table for rule in rules))
        )
        yield aggregate(
            violations,
            ["test_name", "value"],
            row_count="count(*)",
            failures="count(*)",
        )


def _find_duplicate_values(
    tests: Sequence[Unique], read_table: TableReader
) -> Iterator[DataFrame]:
    """Find duplicates. Equal values have equal hashes, so only rows that share a hash need a full comparison."""

    def read_hashed_keys(test: Unique) -> DataFrame:
        df = read_table(test.table).where(test.where).select(*test.columns).dropna()
        return derive(df, fingerprint=f"xxhash64({', '.join(test.columns)})")

    if not tests:
        return
    hashes = union_by_name(
        read_hashed_keys(test).selectExpr(f"{index} AS test", "fingerprint")
        for index, test in enumerate(tests)
    )
    duplicate_hashes = materialize(
        aggregate(hashes, hashes.columns, copies="count(*)").where("copies > 1"),
        "repeats",
    )
    for (index,) in duplicate_hashes.select("test").distinct().collect():
        test, candidate_hashes = tests[index], duplicate_hashes.where(
            f"test = {index}"
        ).select("fingerprint")
        df = read_hashed_keys(test)
        if choose_join_strategy(candidate_hashes) == "broadcast":
            df = df.join(F.broadcast(candidate_hashes), "fingerprint", "left_semi")
        counts = aggregate(df, test.columns, row_count="count(*)")
        yield counts.where("row_count > 1").selectExpr(
            f"{quoted(test.name)} AS test_name",
            f"concat_ws(', ', {', '.join(f'string({column})' for column in test.columns)}) AS value",
            "row_count",
            "1L AS failures",
        )


def _find_orphaned_values(test: Relationship, read_table: TableReader) -> DataFrame:
    child_values = (
        read_table(test.table)
        .selectExpr(f"{test.column} AS value")
        .where("value IS NOT NULL")
    )
    parent_values = (
        read_table(test.parent.table)
        .where(test.parent.where)
        .selectExpr(f"{test.parent.column} AS value")
    )
    orphans = aggregate(child_values, ["value"], row_count="count(*)").join(
        parent_values, "value", "left_anti"
    )
    return orphans.selectExpr(
        f"{quoted(test.name)} AS test_name",
        "string(value) AS value",
        "row_count",
        "row_count AS failures",
    )


def _build_test_name(test_type: str, table: str, *columns: str) -> str:
    return f"{test_type}:{table.removeprefix('mart/')}.{'+'.join(columns)}"
