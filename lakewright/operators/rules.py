"""Declarative row-level data quality rules, evaluated together in a single pass."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A SQL condition that each row must satisfy. A null result fails, and ``name`` is the failure reason."""

    name: str
    condition: str

    def failed(self) -> Column:
        """Return a non-null boolean column that is true for rows that fail the rule."""
        return F.expr(f"({self.condition}) IS NOT TRUE")


def required(name: str, column: str) -> Rule:
    """Require a non-null value."""
    return Rule(name, f"{column} IS NOT NULL")


def positive(name: str, column: str) -> Rule:
    """Require a value greater than zero."""
    return Rule(name, f"{column} > 0")


def non_negative(name: str, column: str) -> Rule:
    """Require a value greater than or equal to zero. Nulls pass."""
    return Rule(name, f"{column} IS NULL OR {column} >= 0")


def in_range(
    name: str,
    column: str,
    low: float | str,
    high: float | str,
    allow_null: bool = False,
) -> Rule:
    """Require a value between ``low`` and ``high``, inclusive. Each bound is a number or a column name."""
    condition = f"{column} >= {low} AND {column} <= {high}"
    return Rule(name, f"{column} IS NULL OR ({condition})" if allow_null else condition)


def before(name: str, earlier_column: str, later_column: str) -> Rule:
    """Require ``earlier_column`` to be strictly less than ``later_column``."""
    return Rule(name, f"{earlier_column} < {later_column}")


def capped(name: str, column: str, cap: str) -> Rule:
    """Require a value no greater than the ``cap`` column. Nulls in ``column`` pass."""
    return Rule(name, f"{column} IS NULL OR {column} <= {cap}")


def one_of(name: str, column: str, *values: str) -> Rule:
    """Require an exact match with one of ``values``, which must not contain single quotes. Nulls pass."""
    in_list = ", ".join(f"r'{value}'" for value in values)
    return Rule(name, f"{column} IS NULL OR {column} IN ({in_list})")


def matches_pattern(name: str, column: str, pattern: str) -> Rule:
    """Require a full match of the regex ``pattern``, which must not contain single quotes."""
    return Rule(name, rf"{column} RLIKE r'\A(?:{pattern})\z'")


class RuleSet:
    """A collection of uniquely named rules, applied in order."""

    def __init__(self, *rules: Rule):
        self._rules = rules
        self.names = [rule.name for rule in rules]
        if not rules or len(set(self.names)) < len(rules):
            raise ValueError(
                f"A rule set needs rules with distinct names, not {self.names}"
            )

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule. Uses a plain conjunction to allow predicate pushdown."""
        return df.filter(" AND ".join(f"({rule.condition})" for rule in self))

    def passed(self) -> Column:
        """Return a non-null boolean column that is true for rows that pass every rule."""
        return F.isnull(self.first_failure())

    def first_failure(self) -> Column:
        """Return the name of the first rule each row fails, or null if it passes all of them."""
        return F.coalesce(*(F.when(rule.failed(), rule.name) for rule in self))

    def failures(self) -> Column:
        """Return an array of the names of all rules each row fails."""
        return F.array_compact(
            F.array(*(F.when(rule.failed(), rule.name) for rule in self))
        )

    def drop_counts(self) -> dict[str, Column]:
        """Return ``dropped_<rule>`` aggregates that count each invalid row under the first rule it fails."""
        failure = self.first_failure()
        return {
            f"dropped_{name}": F.count(F.when(failure == name, 1))
            for name in self.names
        }
