"""Unique key, check and foreign key constraints, which Parquet tables do not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from fundloom.operators.joins import semi_join, skew_safe_join
from fundloom.runtime import materialize_with_stats


@dataclass(frozen=True)
class ForeignKey:
    """Requires every non-null value of `column` to exist in the `target` column of `table`."""

    column: str
    table: str
    target: str


@dataclass(frozen=True)
class Constraints:
    """A table's unique key, named SQL checks and foreign keys. As in SQL, a check that evaluates to null passes."""

    key: Sequence[str]
    checks: Mapping[str, str] = field(default_factory=dict)
    foreign_keys: Mapping[str, ForeignKey] = field(default_factory=dict)

    def offenders(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Return the rows that violate a constraint, listing the violations in the array `broken_rules`.

        Duplicate keys are reported as `duplicate_key`. A foreign key is checked only if its referenced
        table is in `tables`. `df` is scanned more than once, so pass a stored or checkpointed table.
        """
        key_counts = (
            _duplicate_key_candidates(df, self.key)
            .groupBy(*self.key)
            .agg(count("*").alias("_copies"))
        )
        joined = skew_safe_join(
            df, materialize_with_stats(key_counts.filter("_copies > 1")), self.key
        )
        violations = {"duplicate_key": isnotnull("_copies")}
        violations |= {
            rule: ~_passes_check(check) for rule, check in self.checks.items()
        }
        for rule, foreign_key in self.foreign_keys.items():
            if foreign_key.table in tables:
                parent_keys = (
                    _referenced_keys(foreign_key, tables)
                    .distinct()
                    .withColumn(f"_{rule}", lit(True))
                )
                joined = skew_safe_join(joined, parent_keys, [foreign_key.column])
                violations[rule] = isnotnull(foreign_key.column) & isnull(f"_{rule}")
        violated_rules = [
            when(is_violated, rule) for rule, is_violated in violations.items()
        ]
        return joined.filter(coalesce(*violated_rules).isNotNull()).select(
            *df.columns, array_compact(array(*violated_rules)).alias("broken_rules")
        )

    def admissible(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Filter to valid rows in a single pass, assuming unique keys and non-null foreign keys."""
        for check in self.checks.values():
            df = df.filter(_passes_check(check))
        for foreign_key in self.foreign_keys.values():
            if foreign_key.table in tables:
                df = semi_join(
                    df, _referenced_keys(foreign_key, tables), [foreign_key.column]
                )
        return df


def _duplicate_key_candidates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with a duplicate key.

    When a composite key ends in an integer column, such as a fund's date key, its values are packed
    into 64-bit masks before the shuffle. Only a mask with fewer set bits than rows can contain a duplicate.
    """
    *prefix_cols, last_col = key_cols
    if not prefix_cols or dict(df.dtypes)[last_col] != "int":
        return df
    bucketed = df.select(*key_cols, shiftright(last_col, 6).alias("_word"))
    masks = bucketed.groupBy(*prefix_cols, "_word").agg(
        expr(
            f"count(*) > zeroifnull(bit_count(bit_or(shiftleft(1L, {last_col} & 63)))) AS _crowded"
        )
    )
    return semi_join(
        bucketed,
        materialize_with_stats(masks.filter("_crowded")),
        [*prefix_cols, "_word"],
    )


def _passes_check(check: str) -> Column:
    return coalesce(expr(check), lit(True))


def _referenced_keys(
    foreign_key: ForeignKey, tables: Mapping[str, DataFrame]
) -> DataFrame:
    return tables[foreign_key.table].select(
        col(foreign_key.target).alias(foreign_key.column)
    )
