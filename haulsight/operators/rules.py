"""Declarative data quality rules, evaluated with as few scans as possible."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from haulsight.functions.sql_text import quote_identifier
from haulsight.operators.reshape import union_all
from haulsight.sources.tables import (
    DiscoveredTables,
    Sources,
    Unreadable,
    get_session,
    create_local_dataframe,
)


@dataclass(frozen=True)
class NotNull:
    """Each null or NaN is a violation."""

    table: str
    column: str


@dataclass(frozen=True)
class InRange:
    """Each value outside the inclusive bounds is a violation. Null and NaN pass."""

    table: str
    column: str
    low: float
    high: float


@dataclass(frozen=True)
class Unique:
    """The violation count is the row count minus the number of distinct non-null values."""

    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """Each row without a matching parent row is a violation. Null keys never match."""

    table: str
    column: str
    parent_table: str
    parent_column: str


Rule = NotNull | InRange | Unique | ForeignKey


class InvalidRuleError(ValueError):
    """Raised when a rule cannot be applied to the given tables."""


def evaluate_rules(tables: DiscoveredTables, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule, in one partition: `rule_no` from 1, `violations`, `table_rows`, `error`.

    A rule that cannot be evaluated gets an `error` and null counts, and the others still run.
    All null and range rules of a table share one scan. All rules about one key, its uniqueness
    and every reference to it, share one shuffle.
    """
    rules_by_table = defaultdict(dict)
    rules_by_key = defaultdict(dict)
    errors = []
    for rule_no, rule in enumerate(rules, start=1):
        try:
            _validate_rule(tables, rule)
        except InvalidRuleError as error:
            errors.append((rule_no, None, None, str(error)))
            continue
        match rule:
            case Unique(table, column) | ForeignKey(_, _, table, column):
                rules_by_key[table, column][rule_no] = rule
            case _:
                rules_by_table[rule.table][rule_no] = rule
    schema = "rule_no int, violations bigint, table_rows bigint, error string"
    results = [
        create_local_dataframe(get_session(tables), errors, schema),
        *(
            _check_values(tables, table, table_rules)
            for table, table_rules in rules_by_table.items()
        ),
        *(
            _check_key(tables, key, key_rules)
            for key, key_rules in rules_by_key.items()
        ),
    ]
    return union_all(results).repartition(1)


def _column_type(tables: DiscoveredTables, table: str, column: str) -> DataType:
    if table not in tables:
        raise InvalidRuleError(f"Unknown table {table}")
    if isinstance(tables[table], Unreadable):
        raise InvalidRuleError(f"Table {table} cannot be read: {tables[table].error}")
    if column not in tables[table].columns:
        raise InvalidRuleError(f"Table {table} has no column {column}")
    return tables[table].schema[column].dataType


def _validate_rule(tables: DiscoveredTables, rule: Rule) -> None:
    data_type = _column_type(tables, rule.table, rule.column)
    if isinstance(rule, InRange):
        if not isinstance(data_type, NumericType):
            raise InvalidRuleError(f"Column {rule.table}.{rule.column} is not numeric")
        if not all(isinstance(bound, int | float) for bound in (rule.low, rule.high)):
            raise InvalidRuleError(
                f"The bounds {rule.low!r} and {rule.high!r} are not both numbers"
            )
    if isinstance(rule, ForeignKey):
        parent_type = _column_type(tables, rule.parent_table, rule.parent_column)
        if data_type != parent_type and not all(
            isinstance(t, NumericType) for t in (data_type, parent_type)
        ):
            raise InvalidRuleError(
                f"A {data_type.typeName()} cannot refer to a {parent_type.typeName()}"
            )


def _nan_to_null_sql(tables: Sources, table: str, column: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    is_floating_point = _column_type(tables, table, column).typeName() in (
        "float",
        "double",
    )
    return (
        f"nanvl({quote_identifier(column)}, null)"
        if is_floating_point
        else quote_identifier(column)
    )


def _check_values(
    tables: Sources, table: str, rules: Mapping[int, NotNull | InRange]
) -> DataFrame:
    count_exprs = {}
    for rule_no, rule in rules.items():
        predicate = "is null"
        if isinstance(rule, InRange):
            predicate = f"not between double('{rule.low}') and double('{rule.high}')"
        count_exprs[rule_no] = (
            f"count_if({_nan_to_null_sql(tables, table, rule.column)} {predicate})",
            "count(*)",
        )
    return _aggregate_rule_counts(tables[table], count_exprs)


def _check_key(
    tables: Sources, key: tuple[str, str], rules: Mapping[int, Unique | ForeignKey]
) -> DataFrame:
    """Evaluate the uniqueness and foreign key rules on one key.

    Rows are counted per value in the key column (`rows_0`) and in each referencing column. This
    needs no join, and partial aggregation collapses hot keys before the shuffle.
    """
    columns = list(
        dict.fromkeys([key, *((rule.table, rule.column) for rule in rules.values())])
    )
    values = union_all(
        tables[table].selectExpr(
            f"{_nan_to_null_sql(tables, table, column)} as value", f"{side} as side"
        )
        for side, (table, column) in enumerate(columns)
    )
    value_counts = values.groupBy("value").agg(
        *(
            F.expr(f"count_if(side = {side}) as rows_{side}")
            for side in range(len(columns))
        )
    )
    count_exprs = {}
    for rule_no, rule in rules.items():
        count_column = f"rows_{columns.index((rule.table, rule.column))}"
        allowed_count = 1 if isinstance(rule, Unique) else count_column
        violations_expr = (
            f"{count_column} - if(value is not null and rows_0 > 0, {allowed_count}, 0)"
        )
        count_exprs[rule_no] = (
            f"coalesce(sum({violations_expr}), 0)",
            f"coalesce(sum({count_column}), 0)",
        )
    return _aggregate_rule_counts(value_counts, count_exprs)


def _aggregate_rule_counts(
    df: DataFrame, count_exprs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    result_structs = ", ".join(
        f"struct({rule_no} as rule_no, {violations} as violations, {total} as table_rows)"
        for rule_no, (violations, total) in count_exprs.items()
    )
    aggregated = df.selectExpr(f"array({result_structs}) as results")
    return aggregated.selectExpr("inline(results)", "string(null) as error")
