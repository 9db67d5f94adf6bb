"""Stage 2: run data quality checks on the five sources before they are joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.operators.rules import (
    InRange,
    NotNull,
    ForeignKey,
    Rule,
    Unique,
    evaluate_rules,
)
from haulsight.schemas import (
    FOREIGN_KEYS,
    SOURCE_COLUMNS,
    VALID_RANGES,
    primary_key,
    staged_name,
)
from haulsight.sources.tables import (
    READ_ERRORS,
    DiscoveredTables,
    check_readable,
    get_session,
    create_local_dataframe,
    discover_sources,
)
from haulsight.sources.warehouse import Warehouse

REPORT_TABLE = "validation_report"

# A trip may have several environment readings, so `environment` has no unique key.
SOURCE_RULES = (
    *(
        NotNull(table, column)
        for table, columns in SOURCE_COLUMNS.items()
        for column in columns
    ),
    *(
        Unique(table, primary_key(table))
        for table in SOURCE_COLUMNS
        if table != "environment"
    ),
    *(
        InRange(table, column, *bounds)
        for table, ranges in VALID_RANGES.items()
        for column, bounds in ranges.items()
    ),
    *(
        ForeignKey(child, column, parent, column)
        for child, column, parent in FOREIGN_KEYS
    ),
)

# The report's violation message for each rule type.
DETAIL_SQL = """case kind
    when 'NotNull' then violations || ' nulls found'
    when 'Unique' then violations || ' duplicates'
    when 'InRange' then format_number(violations, 0) || ' rows ('
        || format_number(100 * violations / table_rows, 1) || '%)'
    when 'RefersTo' then format_number(violations, 0) || ' orphan rows'
end"""


class ValidationFailed(RuntimeError):
    """Raised when validation checks fail in strict mode."""


def _check_names(rule: Rule) -> tuple[str, str]:
    """Return a rule's check name and the name to report if it cannot be evaluated."""
    table = staged_name(rule.table)
    column = f"{table}.{rule.column}"
    match rule:
        case NotNull():
            return f"{column}: null values", f"{column}: null check"
        case Unique():
            return f"{table}: duplicate {rule.column}s", f"{column}: duplicate check"
        case InRange():
            return (
                f"{column}: range [{rule.low}, {rule.high}]",
                f"{column}: range check",
            )
        case ForeignKey():
            parent = staged_name(rule.parent_table)
            return f"{column} → {parent}", f"{table} → {parent}"


def check_sources(sources: DiscoveredTables) -> DataFrame:
    """Run null, duplicate, range and foreign key checks; return `check`, `status` and `detail`.

    Each table gets one row per column with nulls, or a single passing row if it has none. A check
    on a missing or unreadable column fails with the error as its detail, without affecting others.
    """
    rule_metadata = create_local_dataframe(
        get_session(sources),
        [
            (rule_no, type(rule).__name__, staged_name(rule.table), *_check_names(rule))
            for rule_no, rule in enumerate(SOURCE_RULES, start=1)
        ],
        "rule_no int, kind string, table_name string, name string, error_name string",
    )
    # Failures sort first, so a table's first null check passes only if all of them do.
    is_first_expr = (
        "row_number() over (partition by kind, table_name order by passed, rule_no) = 1"
    )
    return (
        evaluate_rules(sources, SOURCE_RULES)
        .join(rule_metadata, "rule_no")
        .withColumn("passed", F.expr("violations <=> 0"))
        .withColumn("leads", F.expr(is_first_expr))
        .filter("kind != 'NotNull' or not passed or leads")
        .orderBy("rule_no")
        .selectExpr(
            "case when error is not null then error_name"
            " when kind = 'NotNull' and passed then table_name || ': no nulls'"
            " else name end as check",
            "if(passed, 'PASS', 'FAIL') as status",
            f"if(passed, '', coalesce(error, {DETAIL_SQL})) as detail",
        )
    )


def summarise_report(report: DataFrame) -> DataFrame:
    """Return one row with the pass and fail counts and whether it is safe to proceed."""
    return report.selectExpr(
        "count(*) as total_checks",
        "count_if(status = 'PASS') as passed",
        "count_if(status = 'FAIL') as failed",
        "count_if(status = 'FAIL') = 0 as safe_to_proceed",
    )


def validate(
    warehouse: Warehouse, sources: DiscoveredTables, strict: bool = False
) -> DataFrame:
    """Write and return the validation report. If `strict`, failed checks raise after the write.

    The checks share scans, so after a read error each table is tested individually and the checks
    are retried without the unreadable tables.
    """
    try:
        report = warehouse.publish(REPORT_TABLE, check_sources(sources))
    except READ_ERRORS:
        probed_sources = {
            name: check_readable(table) for name, table in sources.items()
        }
        report = warehouse.publish(REPORT_TABLE, check_sources(probed_sources))
    if strict and not (summary := summarise_report(report).first()).safe_to_proceed:
        raise ValidationFailed(
            f"{summary.failed} of {summary.total_checks} checks failed;"
            f" see {warehouse.path(REPORT_TABLE)}"
        )
    return report


def validate_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check full tables for nulls, duplicate keys, out-of-range values and orphaned foreign keys."""
    return validate(Warehouse(spark, output_dir), discover_sources(spark, data_dir))


def validation_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the sources and return a one-row summary of whether it is safe to proceed."""
    sources = discover_sources(spark, data_dir)
    return summarise_report(validate(Warehouse(spark, output_dir), sources, strict))
