"""Schema evolution: propagate extra columns from source files to the analytical table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions import csv_fields
from haulsight.functions.dates import MONTH_COLUMNS
from haulsight.functions.scores import RISK_COLUMNS
from haulsight.functions.sql_text import reserve_unique_name, quote_identifier
from haulsight.operators.reshape import grand_total
from haulsight.plans.analytical import ANALYTICAL_TABLE, build_analytical_rows
from haulsight.plans.spreadsheets import stage_archive, with_trip_times
from haulsight.plans.transform import FACTOR_TABLE
from haulsight.schemas import SOURCE_COLUMNS, staged_name
from haulsight.session import run_concurrently, temporary_steps
from haulsight.sources.tables import read_table, create_local_dataframe
from haulsight.sources.warehouse import Warehouse

CARRIED_SOURCES = ("trips", "drivers", "vehicles", "environment")
COMPUTED_COLUMNS = (*RISK_COLUMNS, "had_incident", *MONTH_COLUMNS)


class ExtraColumn(NamedTuple):
    """An extra column's source, CSV `header`, `staged` and `stored` names, and data type."""

    source: str
    header: str
    staged: str
    stored: str
    kind: str


def find_extras(warehouse: Warehouse) -> list[ExtraColumn]:
    """Find the staged tables' extra columns and infer the narrowest type that fits each one.

    Skip columns that are unnamed or collide with a computed column. Extra incident columns are
    also skipped, because the analytical table takes only the outcome from that source.
    """

    def infer_field_types(source: str) -> list[tuple]:
        staged = warehouse.read(staged_name(source))
        fields = [
            f
            for f in staged.schema
            if f.metadata.get("header", "") not in ("", *COMPUTED_COLUMNS)
        ]
        type_exprs = [
            csv_fields.infer_type(quote_identifier(field.name)) for field in fields
        ]
        return (
            list(zip(fields, staged.selectExpr(*type_exprs).first())) if fields else []
        )

    reserved_names = set(COMPUTED_COLUMNS).union(*SOURCE_COLUMNS.values())
    inferred_fields = run_concurrently(
        warehouse.spark, infer_field_types, CARRIED_SOURCES
    )
    return [
        ExtraColumn(
            source,
            field.metadata["header"],
            field.name,
            reserve_unique_name(field.name, reserved_names),
            data_type,
        )
        for source, fields in zip(CARRIED_SOURCES, inferred_fields)
        for field, data_type in fields
    ]


def transform_with_extras(warehouse: Warehouse) -> DataFrame:
    """Write the analytical and factor tables with the extra columns, and profile those columns.

    Extra columns named `risk_...` are treated as factors. Dates staged as strings are parsed with
    each delivery's inferred format and keep their time component.
    """
    extras = find_extras(warehouse)

    def prepare_source(source: str) -> DataFrame:
        # Use temporary aliases, since source column names may collide with those the joins use.
        cast_exprs = (
            f"{csv_fields.cast_field(quote_identifier(extra.staged), extra.kind)} as extra_{index}"
            for index, extra in enumerate(extras)
            if extra.source == source
        )
        df = warehouse.read(staged_name(source))
        df = df.selectExpr("delivery_id", *SOURCE_COLUMNS[source], *cast_exprs)
        if ("trip_date", "string") in df.dtypes:
            df = with_trip_times(df).withColumn("trip_date", F.col("trip_time"))
        return df.drop("delivery_id", "layout", "trip_time")

    with temporary_steps(warehouse.spark):
        df = build_analytical_rows(
            {name: prepare_source(name) for name in SOURCE_COLUMNS}, by_month=True
        )
        base_columns = [name for name in df.columns if not name.startswith("extra_")]
        aliased_extras = (
            F.col(f"extra_{index}").alias(x.stored) for index, x in enumerate(extras)
        )
        analytical = warehouse.replace(
            ANALYTICAL_TABLE,
            df.select(*base_columns, *aliased_extras),
            MONTH_COLUMNS,
            balanced=True,
        )
    warehouse.register(ANALYTICAL_TABLE, MONTH_COLUMNS)
    extra_factors = (
        quote_identifier(extra.stored)
        for extra in extras
        if extra.header.startswith("risk_")
    )
    warehouse.publish(
        FACTOR_TABLE, analytical.select(*RISK_COLUMNS, *extra_factors, "had_incident")
    )
    return describe_extras(warehouse, extras)


def describe_extras(warehouse: Warehouse, extras: Sequence[ExtraColumn]) -> DataFrame:
    """Compute counts and the mean of each extra column in the analytical table, in one scan."""
    analytical = warehouse.read(ANALYTICAL_TABLE)
    factor_columns = warehouse.schema(FACTOR_TABLE).names
    struct_exprs = ["struct(-1, string(null), double(null))"]
    for index, extra in enumerate(extras):
        is_numeric = extra.kind in ("bigint", "double")
        # Add zero to normalise -0.0 to 0.0; as strings they would count as distinct values.
        value_expr = (
            f"{quote_identifier(extra.stored)} + 0"
            if is_numeric
            else quote_identifier(extra.stored)
        )
        struct_exprs.append(
            f"struct({index}, string({value_expr}), double({value_expr if is_numeric else 'null'}))"
        )
    column_stats = (
        analytical.selectExpr(
            f"inline(array({', '.join(struct_exprs)})) as (number, text, amount)"
        )
        .groupBy("number")
        .agg(
            F.expr("count(text) as value_count"),
            F.expr("count(distinct text) as distinct_count"),
            F.expr("avg(amount) as mean_value"),
        )
    )
    column_metadata = create_local_dataframe(
        warehouse.spark,
        [
            (index, x.source, x.header, x.kind, x.stored in factor_columns)
            for index, x in enumerate(extras)
        ],
        "number int, source string, column_name string, column_type string, is_factor boolean",
    )
    return column_metadata.join(column_stats, "number", "left").select(
        "source",
        "column_name",
        "column_type",
        grand_total(analytical, "count(*)").alias("row_count"),
        *(
            F.expr(f"coalesce({name}, 0) as {name}")
            for name in ("value_count", "distinct_count")
        ),
        "mean_value",
        F.col("is_factor").alias("in_factor_table"),
    )


def carry_extra_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add extra spreadsheet columns, with inferred types, to the analytical and factor tables."""
    warehouse = Warehouse(spark, output_dir)
    stage_archive(warehouse, read_table(spark, data_dir, "spreadsheet_lines"))
    return transform_with_extras(warehouse)
