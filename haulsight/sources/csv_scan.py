"""Read CSV files other than the five sources, whose schemas are not known in advance."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from haulsight.functions import csv_fields
from haulsight.functions.sql_text import literal, quote_identifier


def scan_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    *,
    date_format: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a file, folder or glob of CSV files with identical headers into a typed DataFrame.

    `types` maps column names to types. Other columns are inferred as the narrowest type that fits
    all their values, which costs an extra pass. A value that cannot be cast fails the job and is
    never dropped. `multi_line` allows line breaks within quotes, but makes files unsplittable.
    """
    raw = spark.read.csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    exprs = {
        name: csv_fields.nullify_missing(quote_identifier(name)) for name in raw.columns
    }
    dtypes = dict(types or {})
    if untyped := [name for name in exprs if name not in dtypes]:
        inferred = raw.selectExpr(
            *(csv_fields.infer_type(exprs[name]) for name in untyped)
        )
        dtypes.update(zip(untyped, inferred.first(), strict=True))

    def strict_cast_sql(name: str, expr: str) -> str:
        value = csv_fields.cast_field(
            expr, dtypes[name], None if name in untyped else date_format
        )
        error_message = literal(
            f"Column {name} holds a value that is no {dtypes[name]}: "
        )
        checked = f"coalesce({value}, raise_error({error_message} || {expr}))"
        return f"if({expr} is null, null, {checked}) as {quote_identifier(name)}"

    return raw.selectExpr(
        *(strict_cast_sql(name, expr) for name, expr in exprs.items())
    )
