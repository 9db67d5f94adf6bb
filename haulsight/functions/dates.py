"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONTH_COLUMNS = ("year", "month")
UNDATED = "undated"


def with_month(df: DataFrame, date_column: str = "trip_date") -> DataFrame:
    """Add `year` and `month` columns; both are null when the date is null."""
    return df.withColumns({"year": F.year(date_column), "month": F.month(date_column)})


def week_start(date_expr: str) -> Column:
    """Return the Monday on or before the SQL date or timestamp expression `date_expr`."""
    return F.expr(f"trunc(date({date_expr}), 'WEEK')")


def month_label() -> Column:
    """Format the `year` and `month` columns as yyyy-MM, or 'undated' if they are null."""
    return F.expr(
        f"coalesce(date_format(make_date(year, month, 1), 'yyyy-MM'), '{UNDATED}')"
    )
