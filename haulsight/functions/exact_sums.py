"""Sums of doubles that support exact retraction of any term.

In floating point, adding 1e20 to a total and then subtracting it loses the smaller terms. To avoid
this, each value is split into a `magnitude` and decimal `digits`. Digits are summed exactly per
magnitude, and the partial sums are combined only when the total is read.
"""

RADIX = "1e8"
MIN_MAGNITUDE = -37
# Above the magnitude of any finite double. +inf and -inf use separate ones so they never cancel.
NON_FINITE_MAGNITUDE = 100

TOTAL_SQL = (
    f"coalesce(sum(if(digits = 0, 0, double(digits) * pow({RADIX}, magnitude))), 0)"
)


def split_sql(value: str, sign: str = "1") -> tuple[str, str]:
    """Return SQL for the `magnitude` and `digits` columns; a `sign` of -1 retracts the value."""
    value = f"coalesce({value}, 0)"
    is_infinite = f"abs({value}) = double('inf')"
    magnitude = (
        f"greatest(coalesce(floor(log({RADIX}, abs({value}))), 0), {MIN_MAGNITUDE})"
    )
    digits = f"if({is_infinite}, signum({value}), {value} / pow({RADIX}, {magnitude}))"
    return (
        f"int(if({is_infinite}, {NON_FINITE_MAGNITUDE} + signum({value}), {magnitude})) as magnitude",
        f"cast({sign} * {digits} as decimal(38, 17)) as digits",
    )
