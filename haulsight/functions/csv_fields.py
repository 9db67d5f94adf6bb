"""Spark SQL expressions for strict parsing of CSV lines and fields.

Spark's built-in CSV reader binds columns by position, silently repairs malformed quotes and
supports only one null token. All three are unsuitable for a load that must account for every line.
Each function takes a string-typed SQL expression and returns a SQL expression.
"""

from haulsight.functions.sql_text import literal

# Tokens that represent a missing value in spreadsheet and database exports.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

BYTE_ORDER_MARK = "\ufeff"

# Types for which a cast from string can fail, narrowest first.
INFERABLE_TYPES = ("bigint", "double", "date", "boolean")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
NUMBER_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
INTEGER_PATTERN = r"\A[+-]?+\d++(?:\.0*+)?+\z"
TRUE_PATTERN = r"(?i)\A(?:1|true)\z"
FALSE_PATTERN = r"(?i)\A(?:0|false)\z"
ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def extract_raw_fields(line: str) -> str:
    """Split an RFC 4180 record into fields without outer quotes; null if quoting is malformed."""
    return f"""case
        when not contains({line}, '"') then split({line}, ',', -1)
        when {line} rlike r'{RECORD_PATTERN}' then regexp_extract_all({line} || ',', r'{FIELD_CONTENT_PATTERN}', 1)
    end"""


def unescape_field(field: str) -> str:
    """Unescape the doubled quotes in a field from `extract_raw_fields`."""
    return f"""replace({field}, '""', '"')"""


def split_fields(line: str) -> str:
    """Extract and unescape all fields. This runs without codegen, so avoid it on every line."""
    return f"transform({extract_raw_fields(line)}, field -> {unescape_field('field')})"


def nullify_missing(field: str) -> str:
    """Replace any of the `NULL_TOKENS` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"if({field} in ({tokens}), null, {field})"


def cast_field(field: str, data_type: str, date_format: str | None = None) -> str:
    """Cast a field to the Spark type `data_type`, returning null for invalid values.

    Dates are parsed as yyyy-MM-dd, unless `date_format` gives another Spark datetime pattern.
    """
    if data_type == "date" and date_format:
        return f"try_to_date({field}, {literal(date_format)})"
    return {
        "string": field,
        "double": f"if({field} rlike r'{NUMBER_PATTERN}', try_cast({field} as double), null)",
        "bigint": _parse_integer(field),
        "date": f"if({field} rlike r'{ISO_DATE_PATTERN}', try_cast({field} as date), null)",
        "boolean": f"""case
            when {field} rlike r'{TRUE_PATTERN}' then true
            when {field} rlike r'{FALSE_PATTERN}' then false
        end""",
    }[data_type]


def infer_type(field: str) -> str:
    """Aggregate to the first of `INFERABLE_TYPES` that fits all non-null values, else 'string'."""
    cases = " ".join(
        f"when count({cast_field(field, data_type)}) = count({field}) then '{data_type}'"
        for data_type in INFERABLE_TYPES
    )
    return f"case when count({field}) = 0 then 'string' {cases} else 'string' end"


def _parse_integer(field: str) -> str:
    """Parse integers such as 25, 25.0 or 2.5e1, avoiding double precision loss on long ids."""
    mantissa = rf"regexp_extract({field}, r'[\d.]+', 0)"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({field}, r'[eE](.+)', 1) as double), 0)"
    )
    integer_digits = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    required_digits = f"length(trim(trailing '0' from replace({mantissa}, '.')))"
    return f"""case
        when {field} rlike r'{INTEGER_PATTERN}'
            then try_cast(substring_index({field}, '.', 1) as bigint)
        when {field} not rlike r'{NUMBER_PATTERN}' then null
        when {required_digits} = 0 then 0
        when {required_digits} <= {integer_digits}
            then try_cast(try_cast({field} as decimal(19, 0)) as bigint)
    end"""
