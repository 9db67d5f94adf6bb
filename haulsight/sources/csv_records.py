"""Read CSV records by their file's header into typed values, or say why they cannot be read.

Files of all sources, with missing, extra or reordered columns, go through one plan of fixed size:
each header becomes a layout of field positions, which is joined to the records of its file. The
required fields are typed into slots that the sources share, such as `bigint_0` and `string_2`.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions import csv_fields
from haulsight.functions.sql_text import literal
from haulsight.operators.joins import lookup_join, unsalted_join
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.session import materialise

FILE_KEY = ("delivery_id", "source")


class Notation(NamedTuple):
    """A sender's CSV format. Defaults to integer ids, yyyy-MM-dd dates and one record per line.

    With `text_dates`, dates are staged as raw strings, to be parsed once their format is known.
    """

    text_ids: bool = False
    date_format: str | None = None
    multi_line: bool = False
    text_dates: bool = False


DEFAULT_DIALECT = Notation()


class TargetColumn(NamedTuple):
    """The column into which a required field is parsed."""

    kind: str
    number: int

    def __str__(self) -> str:
        return f"{self.kind}_{self.number}"


def get_target_columns(dialect: Notation) -> dict[str, dict[str, TargetColumn]]:
    """Map each source's required fields to their target columns, in schema order."""
    targets = {source: {} for source in SOURCE_COLUMNS}
    for source, columns in SOURCE_COLUMNS.items():
        type_counts = Counter()
        for name, dtype in columns.items():
            as_text = (
                dialect.text_dates
                if dtype == "date"
                else dialect.text_ids and "_id" in name
            )
            dtype = "string" if as_text else dtype
            targets[source][name] = TargetColumn(dtype, type_counts[dtype])
            type_counts[dtype] += 1
    return targets


def find_header_records(records: DataFrame) -> DataFrame:
    """Return each file's first non-empty `line` as `header`, and its `line_no` as `header_no`."""
    first_line_no = F.expr("min(if(line != '', line_no, null)) as line_no")
    # Materialise so that Spark knows this side is small and avoids shuffling the records.
    files = materialise(records.groupBy(*FILE_KEY).agg(first_line_no))
    headers = unsalted_join(
        records.select(*FILE_KEY, "line_no", "line"),
        files,
        [*FILE_KEY, "line_no"],
        "inner",
    )
    all_files = headers.unionByName(
        files.filter("line_no is null"), allowMissingColumns=True
    )
    return all_files.toDF(*FILE_KEY, "header_no", "header")


def read_headers(files: DataFrame) -> DataFrame:
    """Parse each `header` into `names`, and add its source's `required` and `missing` columns.

    `names` is empty if the header is absent or has malformed quoting.
    """
    required = {
        source: f"array({', '.join(map(literal, columns))})"
        for source, columns in SOURCE_COLUMNS.items()
    }
    return files.selectExpr(
        "*",
        f"coalesce({csv_fields.split_fields('header')}, array()) as names",
        f"{_case_by_source_sql(required)} as required",
        "array_sort(array_except(required, names)) as missing",
    )


def build_layouts(headers: DataFrame, dialect: Notation = DEFAULT_DIALECT) -> DataFrame:
    """Add the record `width` and the target and extra field positions to `read_headers` output.

    An extra field's key is its name prefixed with its occurrence index, as in `0:note`. A first
    line with no required column name is probably a data row, so its fields are named by position.
    The exception is spreadsheet exports (`multi_line`), whose header names are always used.
    """
    positions: dict[TargetColumn, dict[str, str]] = {}
    for source, targets in get_target_columns(dialect).items():
        for name, col in targets.items():
            positions.setdefault(col, {})[source] = f"array_position(names, '{name}')"
    occurrence_index = "size(filter(slice(names, 1, i), name -> name = names[i]))"
    key = f"{occurrence_index} || ':' || names[i]"
    if not dialect.multi_line:
        key = f"if(arrays_overlap(names, required), {key}, '0:field_' || i)"
    is_extra = "not array_contains(required, name) or array_position(names, name) <= i"
    return headers.selectExpr(
        "*",
        "size(names) as width",
        *(
            f"int({_case_by_source_sql(exprs)} - 1) as {col}_at"
            for col, exprs in positions.items()
        ),
        f"array_compact(transform(names, (name, i) -> if({is_extra}, i, null))) as extras_at",
        f"transform(extras_at, i -> {key}) as extra_keys",
        f"transform(sequence(array_min(extras_at), array_max(extras_at)), i -> {key}) as run_keys",
    ).drop("names", "required")


def parse_records(
    records: DataFrame, passthrough: Sequence[str], dialect: Notation = DEFAULT_DIALECT
) -> DataFrame:
    """Parse each record (a `line` joined with its file's layout) into target columns and `extras`.

    The result also includes the `FILE_KEY` columns and the `passthrough` SQL expressions. A
    rejected record gets a `reason` and retains its `line`.
    """
    targets = sorted(
        {col for cols in get_target_columns(dialect).values() for col in cols.values()}
    )
    second_pass = [col for col in targets if col.kind in ("bigint", "boolean")]
    first_pass = [col for col in targets if col not in second_pass]

    def field_sql(col: TargetColumn) -> str:
        raw = f"get(texts, {col}_at)"
        return csv_fields.unescape_field(raw) if col.kind == "string" else raw

    def cast_sql(col: TargetColumn) -> str:
        return f"{csv_fields.cast_field(f'{col}_text', col.kind, dialect.date_format)} as {col}"

    def reason_sql(prior: str, cols: Sequence[TargetColumn]) -> str:
        failed = [
            f"{c} is null and {c}_text is not null" for c in cols if c.kind != "string"
        ]
        return f"coalesce({prior}, if({' or '.join(failed) or 'false'}, 'unreadable_value', null))"

    format_error = "if(texts is null, 'broken_quoting', if(size(texts) > width, 'too_many_fields', null))"
    # Slicing from the first extra field to the last avoids a lambda.
    extra_slice = "slice(texts, extras_at[0] + 1, size(run_keys))"
    extras = f"map_from_arrays(slice(run_keys, 1, size({extra_slice})), {extra_slice})"
    fields = (
        records.selectExpr("*", f"{csv_fields.extract_raw_fields('line')} as texts")
        .selectExpr("*", *(f"{field_sql(col)} as {col}_field" for col in targets))
        .selectExpr(
            "*",
            *(
                f"{csv_fields.nullify_missing(f'{c}_field')} as {c}_text"
                for c in targets
            ),
        )
        .selectExpr("*", *map(cast_sql, first_pass))
        .selectExpr(
            *FILE_KEY,
            *passthrough,
            "line",
            f"{reason_sql(format_error, first_pass)} as fault",
            f"if(size(extras_at) > 0, {extras}, null) as extras",
            *map(str, first_pass),
            *(f"{col}_text" for col in second_pass),
        )
    )
    return (
        # A generator starts a new codegen method; a single method would be too large to compile.
        fields.selectExpr("inline(array(struct(*)))")
        .selectExpr("*", *map(cast_sql, second_pass))
        # The generator blocks predicate pushdown, which would evaluate every cast again.
        .selectExpr(
            "*", f"explode(array({reason_sql('fault', second_pass)})) as reason"
        )
        .selectExpr(
            *fields.columns[: len(FILE_KEY) + len(passthrough)],
            *map(str, targets),
            "extras",
            "reason",
            "if(reason is null, null, line) as line",
        )
    )


def extract_rejects(
    parsed: DataFrame, layouts: DataFrame, dialect: Notation = DEFAULT_DIALECT
) -> DataFrame:
    """Return the rejects among parsed, numbered records, each with its first unparseable field."""

    def first_invalid_sql(targets: Mapping[str, TargetColumn]) -> str:
        when_clauses = (
            f"when {col} is null and {csv_fields.nullify_missing(f'get(texts, {col}_at)')} is not"
            f" null then array('{name}', texts[{col}_at])"
            for name, col in targets.items()
        )
        return f"case {' '.join(when_clauses)} end"

    bad_field = _case_by_source_sql(
        {
            source: first_invalid_sql(cols)
            for source, cols in get_target_columns(dialect).items()
        }
    )
    return (
        lookup_join(parsed.filter("reason is not null"), layouts, FILE_KEY)
        .selectExpr("*", f"{csv_fields.split_fields('line')} as texts")
        .selectExpr("*", f"if(reason = 'unreadable_value', {bad_field}, null) as bad")
        .selectExpr(
            "delivery_id",
            "source || '.csv' as file_name",
            "line_no",
            "line",
            "reason",
            "bad[0] as bad_column",
            "bad[1] as bad_value",
        )
    )


def _case_by_source_sql(exprs: Mapping[str, str]) -> str:
    cases = " ".join(f"when '{source}' then {expr}" for source, expr in exprs.items())
    return f"case source {cases} end"
