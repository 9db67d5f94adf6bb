"""Load delivered CSV files into typed records per source, rejected records and per-file counts.

Each file is opened to read its header, then scanned and parsed once. Accepted lines are never
shuffled; only rejected lines, which need a line number, are joined to the per-split line counts.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.functions import csv_fields
from haulsight.functions.sql_text import literal
from haulsight.operators.joins import lookup_join
from haulsight.schemas import SOURCE_COLUMNS
from haulsight.session import materialise
from haulsight.sources.csv_multiline import assemble_records
from haulsight.sources.csv_records import (
    FILE_KEY,
    DEFAULT_DIALECT,
    Notation,
    extract_rejects,
    find_header_records,
    build_layouts,
    parse_records,
    read_headers,
    get_target_columns,
)
from haulsight.sources.raw_folder import (
    PRECEDING_SPLITS_WINDOW,
    SPLIT_KEY,
    first_lines,
    scan_lines,
    with_identity,
)

MAX_EXTRA_COLUMNS = 5000
LINE_TYPE_SQL = (
    "case line when '' then 'blank' when header then 'header' else 'data' end as looks"
)


@dataclass(frozen=True)
class LoadResult:
    """The `parsed` data records and header `layouts` of a set of CSV files.

    For each source, `extras` maps extra field keys to their staging column names.
    """

    parsed: DataFrame
    layouts: DataFrame
    extras: Mapping[str, Mapping[str, str]]
    notation: Notation

    def records(self, source: str) -> DataFrame:
        """Return a source's accepted records with `delivery_id` and the required and extra columns.

        The first extra column with each name stores its original name in the `header` metadata key.
        """
        target_columns = get_target_columns(self.notation)[source]
        columns = [
            F.expr(f"{target} as {name}") for name, target in target_columns.items()
        ]
        for key, column in self.extras[source].items():
            occurrence, _, name = key.partition(":")
            value = F.expr(
                csv_fields.nullify_missing(
                    csv_fields.unescape_field(f"extras[{literal(key)}]")
                )
            )
            columns.append(
                value.alias(
                    column, metadata={"header": name} if occurrence == "0" else {}
                )
            )
        accepted_df = self.parsed.filter(f"source = '{source}' and reason is null")
        return accepted_df.select("delivery_id", *columns)

    def rejects(self) -> DataFrame:
        """Return rejected records and all lines of failed files, with their location and reason."""
        return extract_rejects(self.parsed, self.layouts, self.notation)

    def files(self) -> DataFrame:
        """Return `column_count`, `missing` columns, `rows_ingested` and `rows_rejected` per file.

        A file that could not be split into records is marked as `failed` and has no counts.
        """
        counts_df = self.parsed.groupBy(*FILE_KEY).agg(
            F.expr("count_if(reason is null) as rows_ingested"),
            F.expr("count(reason) as rejects"),
        )
        return self.layouts.join(counts_df, list(FILE_KEY), "full").selectExpr(
            *FILE_KEY,
            "width is null as failed",
            "bigint(width) as column_count",
            "missing",
            "rows_ingested",
            "if(failed, 0, rejects) as rows_rejected",
        )

    def header_columns(self, source: str) -> list[str]:
        """Return the `records` columns present in the source's single file, in header order."""
        layout = self.layouts.filter(f"source = '{source}'").first()
        if layout is None:
            return []
        names_by_position = {
            layout[f"{target}_at"]: name
            for name, target in get_target_columns(self.notation)[source].items()
        }
        names_by_position.update(
            zip(layout.extras_at, map(self.extras[source].get, layout.extra_keys))
        )
        return [names_by_position[position] for position in range(layout.width)]


def load_files(
    spark: SparkSession, paths: Sequence[str], notation: Notation = DEFAULT_DIALECT
) -> LoadResult:
    """Parse raw CSV files from any of the five sources, using each file's own header."""
    parse = _parse_multi_line if notation.multi_line else _parse_line_by_line
    parsed_df, layouts_df = parse(spark, paths, notation)
    return LoadResult(parsed_df, layouts_df, _name_extras(layouts_df), notation)


def _parse_line_by_line(
    spark: SparkSession, paths: Sequence[str], notation: Notation
) -> tuple[DataFrame, DataFrame]:
    headers_df = read_headers(with_identity(first_lines(spark, paths)))
    layouts_df = materialise(build_layouts(headers_df, notation))
    lines_df = lookup_join(scan_lines(spark, paths), layouts_df, "file", "inner")
    parsed_df = materialise(
        parse_records(lines_df, [*SPLIT_KEY, "row", LINE_TYPE_SQL], notation)
    )
    is_valid = "looks = 'data' and reason is null"
    numbered_df = _number_data_lines(
        parsed_df.filter(f"looks != 'blank' and not ({is_valid})"), parsed_df
    )
    return (
        parsed_df.filter(is_valid).unionByName(
            materialise(numbered_df), allowMissingColumns=True
        ),
        layouts_df,
    )


def _parse_multi_line(
    spark: SparkSession, paths: Sequence[str], notation: Notation
) -> tuple[DataFrame, DataFrame]:
    assembled_df, malformed_df = map(
        with_identity, assemble_records(scan_lines(spark, paths))
    )
    layouts_df = materialise(
        build_layouts(read_headers(find_header_records(assembled_df)), notation)
    )
    records_df = lookup_join(
        assembled_df, layouts_df, FILE_KEY, "inner", condition="line_no > header_no"
    )
    parsed_df = parse_records(records_df.filter("line != ''"), ["line_no"], notation)
    failed_df = malformed_df.selectExpr(
        *FILE_KEY, "line_no", "line", "'broken_file' as reason"
    )
    return (
        materialise(parsed_df.unionByName(failed_df, allowMissingColumns=True)),
        layouts_df,
    )


def _number_data_lines(subset_df: DataFrame, all_lines_df: DataFrame) -> DataFrame:
    """Add `line_no` to `subset_df` and drop each file's first header, keeping repeated headers."""
    splits_df = (
        all_lines_df.groupBy(*SPLIT_KEY)
        .agg(
            F.expr("count(*) as lines"),
            F.expr("min(row) as first_row"),
            F.expr("min(if(looks = 'header', row, null)) as alike"),
        )
        .selectExpr(
            *SPLIT_KEY,
            f"coalesce(sum(lines) {PRECEDING_SPLITS_WINDOW}, 0) - first_row as shift",
            f"if(count(alike) {PRECEDING_SPLITS_WINDOW} = 0, alike, null) as header_row",
        )
    )
    data_df = lookup_join(
        subset_df, splits_df, SPLIT_KEY, "inner", condition="not row <=> header_row"
    )
    return data_df.selectExpr(
        "* except (shift, header_row)", "row + shift + 1 as line_no"
    )


def _name_extras(layouts_df: DataFrame) -> dict[str, dict[str, str]]:
    """Give extra columns case-insensitively unique names that are valid in Spark and Parquet."""
    extra_keys_df = layouts_df.selectExpr("source", "explode(extra_keys)").distinct()
    extra_keys = sorted(extra_keys_df.take(MAX_EXTRA_COLUMNS + 1))
    if len(extra_keys) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_EXTRA_COLUMNS} different extra columns"
        )
    extras = {source: {} for source in SOURCE_COLUMNS}
    used_names = {
        source: {"delivery_id", *columns} for source, columns in SOURCE_COLUMNS.items()
    }
    for source, key in extra_keys:
        column = re.sub(r"\W", "_", key.partition(":")[2]) or "unnamed"
        while column.lower() in used_names[source]:
            column += "_extra"
        used_names[source].add(column.lower())
        extras[source][key] = column
    return extras
