"""Assemble multi-line CSV records without reading a whole file in a single task.

A line starts inside a quoted field if and only if an odd number of quotes precede it in its file.
This running count is computed within each split and offset by the totals of the preceding splits.
Only lines that belong to multi-line records are then regrouped.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.functions import csv_fields
from haulsight.operators.joins import anti_join, semi_join, lookup_join
from haulsight.session import materialise
from haulsight.sources.raw_folder import PRECEDING_SPLITS_WINDOW, SPLIT_KEY


class AssembledRecords(NamedTuple):
    """Records of valid files (`whole`) and lines of malformed files (`broken`), by `line_no`."""

    whole: DataFrame
    broken: DataFrame


def assemble_records(lines: DataFrame) -> AssembledRecords:
    """Group lines from `scan_lines` into records, each terminated by an unquoted line feed.

    One misplaced quote makes record boundaries ambiguous, so the entire file goes to `broken`.
    """
    tagged = materialise(_assign_record_spans(lines))
    status = tagged.groupBy("file").agg(
        F.expr("any(faulty) or count_if(odd) % 2 = 1 as broken")
    )
    malformed_files = materialise(status.filter("broken").select("file"))
    valid = anti_join(tagged, malformed_files, "file")
    concat_sql = r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n') as line"
    multiline = valid.filter("span is not null").groupBy("file", "span")
    multiline = multiline.agg(F.expr("min(line_no) as line_no"), F.expr(concat_sql))
    columns = ("file", "line_no", "line")
    return AssembledRecords(
        materialise(
            valid.filter("span is null")
            .select(*columns)
            .union(multiline.select(*columns))
        ),
        semi_join(tagged, malformed_files, "file").select(*columns),
    )


def _assign_record_spans(lines: DataFrame) -> DataFrame:
    """Add line numbers, a `span` id per multi-line record, and a `faulty` flag for bad quoting."""
    quote_count = """octet_length(line) - octet_length(replace(line, '"'))"""
    lines = lines.selectExpr("*", f"({quote_count}) % 2 = 1 as odd")
    splits = lines.groupBy(*SPLIT_KEY).agg(
        F.expr("count(*) as lines"), F.expr("count_if(odd) as odds")
    )
    splits = splits.selectExpr(
        *SPLIT_KEY,
        *(
            f"coalesce(sum({name}) {PRECEDING_SPLITS_WINDOW}, 0) as {name}"
            for name in ("lines", "odds")
        ),
    )
    split_window = f"over (partition by {', '.join(SPLIT_KEY)} order by row)"
    # Add a quote at each end that is inside a quoted field, so the line can be validated alone.
    balanced_line = (
        """if(odds_before % 2 = 1, '"', '') || line || if(goes_on, '"', '')"""
    )
    return (
        lookup_join(lines, materialise(splits), SPLIT_KEY, "inner")
        .selectExpr(
            "*",
            f"lines + row_number() {split_window} as line_no",
            f"odds + count_if(odd) {split_window} - int(odd) as odds_before",
        )
        .selectExpr("*", "(odds_before + int(odd)) % 2 = 1 as goes_on")
        .selectExpr(
            "file",
            "line_no",
            "odd",
            f"{balanced_line} not rlike r'{csv_fields.RECORD_PATTERN}' as faulty",
            "if(odd or goes_on, odds_before div 2, null) as span",
            "if(goes_on, raw_line, line) as line",
        )
    )
