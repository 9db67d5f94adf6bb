"""Detect and redact credentials using only built-in Spark functions.

Strong patterns are reported on their own. Weak patterns, such as a username, a host or a
random-looking token, also occur in ordinary text, so they are reported only when a complementary
match is nearby in the same scope. A scope is a paragraph or a `[section]` of a configuration file.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulsight.llm.corpus import (
    ROW_KEY_COLUMNS,
    row_join_condition,
    join_on_row_keys,
    select_keyed_texts,
    read_corpus,
    replace_spans,
    materialize,
    with_text,
)

MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


class CredentialPattern(NamedTuple):
    """A regex for one credential component. `group` must match at least `min_length` characters."""

    kind: str
    role: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
STRONG_PATTERNS = (
    CredentialPattern(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=1,
        min_length=6,
    ),
    CredentialPattern("access", "identifier", r"AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", "secret", r"[0-9a-f]{24,}"),
)
WEAK_PATTERNS = (
    # A long token that mixes lowercase letters, uppercase letters and digits.
    CredentialPattern(
        "random",
        "secret",
        r"(?<![\w+/.-])(?=[\w+/-]{20})(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])(?=[\w+/-]*\d)[\w+/-]+=*",
    ),
    CredentialPattern(
        "passphrase",
        "secret",
        rf"(?<![A-Za-z])(?i:pwd|pass|pin|key){ASSIGNMENT_PATTERN}[^\s\"',;]{{4,}}",
    ),
    CredentialPattern(
        "login",
        "identifier",
        r"(?<![A-Za-z])(?i:user(?:_?name)?|uid|login|(?:account|client|app|key)_?id)"
        rf"{ASSIGNMENT_PATTERN}[\w.@-]{{2,}}",
    ),
    CredentialPattern(
        "endpoint",
        "endpoint",
        r"(?<![A-Za-z])(?:[a-z]{2,12}://[^\s\"'<>]+"
        rf"|(?i:host(?:name)?|server|endpoint){ASSIGNMENT_PATTERN}[\w-]+\.[\w.:-]+)",
    ),
)
SCOPE_BREAK = CredentialPattern(
    "break", "break", r"\n[ \t\r]*+(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n)"
)
ALL_PATTERNS = (*STRONG_PATTERNS, *WEAK_PATTERNS, SCOPE_BREAK)

STRONG_FINDINGS_SQL = r"""
WITH kinds(kind_order, kind, pattern, grp, shortest) AS (VALUES
    (0, 'assign',
        '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2, 6),
    (1, 'access', '(AKIA)([A-Z0-9]+)', 0, 20),
    (2, 'hex', '([0-9a-f])([0-9a-f]{23,})', 0, 24)
), texts AS (
    SELECT doc_id, kinds.*, if(kind <> 'assign', text,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text
    FROM documents, kinds
), matches AS (
    SELECT doc_id, kind_order, kind, grp, shortest,
        generate_subscripts(regexp_extract_all(text, pattern), 1) AS nth,
        unnest(regexp_extract_all(text, pattern)) AS found,
        unnest(regexp_extract_all(text, pattern, 2)) AS assigned,
        unnest(regexp_split_to_array(text, pattern)) AS gap
    FROM texts
), spans AS (
    SELECT *, sum(length(gap || found)) OVER (PARTITION BY doc_id, kind ORDER BY nth) AS stop,
        stop - length(found) AS start
    FROM matches QUALIFY length(CASE grp WHEN 2 THEN assigned ELSE found END) >= shortest
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access, count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ','
        ORDER BY start, kind_order), '')) AS base_sha256
FROM documents LEFT JOIN spans USING (doc_id) GROUP BY doc_id
"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong finding counts by kind, their digest, and all its spans."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in STRONG_PATTERNS
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span["strong"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def find_secrets(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Return `doc_id` and the detected credential `spans` for each row of `docs`.

    A span has a `start` and an exclusive `end` in code points, a `kind`, and is `strong`, `linked`
    or both. Spans are sorted by start, then in `ALL_PATTERNS` order. A secret and an identifier or
    endpoint are both marked as linked if they share a scope and are at most `reach` characters apart.

    Null and empty texts have no spans. Duplicate rows produce duplicate results, and rows with a
    shared or null id are each evaluated on their own text.
    """
    joined = join_on_row_keys(
        select_keyed_texts(docs).drop("text"),
        _collect_spans_by_row(_select_findings(docs, reach)),
    )
    return joined.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, reach: int = MAX_LINK_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace the spans reported by `find_secrets` with one `placeholder` per merged span.

    All rows and columns are preserved, and null text stays null.
    """
    merged_spans = materialize(_merge_spans_by_row(_select_findings(docs, reach)))
    joined = docs.join(merged_spans, row_join_condition(docs, merged_spans), "left")
    redacted = with_text(
        joined, replace_spans(docs["text"], merged_spans["spans"], placeholder)
    )
    return redacted.drop(*(merged_spans[name] for name in merged_spans.columns))


def _extract_matches(part: CredentialPattern) -> Column:
    """Return a struct per match with its `length`, the preceding `gap` length and a `valid` flag."""
    text, pattern = F.col("text"), F.lit(part.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    segments = F.arrays_zip(
        F.slice(F.split(text, pattern), 1, F.size(matches)).alias("gap"),
        matches.alias("found"),
        F.regexp_extract_all(text, pattern, part.group).alias("tested"),
    )
    return F.transform(
        segments,
        lambda segment, index: F.struct(
            F.lit(ALL_PATTERNS.index(part)).alias("kind_order"),
            F.lit(part.kind).alias("kind"),
            F.lit(part.role).alias("role"),
            index.alias("nth"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["found"]).alias("length"),
            (F.length(segment["tested"]) >= part.min_length).alias("valid"),
        ),
    )


def _find_candidates(docs: DataFrame) -> DataFrame:
    """Return valid matches with their offsets and scope, skipping texts that cannot have findings."""
    prefilter_patterns = [
        pattern
        for pattern in ALL_PATTERNS
        if pattern in STRONG_PATTERNS or pattern.role == "secret"
    ]
    candidate_texts = select_keyed_texts(docs).filter(
        F.col("text").rlike("|".join(p.pattern for p in prefilter_patterns))
    )
    matches = candidate_texts.select(
        *ROW_KEY_COLUMNS, F.inline(F.concat(*map(_extract_matches, ALL_PATTERNS)))
    ).distinct()
    kind_window = Window.partitionBy(*ROW_KEY_COLUMNS, "kind").orderBy("nth")
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start")
    return (
        matches.repartition(*ROW_KEY_COLUMNS)
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(F.col("role") == "break").over(doc_window))
        .filter("valid and role != 'break'")
        .select(*ROW_KEY_COLUMNS, "scope", "start", "kind_order", "end", "kind", "role")
    )


def _select_findings(docs: DataFrame, reach: int) -> DataFrame:
    """Return the candidates that are `strong` or `linked`.

    The interval join runs as an equi-join on fixed-width offset bins (`cell`). A candidate's search
    range is wider than a bin, so it overlaps a match in that bin if and only if it overlaps the
    bounding interval of the bin's matches. Joining on these bounds keeps the output size linear,
    regardless of match density.
    """

    def explode_bins(margin: int) -> Column:
        bin_width = reach + 1
        lower_sql = f"greatest(start - {margin}, 0)"
        upper_sql = f"(end + {margin})"
        return F.expr(
            f"explode(sequence({lower_sql} div {bin_width}, {upper_sql} div {bin_width}))"
        )

    candidates = materialize(_find_candidates(docs)).withColumn(
        "row", F.struct(*ROW_KEY_COLUMNS)
    )
    bin_bounds = (
        candidates.withColumn("cell", explode_bins(0))
        .groupBy("row", "scope", "cell", F.expr("role != 'secret'").alias("for_secret"))
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    is_nearby = F.expr(f"hull_start <= end + {reach} and start - {reach} <= hull_end")
    return (
        candidates.withColumn("cell", explode_bins(reach))
        .withColumn("for_secret", F.col("role") == "secret")
        .join(bin_bounds, ["row", "scope", "cell", "for_secret"], "left")
        .groupBy(*ROW_KEY_COLUMNS, "start", "kind_order", "end", "kind")
        .agg((F.count_if(is_nearby) > 0).alias("linked"))
        .withColumn("strong", F.col("kind_order") < len(STRONG_PATTERNS))
        .filter("strong or linked")
    )


def _collect_spans_by_row(findings: DataFrame) -> DataFrame:
    span = F.struct("start", "kind_order", "end", "kind", "strong", "linked")
    spans = F.transform(
        F.sort_array(F.collect_list(span)), lambda s: s.dropFields("kind_order")
    )
    return findings.groupBy(*ROW_KEY_COLUMNS).agg(spans.alias("spans"))


def _merge_spans_by_row(findings: DataFrame) -> DataFrame:
    """Merge each row's overlapping or adjacent findings into sorted, disjoint `spans`."""
    doc_window = Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("start", "kind_order")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.withColumn(
            "opens", F.col("start") > F.coalesce(prev_max_end, F.lit(-1))
        )
        .withColumn("stretch", F.count_if("opens").over(doc_window))
        .groupBy(*ROW_KEY_COLUMNS, "stretch")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )
