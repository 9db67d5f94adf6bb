"""Exact frequent itemset mining over incident conditions.

An itemset is packed into one integer, with a bit field (slot) per column that holds the 1-based
index of its value, or 0 if absent. At 2% minimum support, a column has at most fifty frequent
values, and each combination of columns has at most fifty frequent itemsets. This bounds what is
collected to the Spark driver, regardless of input size.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulsight.plans.analytical import read_analytical
from haulsight.session import materialise_with_metrics

CONDITION_COLUMNS = (
    "cargo_weight_compliance",
    "license_class",
    "region",
    "road_condition",
    "road_type",
    "speed_violation",
    "time_of_day",
    "vehicle_type",
    "weather_condition",
)
MIN_SUPPORT_PERCENT = 2
SLOT_BITS = 6
COLUMNS_PER_PASS = 3
PROFILES_PER_TASK = 15_000
COUNT_AGGREGATES = (
    "sum(row_count) as row_count",
    "sum(incident_rows) as incident_rows",
)


def _slot_mask(slot: int) -> str:
    return f"{((1 << SLOT_BITS) - 1) << (SLOT_BITS * slot)}L"


def _find_frequent_values(
    profiles: DataFrame, min_support: int
) -> dict[str, list[str]]:
    """Return each column's values that occur in at least `min_support` incident rows."""
    counts = profiles.unpivot(
        "incident_rows", list(CONDITION_COLUMNS), "column", "value"
    )
    counts = counts.groupBy("column", "value").agg(F.expr("sum(incident_rows) as hits"))
    frequent_items = counts.filter(
        f"value is not null and hits >= {min_support}"
    ).collect()
    return {
        name: sorted(row.value for row in frequent_items if row.column == name)
        for name in CONDITION_COLUMNS
    }


def _encode_itemset(values: Mapping[str, Sequence[str]]) -> Column:
    """Encode a row's frequent `values` as one bit-packed integer."""
    packed = F.lit(0).cast("bigint")
    for slot, column in enumerate(CONDITION_COLUMNS):
        value_index = F.array_position(
            F.lit(values[column]).cast("array<string>"), F.col(column)
        )
        packed += F.shiftleft(F.coalesce(value_index, F.lit(0)), SLOT_BITS * slot)
    return packed


def _decode_itemset(values: Mapping[str, Sequence[str]]) -> Column:
    """Decode the itemset in the `held` column into an array of strings such as 'region=North'."""
    conditions = [
        F.get(
            F.lit([f"{column}={value}" for value in values[column]]).cast(
                "array<string>"
            ),
            F.expr(
                f"int(shiftright(held & {_slot_mask(slot)}, {SLOT_BITS * slot})) - 1"
            ),
        )
        for slot, column in enumerate(CONDITION_COLUMNS)
    ]
    return F.array_compact(F.array(*conditions))


def _count_itemsets(
    packed: DataFrame,
    num_slots: int,
    mined_slots: int,
    frequent_itemsets: Collection[int],
) -> DataFrame:
    """Sum the counts for every itemset in the first `num_slots` columns of the profiles.

    Within the first `mined_slots` columns, candidates not in `frequent_itemsets` are pruned.
    """
    frequent_codes = ", ".join(f"{code}L" for code in {0, *frequent_itemsets})
    candidates = packed.selectExpr("*", "0L as held")
    for slot in range(num_slots):
        value = f"(profile & {_slot_mask(slot)})"
        extended = f"explode(if({value} = 0, array(held), array(held, held | {value})))"
        candidates = candidates.withColumn("held", F.expr(extended))
        if slot < mined_slots:
            candidates = candidates.filter(f"held in ({frequent_codes})")
    return (
        candidates.filter("held != 0")
        .groupBy("held")
        .agg(*map(F.expr, COUNT_AGGREGATES))
    )


def mine_frequent_conditions(df: DataFrame) -> DataFrame:
    """Return each condition itemset with at least 2% support in incident rows, and its `lift`."""
    profiles, total_rows, total_incidents = materialise_with_metrics(
        df.groupBy(
            *(F.expr(f"string({column}) as {column}") for column in CONDITION_COLUMNS)
        ).agg(
            F.expr("count(*) as row_count"),
            F.expr("sum(had_incident) as incident_rows"),
        ),
        F.expr("coalesce(sum(row_count), 0)"),
        F.expr("coalesce(sum(incident_rows), 0)"),
    )
    min_support = max(1, -(-total_incidents * MIN_SUPPORT_PERCENT // 100))
    values = _find_frequent_values(profiles, min_support)
    packed, profile_count = materialise_with_metrics(
        profiles.groupBy(_encode_itemset(values).alias("profile")).agg(
            *map(F.expr, COUNT_AGGREGATES)
        ),
        F.count("*"),
    )
    # Profiles are small but expensive to process, so partition by row count rather than bytes.
    packed = packed.repartition(1 + profile_count // PROFILES_PER_TASK, "profile")

    frequent_itemsets: list[int] = []
    for mined_slots in range(0, len(CONDITION_COLUMNS), COLUMNS_PER_PASS):
        num_slots = min(mined_slots + COLUMNS_PER_PASS, len(CONDITION_COLUMNS))
        counts = _count_itemsets(
            packed.filter("incident_rows > 0"),
            num_slots,
            mined_slots,
            frequent_itemsets,
        )
        frequent_itemsets = [
            row.held
            for row in counts.filter(f"incident_rows >= {min_support}").collect()
        ]

    counts = _count_itemsets(
        packed, len(CONDITION_COLUMNS), len(CONDITION_COLUMNS), frequent_itemsets
    )
    return counts.withColumn("listed", _decode_itemset(values)).selectExpr(
        "array_join(listed, ' & ') as conditions",
        "size(listed) as condition_count",
        "row_count",
        "incident_rows",
        f"incident_rows / row_count / try_divide({total_incidents}L, {total_rows}L) as lift",
    )


def frequent_incident_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of incident conditions and the lift of each."""
    return mine_frequent_conditions(read_analytical(spark, data_dir))
