"""A merge-on-read table for changes spread across the key space, which touch every partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulsight.operators.joins import anti_join, semi_join
from haulsight.operators.reshape import first_per_group
from haulsight.sources.revisions import RevisableTable
from haulsight.sources.warehouse import Warehouse

SETTLED, JOURNAL = "settled=true", "settled=false"
# Compact the journal once it exceeds this fraction of the base data's size, or this many files.
MAX_JOURNAL_RATIO = 0.25
MAX_JOURNAL_FILES = 10_000


class JournalledTable:
    """A table that appends changes to a journal; readers see the highest `version` of each key.

    The base (`settled`) rows are rewritten only once the journal has grown in proportion to them,
    so write volume scales with the changes, not the table size. Changes must not have null keys.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        self.table = RevisableTable(warehouse, name, ["settled"])
        self.keys, self.version = keys, version

    def start_from(self, df: DataFrame) -> None:
        """Initialise the table from `df` unless it exists. Null and duplicate keys are allowed."""
        self.table.create_if_missing(
            df.selectExpr("*", "false as removed", "true as settled")
        )

    def current(self) -> DataFrame:
        base = self.table.read([SETTLED])
        journal = self.table.read([JOURNAL])
        join_key = self.keys[0]
        candidates = semi_join(base, journal, join_key).unionByName(journal)
        latest = first_per_group(
            candidates, self.keys, [F.desc(name) for name in self.version]
        )
        merged = anti_join(base, journal, join_key).unionByName(
            latest.filter("not removed")
        )
        return merged.drop("removed", "settled")

    def record(self, upserts: DataFrame, deletes: DataFrame | None = None) -> None:
        """Atomically append `upserts` and `deletes` to the journal, then compact it if needed."""
        entries = upserts.selectExpr("*", "false as removed")
        if deletes is not None:
            entries = entries.unionByName(deletes.selectExpr("*", "true as removed"))
        self.table.append(entries.selectExpr("*", "false as settled"))
        journal_sizes, base_sizes = (
            self.table.file_sizes(folder) for folder in (JOURNAL, SETTLED)
        )
        if (
            sum(journal_sizes) > MAX_JOURNAL_RATIO * sum(base_sizes)
            or len(journal_sizes) > MAX_JOURNAL_FILES
        ):
            compacted = self.current().selectExpr(
                "*", "false as removed", "true as settled"
            )
            self.table.rewrite(compacted, [SETTLED, JOURNAL])
