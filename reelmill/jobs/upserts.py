"""Persistent tables updated by batch upserts.

Applying a batch is idempotent, and the result is independent of batch boundaries and batch order.
To recover from an interruption, replay every batch that may not have completed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from reelmill.plans.changes import VERSION_COLUMNS, get_effective_changes, is_delete
from reelmill.plans.triplets import VALUE_COLUMNS, with_ratio
from reelmill.runtime.concurrency import run_concurrently
from reelmill.sinks.tables import StoredTable
from reelmill.sources.tables import SCHEMAS, TITLE_COLUMNS


class StoredCatalog:
    """The raw catalog table, maintained from a feed of inserts, updates and deletes.

    Deletes are stored as tombstones so that an older change cannot restore a deleted title.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = f"{SCHEMAS['titles']}, change_id bigint, changed_at timestamp_ntz, removed boolean"
        self.table = StoredTable(spark, f"{folder}/catalog", schema, key="show_id")
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", SCHEMAS["title_feed"], key="change_id"
        )

    def start_from(self, titles: DataFrame) -> None:
        """Write the initial catalog snapshot unless the table is already initialized."""
        if self.table.last_tag() is None:
            self.table.replace(
                self.table.read().unionByName(
                    titles.select(*TITLE_COLUMNS), allowMissingColumns=True
                )
            )

    def apply(self, changes: DataFrame) -> None:
        """Upsert changes newer than the stored version and quarantine those with a null ``show_id``."""
        existing_rows = self.table.read(changes.select("show_id").distinct())
        applied_versions = existing_rows.filter(col("change_id").isNotNull()).select(
            "show_id", *VERSION_COLUMNS
        )
        updates = get_effective_changes(changes, applied_versions).select(
            *TITLE_COLUMNS, *VERSION_COLUMNS, "removed"
        )
        null_key_rows = changes.filter(col("show_id").isNull()).distinct()
        writes = {
            "catalog": lambda: self.table.upsert(updates),
            "quarantine": lambda: self.quarantine.upsert(null_key_rows),
        }
        run_concurrently(self.table.spark, writes)

    def read(self) -> DataFrame:
        """Return the current titles with their latest ``change_id``, which is null for rows never changed."""
        return (
            self.table.read().filter(~is_delete()).select(*TITLE_COLUMNS, "change_id")
        )


class StoredTotals:
    """A table of running totals that applies each entry exactly once.

    New entries are first appended to a ledger, then added to the totals under the same commit tag.
    If interrupted between the two writes, the tags differ and the next call completes the update.
    Compaction sorts the ledger by ``entry_id``, and each batch reads only its own id range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(
            spark, f"{folder}/totals", SCHEMAS["triplets_a"], key="id"
        )
        self.ledger = StoredTable(spark, f"{folder}/ledger", SCHEMAS["triplet_feed"])
        self.quarantine = StoredTable(
            spark, f"{folder}/quarantine", SCHEMAS["triplet_feed"], key="entry_id"
        )

    def start_from(self, triplets: DataFrame) -> None:
        """Write the initial totals unless the table is already initialized. Ids must be unique."""
        if self.table.last_tag() is None:
            self.table.replace(triplets.select("id", *VALUE_COLUMNS))

    def apply(self, entries: DataFrame) -> None:
        """Add unprocessed entries to the totals and quarantine those with a null ``id``."""
        null_key_rows = entries.filter(col("id").isNull()).distinct()
        writes = {
            "totals": lambda: self._add(entries),
            "quarantine": lambda: self.quarantine.upsert(null_key_rows),
        }
        run_concurrently(self.table.spark, writes)

    def read(self) -> DataFrame:
        """Return the current totals with their ratio."""
        return with_ratio(self.table.read())

    def _add(self, entries: DataFrame) -> None:
        self._post_ledger()
        if self.ledger.is_fragmented():
            self.ledger.compact("entry_id")
        valid_entries = entries.filter(col("id").isNotNull()).distinct()
        in_batch_range = col("entry_id").between(
            *entries.agg(F.min("entry_id"), F.max("entry_id")).first()
        )
        processed_entries = self.ledger.read(
            entries.select("entry_id").distinct()
        ).filter(in_batch_range)
        self.ledger.append(valid_entries.join(processed_entries, "entry_id", "anti"))
        self._post_ledger()

    def _post_ledger(self) -> None:
        """Apply the latest ledger write to the totals unless it has already been applied."""
        tag = self.ledger.last_tag()
        if tag in (None, self.table.last_tag()):
            return
        entries = self.ledger.read_last_write()
        deltas = entries.groupBy("id").agg(
            *[F.sum(name).alias(f"added_{name}") for name in VALUE_COLUMNS]
        )
        new_totals = [
            (zeroifnull(name) + zeroifnull(f"added_{name}")).alias(name)
            for name in VALUE_COLUMNS
        ]
        self.table.upsert(
            deltas.join(self.table.read(deltas.select("id")), "id", "left").select(
                "id", *new_totals
            ),
            tag,
        )
