"""Merge the network's corrections into the stored measurements."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.operators.deliveries import (
    RECORD_KEY,
    validate_revisions,
    get_latest_revisions,
)
from airtally.operators.joins import prepare_lookup_table
from airtally.sources.folders import materialize, write_table
from airtally.sources.stores import MonthlyTable, next_increment_path, read_increments
from airtally.sources.tables import SCHEMAS

_REVISION_SCHEMA = SCHEMAS["measurement_revisions"]


class RevisedMeasurements:
    """A merge-on-read table of measurements and their revisions.

    ``merge`` appends the latest revisions to an overlay that is applied to the base records at
    read time. Use ``compact`` to rewrite the base records once a month has many revisions. In both
    cases a revised record is stored as its latest revision, with deletes kept as tombstones, so
    merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._records = MonthlyTable(
            spark, f"{folder}/records", _REVISION_SCHEMA, "measured_at"
        )
        self._overlay = MonthlyTable(
            spark, f"{folder}/revisions", _REVISION_SCHEMA, "measured_at"
        )
        self._quarantine = f"{folder}/quarantine"

    def create(self, measurements: DataFrame) -> None:
        """Write the initial base records, unless the table is already initialized."""
        if not self._records.updates():
            # Writing an explicit null ``revision_id`` lets scans for revisions skip these files.
            base_records = measurements.to(StructType.fromDDL(_REVISION_SCHEMA))
            self._records.replace_months(base_records, "delivered")

    def _decided(self, months: Collection[str] | None = None) -> DataFrame:
        overlay = self._overlay.read(months)
        revised_keys = prepare_lookup_table(overlay.select(*RECORD_KEY))
        unchanged = self._records.read(months).join(
            revised_keys, list(RECORD_KEY), "left_anti"
        )
        return unchanged.unionByName(get_latest_revisions(overlay)).select(
            overlay.columns
        )

    def read(self) -> DataFrame:
        """Return the current records; ``revision_id`` is null for those never revised."""
        current = self._decided().filter("change_kind IS DISTINCT FROM 'delete'")
        return current.selectExpr(
            "* EXCEPT (revision_id, issued_at, change_kind)", "revision_id"
        )

    def quarantine(self) -> DataFrame:
        """Return the deduplicated invalid revisions, each with its rejection ``reason``."""
        return read_increments(
            self._spark, self._quarantine, f"{_REVISION_SCHEMA}, reason string"
        )

    def merge(self, revisions: DataFrame) -> int:
        """Append only new, valid revisions that are the latest for their key; return the count."""
        validated = validate_revisions(revisions)
        self._set_aside(validated.filter("reason IS NOT NULL"))

        incoming = validated.filter("reason IS NULL").drop("reason")
        months = self._records.months_of(incoming)
        compacted = self._records.read(months).filter("revision_id IS NOT NULL")
        existing = compacted.union(self._overlay.read(months))
        latest = get_latest_revisions(incoming.unionByName(existing))
        changes = materialize(latest.join(existing, "revision_id", "left_anti"))
        if change_count := changes.count():
            self._overlay.append(changes, "revised")
        return change_count

    def compact(self, months: Collection[str]) -> None:
        """Merge the overlay into the base records for ``months``, given as month start dates."""
        self._records.replace_months(self._decided(months), "compacted")
        self._overlay.replace_months(self._overlay.read([]), "compacted", also=months)

    def _set_aside(self, rejected: DataFrame) -> None:
        newly_rejected = rejected.distinct().join(
            self.quarantine(), "revision_id", "left_anti"
        )
        if not newly_rejected.isEmpty():
            write_table(
                newly_rejected, next_increment_path(self._spark, self._quarantine)
            )
