"""The archive of all position reports and its retention policy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from milepost.analytics.evidence import EVIDENCE_FLAGS, with_evidence_flags
from milepost.functions.clock import day_no
from milepost.incremental.loads import (
    Changes,
    IncrementalTable,
    collect_partition_values,
)
from milepost.sources.scratch import scratch_scope
from milepost.sources.tables import SCHEMAS


class ReportArchive(IncrementalTable):
    """All reports as loaded, partitioned by day. Evidence flags are null until the next purge."""

    schema = ", ".join(
        [SCHEMAS["position_reports"], *(f"{f} BOOLEAN" for f in EVIDENCE_FLAGS)]
    )
    keys = []
    arrival = "seq"

    def partition(self) -> Column:
        return day_no()

    def changes(self, batch: DataFrame) -> Changes:
        null_flags = dict.fromkeys(EVIDENCE_FLAGS, lit(None).cast("boolean"))
        return Changes(
            batch.withColumns(null_flags),
            collect_partition_values(batch, self.partition()),
        )

    def purge(self, cutoff_s: int) -> list[str]:
        """Delete the reports before `cutoff_s` that are not evidence for any detector's finding.

        Evidence flags are computed over the whole archive, so a stop or a visit may span the
        cutoff. The retained rows are committed atomically as the next version: an interrupted purge
        has no effect and a repeated one is a no-op. Reloading a purged report does not restore it.

        Files that this instance wrote for earlier versions are deleted. Files from earlier runs are
        never touched; their folders, which the archive no longer uses, are returned instead.
        """
        version = self.table.ledger.latest()
        metadata = self.table.ledger.get(version)
        is_already_purged = "cutoff_s" in metadata and metadata["cutoff_s"] >= cutoff_s
        if metadata and not is_already_purged:
            should_retain = (col("time_s") >= cutoff_s) | greatest(*EVIDENCE_FLAGS)
            with scratch_scope():
                retained = with_evidence_flags(self.table.read(version)).filter(
                    should_retain
                )
                self.table.replace(
                    retained,
                    version + 1,
                    applied=metadata["applied"],
                    cutoff_s=cutoff_s,
                )
        return self.table.drop_history()
