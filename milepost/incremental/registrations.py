"""Vehicle ownership history (SCD Type 2), built from the vehicle registry's change log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from milepost.functions.numbers import as_bigint
from milepost.functions.text import normalize_label
from milepost.incremental.loads import (
    Changes,
    IncrementalTable,
    collect_partition_values,
)
from milepost.operators.ranking import get_latest_rows
from milepost.operators.windows import with_lag
from milepost.sources.scratch import materialize

# Number of hash partitions for vehicle IDs. Existing tables depend on this value.
NUM_BUCKETS = 32


class RegistrationHistory(IncrementalTable):
    """Registration validity periods. Deletes are kept as tombstones to close backdated periods."""

    schema = (
        "vid BIGINT, valid_from_s INT, valid_to_s INT, change_id BIGINT, owner_id BIGINT,"
        " vehicle_class STRING, deleted BOOLEAN"
    )
    keys = ["vid", "valid_from_s"]
    arrival = "change_id"

    def read(self) -> DataFrame:
        return self.table.read().filter(~col("deleted")).drop("deleted")

    def partition(self) -> Column:
        return pmod(xxhash64("vid"), lit(NUM_BUCKETS))

    def changes(self, batch_df: DataFrame) -> Changes:
        buckets = collect_partition_values(batch_df, self.partition())
        incoming_df = batch_df.withColumns(
            {"vehicle_class": normalize_label("vehicle_class"), "is_new": lit(True)}
        )
        existing_df = self.table.read(
            matching=batch_df.select("vid").distinct(), partitions=buckets
        )
        latest_df = get_latest_rows(
            incoming_df.unionByName(existing_df, allowMissingColumns=True),
            self.keys,
            "change_id",
        )

        # A lag over negated time acts as a lead, returning the next change.
        reversed_df = materialize(
            latest_df.withColumn("reversed_s", -as_bigint("valid_from_s"))
        )
        next_from_s = col("prev_valid_from_s")
        upserts_df = (
            with_lag(reversed_df, ["vid"], ["reversed_s"], ["valid_from_s"])
            .filter(col("is_new") | ~col("valid_to_s").eqNullSafe(next_from_s))
            .withColumn("valid_to_s", next_from_s)
        )
        return Changes(upserts_df, buckets)
