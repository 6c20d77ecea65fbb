"""Account-day features kept current from the event log read as a stream.

The same aggregation as the batch job runs as a streaming aggregation in
update mode with no watermark, so a late event still updates its day.  Spark
keeps one aggregate row per account day in checkpointed state and emits the
full, current values of the days a micro-batch touched.  Those rows are
upserted into the features table by (account_id, event_date), rewriting only
the day partitions they touch.  Because emitted values are totals, not
increments, replaying a batch after a restart writes the same rows again and
cannot double-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.upsert import upsert_partitions
from tessera.plans.churn import DAY_COLUMNS, daily_activity
from tessera.session import ROCKSDB_PROVIDER
from tessera.sources.events import ENVELOPE

FEATURE_KEYS = ["account_id", "event_date"]


def read_event_stream(spark: SparkSession, folder: str, file_format: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Event files as they land in ``folder``, in file order, with the fixed envelope schema."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(file_format).load(folder).select(*ENVELOPE.fieldNames())


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store unless the session already chose one."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def account_day_features_stream(events: DataFrame, table: str, checkpoint: str,
                                available_now: bool = False) -> StreamingQuery:
    """Maintain the account-day features table at ``table`` from a stream of raw events."""
    use_rocksdb_state(events.sparkSession)
    # The day aggregation keeps only valid events itself, parsing each payload once.
    days = daily_activity(events).select(*DAY_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The upsert stores the batch before it reads it again.  A batch that is only cached would be computed anew,
        # state store included, by plans that use it twice: Spark does not find the second use in its cache.
        upsert_partitions(batch, table, FEATURE_KEYS, "event_date", validate=False)

    writer = days.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_features(spark: SparkSession, table: str) -> DataFrame:
    """The features table with its columns in the batch job's order."""
    return spark.read.parquet(table).select(*DAY_COLUMNS)
