"""Streaming revision upsert of metered unit output.

Published generation records land as files; each micro-batch is merged into the table
keyed by unit and settlement period with the latest-revision rule. The merge rewrites
only the settlement-date partitions the batch touches and is idempotent, so a batch that
is replayed after a stop leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridspark.plans.market import read_generation_table, upsert_generation
from gridspark.sources.tables import UNIT_GENERATION


def read_landed_generation(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(UNIT_GENERATION)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(landing))


def start_upsert(source: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Merge every micro-batch into the keyed table at ``target``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_generation(batch.sparkSession, target, batch)

    return (source.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return read_generation_table(spark, target)
