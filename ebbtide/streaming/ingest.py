"""Incremental ingestion of the transfer log with Structured Streaming.

New transfer files dropped into a folder are read with the declared schema,
cut at the observation cutoff, given their day age and appended to a Parquet
table. The query's checkpoint (under the session's shared checkpoint folder by
default) records which files were processed, so a restarted or retried run
appends each file exactly once; an ``availableNow`` trigger processes the
backlog and stops, which suits scheduled batch refreshes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.config import DEFAULT, ChurnConfig
from ebbtide.sources.observe import observed_transactions
from ebbtide.sources.storage import shared_folder
from ebbtide.sources.tables import SCHEMAS


def transfer_stream(spark: SparkSession, source_dir: str, cfg: ChurnConfig = DEFAULT,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of observed transfers from Parquet files arriving in ``source_dir``."""
    reader = spark.readStream.schema(SCHEMAS["trx"]).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return observed_transactions(reader.parquet(source_dir), cfg)


def start_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str | None = None,
                 cfg: ChurnConfig = DEFAULT, available_now: bool = True) -> StreamingQuery:
    """Appends observed transfers from ``source_dir`` to the Parquet table at ``sink_dir``."""
    if checkpoint_dir is None:
        checkpoint_dir = f"{shared_folder(spark)}/ingest-{os.path.basename(os.path.normpath(sink_dir))}"
    writer = (transfer_stream(spark, source_dir, cfg).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)
