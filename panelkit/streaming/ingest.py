"""Streaming ingest of raw observations into the curated panel.

Each micro-batch's winning rows go to ``batches/batch=<id>`` (see ``panelkit.operators.upsert``) and its keyless rows
to ``quarantine/batch=<id>``. Both are replaced whole when Structured Streaming replays an uncommitted batch with the
same id, so a restart neither loses nor repeats rows. The panel that the batches add up to equals the batch
``ingest_panel`` whatever their boundaries. A trigger's cost depends on the rows that arrived, not on the panel's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.panel import unusable_rows
from panelkit.operators.upsert import merge_batches, read_batches, store_batch
from panelkit.session import job_dir
from panelkit.sources.panel_table import read_panel_table
from panelkit.sources.schemas import OBSERVATIONS


def start_panel_ingest(spark: SparkSession, source_dir: str, out: str, files_per_trigger: int = 1,
                       available_now: bool = True, processing_time: str = "1 second"):
    """Start the ingest query over Parquet files arriving in ``source_dir``."""
    stream = (
        spark.readStream.schema(OBSERVATIONS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source_dir)
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        unusable_rows(batch).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
        store_batch(batch, f"{out}/batches", batch_id)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/checkpoints/ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def curate_ingested(spark: SparkSession, out: str) -> DataFrame:
    """Write the panel of everything ingested so far to ``<out>/panel`` and return it.

    Run it whenever jobs should see new rows; the stream may go on meanwhile.
    """
    merge_batches(read_batches(spark, f"{out}/batches"), f"{out}/panel")
    return read_panel_table(spark, f"{out}/panel")


def stream_ingest_panel(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        files_per_trigger: int = 1, timeout: float | None = None) -> DataFrame:
    """Ingest every file now in ``source_dir`` and return the curated panel table."""
    out = job_dir(spark, "stream_ingest_panel", out_dir)
    query = start_panel_ingest(spark, source_dir, out, files_per_trigger)
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"panel ingest did not finish within {timeout} s")
    if query.exception():
        raise query.exception()
    return curate_ingested(spark, out)
