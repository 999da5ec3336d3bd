"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators.panel import current_panel
from panelkit.sources.panel_table import read_panel_table
from panelkit.sources.tables import read_table

# When set, jobs read the curated panel table written by ``ingest_panel`` (or
# kept current by the streaming ingest) instead of curating the raw releases
# again; single-indicator jobs then prune to one partition folder.
CURATED_PANEL_CONF = "spark.panelkit.curatedPanel"


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel: the curated table if the session names one, else
    computed from the raw observations in ``data_dir``.

    Filters on indicator_code or country_code applied to it reach the scan.
    """
    curated = spark.conf.get(CURATED_PANEL_CONF, None)
    if curated:
        return read_panel_table(spark, curated)
    return current_panel(read_table(spark, data_dir, "observations"))
