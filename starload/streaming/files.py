"""Exactly-once ingestion of CSV files from a watched folder into landing tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starload.functions.measures import money_total, sales_value
from starload.model.retail import SALES
from starload.model.schema import Feed
from starload.operators.frames import union_all
from starload.plans.landing.files import FILE_REGISTER, land_lines
from starload.sources.csv_files import read_lines
from starload.sources.inputs import file_stream_reader
from starload.sources.warehouse import Commit, Snapshot, Warehouse
from starload.streaming.flow import MicroBatchPipeline


def build_landing_pipeline(
    warehouse: Warehouse,
    feed: Feed,
    input_dir: str,
    load_date: date | None = None,
    line_end: str = "\n",
) -> MicroBatchPipeline:
    """Build a pipeline that lands files arriving in `input_dir`. `load_date` defaults to the processing date.

    Senders must deliver files by atomic rename. A file with any invalid record is rejected entirely.
    """

    def land_batch(commit: Commit, lines: DataFrame) -> None:
        land_lines(commit, feed, lines, load_date or date.today(), line_end)

    return MicroBatchPipeline(
        f"{feed.subject}_files",
        warehouse,
        read_lines(file_stream_reader(warehouse.spark), input_dir, line_end),
        land_batch,
    )


def sales_file_totals(snapshot: Snapshot) -> DataFrame:
    """Return each sales file's status, with its row count and total sales value in the landing table."""
    landed_df = snapshot.read(SALES.landing).select(
        "source_file", sales_value().alias("value"), lit(1).alias("row")
    )
    return (
        union_all([snapshot.read(FILE_REGISTER, batch=SALES.name), landed_df])
        .groupBy("source_file")
        .agg(
            F.max("status").alias("status"),
            count("row").alias("rows_landed"),
            money_total("value").alias("sales_value"),
        )
    )
