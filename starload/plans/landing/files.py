"""Atomic, idempotent ingestion of CSV files into the landing layer."""

from __future__ import annotations

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    make_valid_utf8,
    when,
    zeroifnull,
)
from pyspark.sql.types import DecimalType, StringType

from starload.functions.measures import money_total, total
from starload.model.retail import FEEDS
from starload.model.schema import LANDING_LAYER, LOAD_DATE, Feed, Table, bigint, text
from starload.operators.frames import create_empty_df, union_all
from starload.operators.skew import lookup_join
from starload.plans.feeds import fingerprint
from starload.plans.parallel import run_concurrently
from starload.sources.csv_files import read_lines, assemble_records
from starload.sources.csv_records import parse_records
from starload.sources.folders import Folder
from starload.sources.scratch import materialize
from starload.sources.warehouse import Commit, Snapshot, Warehouse

FILE_KEY_FIELDS = (text("feed"), text("source_file"))

FILE_REGISTER = Table(
    LANDING_LAYER,
    "file_register",
    (
        *FILE_KEY_FIELDS,
        text("status"),
        bigint("data_records"),
        bigint("bad_records"),
        bigint("first_bad_record"),
        LOAD_DATE,
    ),
)

REJECTED_RECORDS = Table(
    LANDING_LAYER,
    "rejected_records",
    (
        *FILE_KEY_FIELDS,
        bigint("record_no"),
        text("reason"),
        text("column_name"),
        text("record_text"),
    ),
)


class LandingResult(NamedTuple):
    """The rows that one load appended to the file register and to the feed's landing table."""

    verdicts: DataFrame
    rows: DataFrame


def land_csv_folder(
    spark: SparkSession,
    inbox: str,
    warehouse_dir: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Ingest the new files of all feeds in one commit and return the `file_report`. `load_date` defaults to today."""
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.commit() as commit:
        land_inbox(commit, inbox, load_date or date.today())
    return file_report(warehouse)


def land_inbox(
    commit: Commit, inbox: str, load_date: date, line_sep: str = "\n"
) -> dict[Feed, LandingResult]:
    """Ingest new files from the customer, product and sales subfolders of `inbox`, skipping missing subfolders."""
    folder = Folder(commit.spark, inbox)
    if not folder.exists():
        raise FileNotFoundError(folder.uri)

    def land_feed(feed: Feed) -> LandingResult:
        if folder.holds(feed.subject):
            return land_folder(
                commit, feed, f"{inbox}/{feed.subject}", load_date, line_sep
            )
        return LandingResult(
            create_empty_df(commit.spark, FILE_REGISTER),
            create_empty_df(commit.spark, feed.landing),
        )

    return dict(
        zip(
            FEEDS,
            run_concurrently(
                commit.spark, *(partial(land_feed, feed) for feed in FEEDS)
            ),
        )
    )


def land_folder(
    commit: Commit, feed: Feed, path: str, load_date: date, line_sep: str = "\n"
) -> LandingResult:
    """Ingest the new CSV files under `path`. Already registered files are scanned but not parsed."""
    return land_lines(
        commit, feed, read_lines(commit.spark.read, path, line_sep), load_date, line_sep
    )


def land_lines(
    commit: Commit, feed: Feed, lines: DataFrame, load_date: date, line_sep: str
) -> LandingResult:
    """Ingest files from the output of `read_lines`, following the same rules as `land_records`."""
    return _validate_and_land(
        commit,
        feed,
        assemble_records(lines, line_sep, skipped=_get_registered_files(commit, feed)),
        load_date,
    )


def land_records(
    commit: Commit, feed: Feed, records: DataFrame, load_date: date
) -> LandingResult:
    """Ingest files given as (source_file, record_no, record_text, unclosed) rows.

    A file with any invalid record is registered as 'refused', and its invalid records go to the reject table.
    Already registered files are skipped, so a corrected file must be resent under a new name.
    """
    if (registered_files := _get_registered_files(commit, feed)) is not None:
        records = lookup_join(records, registered_files, ["source_file"], "left_anti")
    return _validate_and_land(commit, feed, records, load_date)


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse and validate records against the feed's schema.

    Invalid records get a `reason` and keep their raw text. A header is invalid only if it has an unclosed quote.
    """
    reason = when(col("unclosed"), "quoting").when(col("record_no") != 1, col("reason"))
    rejected_text = when(reason.isNotNull(), make_valid_utf8("record_text"))
    parsed_df = parse_records(records, feed.fields)
    return parsed_df.withColumns(
        {"feed": lit(feed.subject), "reason": reason, "record_text": rejected_text}
    )


def file_report(snapshot: Snapshot) -> DataFrame:
    """Return each file's status and the control totals of its landed rows, for reconciliation by the sender."""

    def compute_control_metrics(feed: Feed) -> DataFrame:
        string_columns = [
            field.name for field in feed.fields if field.dtype == StringType()
        ]
        decimal_columns = [
            field.name for field in feed.fields if isinstance(field.dtype, DecimalType)
        ]
        return snapshot.read(feed.landing).select(
            lit(feed.subject).alias("feed"),
            "source_file",
            sum(isnull(name).cast("int") for name in feed.columns).alias("nulls"),
            sum(
                zeroifnull(length(name)).cast("bigint") for name in string_columns
            ).alias("length"),
            sum(map(zeroifnull, decimal_columns), lit(0))
            .cast("decimal(20,2)")
            .alias("money"),
        )

    grouped_by_file = union_all(
        [snapshot.read(FILE_REGISTER), *map(compute_control_metrics, FEEDS)]
    ).groupBy("feed", "source_file")
    return grouped_by_file.agg(
        *(F.max(name).alias(name) for name in ("status", "first_bad_record")),
        count("nulls").alias("rows_landed"),
        total("nulls").alias("null_fields"),
        total("length").alias("text_length"),
        money_total("money").alias("money_total"),
    )


def _validate_and_land(
    commit: Commit, feed: Feed, records: DataFrame, load_date: date
) -> LandingResult:
    validated_df = materialize(validate_records(records, feed)).withColumn(
        "load_date", lit(load_date)
    )
    is_data = col("record_no") != 1
    is_invalid = col("reason").isNotNull()

    counts = validated_df.groupBy("feed", "source_file", "load_date").agg(
        count_if(is_data).alias("data_records"),
        count_if(is_invalid).alias("bad_records"),
        F.min(when(is_invalid, col("record_no"))).alias("first_bad_record"),
    )
    status = when(col("bad_records") > 0, "refused").otherwise("landed")
    file_statuses = commit.append(
        FILE_REGISTER, counts.withColumn("status", status), batch=feed.name
    )

    rejected_files = file_statuses.filter("status = 'refused'").select("source_file")
    typed_df = validated_df.filter(is_data).select(
        "source_file", *feed.delivered.columns
    )
    accepted_df = lookup_join(typed_df, rejected_files, ["source_file"], "left_anti")
    if feed.fingerprint:
        accepted_df = accepted_df.withColumn(feed.fingerprint, fingerprint(feed))
    landed_df, _ = run_concurrently(
        commit.spark,
        lambda: commit.append(feed.landing, accepted_df, batch=load_date.isoformat()),
        lambda: commit.append(
            REJECTED_RECORDS, validated_df.filter(is_invalid), batch=feed.name
        ),
    )
    return LandingResult(file_statuses, landed_df)


def _get_registered_files(snapshot: Snapshot, feed: Feed) -> DataFrame | None:
    """Return the feed's registered file names, or None if there are none."""
    if feed.name not in snapshot.batches(FILE_REGISTER):
        return None
    return snapshot.read(FILE_REGISTER, batch=feed.name).select("source_file")
