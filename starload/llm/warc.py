"""Indexed WARC web archives.

The writer stores the file, offset, length, URL and digest of every record in a Parquet index. Readers select index rows
with any filter or join. Only the selected byte ranges are fetched, in file order, with nearby ranges coalesced.

Tasks access the folder through PyArrow, so it must be on a shared file system, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from starload.llm.batches import configure_arrow_batch_size
from starload.llm.warc_records import RESPONSE, REVISIT, decode_record, encode_record
from starload.operators.skew import HotKeys, lookup_join
from starload.sources.folders import Folder
from starload.sources.scratch import materialize

_PAGE_FIELDS = [
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("record_type", pa.string()),
    ("payload_digest", pa.string()),
    ("refers_to", pa.int64()),
]
INDEX_SCHEMA = pa.schema(
    [
        *_PAGE_FIELDS,
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
RECORD_SCHEMA = pa.schema([*_PAGE_FIELDS, ("payload", pa.binary())])

ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class WebArchive:
    """Reader for the archive in `folder`.

    Records at most `max_gap_bytes` apart are coalesced into reads of up to `read_bytes`.
    """

    spark: SparkSession
    folder: str
    max_gap_bytes: int = 64 << 10
    read_bytes: int = 2 << 20

    def index(self) -> DataFrame:
        """Return the index: one row per record, with the columns of `INDEX_SCHEMA`."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self, index_df: DataFrame) -> DataFrame:
        """Read the records listed in `index_df` as stored. Revisit records have a null payload."""
        offset_bucket = expr(f"offset DIV {self.read_bytes}")
        entries = index_df.select("file", "offset", "length", "url", "payload_digest")
        sorted_entries = entries.repartition(
            "file", offset_bucket
        ).sortWithinPartitions("file", "offset")
        read = partial(
            _read_records,
            Folder(self.spark, self.folder).uri,
            self.max_gap_bytes,
            self.read_bytes,
        )
        return sorted_entries.mapInArrow(read, from_arrow_schema(RECORD_SCHEMA))

    def pages(self, index_df: DataFrame) -> DataFrame:
        """Like `records`, but resolve each revisit's payload from its response, even if that is not in `index_df`."""
        responses, revisits = (
            index_df.where(col("record_type") == kind) for kind in (RESPONSE, REVISIT)
        )
        all_responses = self.index().where(col("record_type") == RESPONSE)
        targets = all_responses.join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        payloads = self.records(targets.dropDuplicates(["payload_digest"])).select(
            "payload_digest", "payload"
        )
        # Force a sort-merge join: Spark estimates the payloads' size from their index rows and would broadcast them.
        resolved_revisits = HotKeys.of(revisits, ["payload_digest"]).join(
            self.records(revisits).drop("payload"), payloads.hint("merge")
        )
        return self.records(responses).unionByName(resolved_revisits)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> WebArchive:
    """Write one record per page to a new archive, rolling over to a new file once `file_bytes` is reached.

    Identical payloads of at least `min_revisit_bytes` are deduplicated. The first page by id (nulls last) and then URL
    is written as a response, as is any duplicate with the same id and URL. The rest become revisits that refer to it.
    Null payloads are written as empty, large payloads are never truncated, empty input produces an empty index, and
    extra columns are ignored.

    A file is renamed to its final name only when complete, and the index lists only files from successful tasks, so
    readers never see partial output from a lost executor.
    """
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    df = pages.select(
        col(id_column).cast("bigint").alias("page_id"),
        make_valid_utf8(url_column).alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("payload_digest"),
    )
    joined = lookup_join(
        df,
        materialize(_find_revisit_targets(df, min_revisit_bytes)),
        ["payload_digest"],
    )
    is_original = col("page_id").eqNullSafe(col("refers_to")) & col("url").eqNullSafe(
        col("refers_to_url")
    )
    is_revisit = col("copies").isNotNull() & ~is_original
    record_type = when(is_revisit, REVISIT).otherwise(RESPONSE)
    records = joined.withColumns(
        {"record_type": record_type, "refers_to": when(is_revisit, col("refers_to"))}
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files, Folder(pages.sparkSession, folder).uri, file_bytes, warc_date
    )
    configure_arrow_batch_size(pages.sparkSession)
    records.mapInArrow(write, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return WebArchive(pages.sparkSession, folder)


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int, read_bytes: int
) -> Iterator[list[dict]]:
    """Group one file's offset-sorted index entries so that each group can be fetched in a single read.

    A group exceeds `read_bytes` only if it consists of one oversized record.
    """
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - _end_offset(group[-1]) > max_gap_bytes
            or _end_offset(entry) - group[0]["offset"] > read_bytes
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _find_revisit_targets(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the first page for each duplicated payload of at least `min_revisit_bytes`."""
    first = F.min(struct(isnull("page_id"), "page_id", "url")).alias("first")
    eligible = df.where(octet_length("payload") >= min_revisit_bytes)
    duplicates = (
        eligible.groupBy("payload_digest")
        .agg(first, count("*").alias("copies"))
        .where("copies > 1")
    )
    return duplicates.selectExpr(
        "payload_digest",
        "copies",
        "first.page_id AS refers_to",
        "first.url AS refers_to_url",
    )


def _write_files(
    folder: str, file_bytes: int, captured_at: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    pages = _rows(batches)
    for first_page in pages:
        fs.create_dir(root)
        temp_path = f"{root}/_{uuid4().hex}.open"
        entries = []
        content_hash = hashlib.sha256()
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for page in chain([first_page], pages):
                gzip_member = encode_record(page, captured_at)
                entries.append(
                    [
                        *(page[name] for name, _ in _PAGE_FIELDS),
                        stream.tell(),
                        len(gzip_member),
                    ]
                )
                stream.write(gzip_member)
                content_hash.update(gzip_member)
                if stream.tell() >= file_bytes:
                    break
        # Name the file by content hash, so a task retry over the same rows overwrites it instead of adding a duplicate.
        file_name = f"{content_hash.hexdigest()[:32]}.warc.gz"
        fs.move(temp_path, f"{root}/{file_name}")
        *page_columns, offsets, lengths = zip(*entries)
        yield pa.record_batch(
            [*page_columns, [file_name] * len(entries), offsets, lengths],
            schema=INDEX_SCHEMA,
        )


def _read_records(
    folder: str, max_gap_bytes: int, read_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    for file_name, entries in groupby(_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{root}/{file_name}") as file:
            for group in coalesce_ranges(entries, max_gap_bytes, read_bytes):
                start = group[0]["offset"]
                data = memoryview(file.read_at(_end_offset(group[-1]) - start, start))
                records = [
                    _decode_and_validate(
                        entry,
                        data[entry["offset"] - start : _end_offset(entry) - start],
                    )
                    for entry in group
                ]
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _decode_and_validate(entry: dict, gzip_member: memoryview) -> dict:
    record = decode_record(gzip_member)
    if record["payload_digest"] != entry["payload_digest"]:
        raise ValueError(
            f"{entry['file']} holds another record at {entry['offset']} than the index says"
        )
    return record | {"url": entry["url"]}


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch.slice(start, ROWS_PER_BATCH).to_pylist()


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and records path for a Hadoop-style URI.

    Hadoop uses its own S3 schemes (s3a, s3n) and leaves paths unescaped, so the URI is normalized first.
    """
    return FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", f"{folder}/records"), safe="/:@")
    )
