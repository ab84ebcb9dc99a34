"""Read and write WARC files through Spark, on any file system that Spark supports."""

import gzip
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring

from eventlens.llm.documents import configure_workers
from eventlens.llm.ragged import BATCH_BYTES
from eventlens.llm.warc.records import (
    RECORD_TERMINATOR,
    MalformedRecordError,
    Message,
    parse_content_length,
)


def _read_block(stream: BinaryIO, header: bytes) -> Iterator[bytes]:
    try:
        remaining_bytes = parse_content_length(Message.parse(header, "WARC"))
    except MalformedRecordError:
        return
    while chunk := stream.read(min(remaining_bytes, BATCH_BYTES)):
        remaining_bytes -= len(chunk)
        yield chunk


def split_records(content: pa.Buffer) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped file, resuming at the next record after malformed data.

    A truncated or corrupt gzip stream yields one empty record so the data loss is visible downstream.
    """
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                header_lines = [line]
                while header_lines[-1].rstrip(b"\r\n"):
                    header_lines.append(stream.readline())
                header = b"".join(header_lines)
                yield b"".join([header, *_read_block(stream, header)])
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield b""


def _batch_records(records: Iterable[bytes]) -> Iterator[list[tuple[int, bytes]]]:
    batch, size = [], 0
    for number, record in enumerate(records):
        batch.append((number, record))
        if (size := size + len(record)) >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` into one row per record: `file`, `number` and `record`.

    A task loads a whole file into memory and decompresses it incrementally, so each file must be
    under 2 GB on disk.
    """

    def split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for rows in _batch_records(split_records(content.as_buffer())):
                    numbers, records = map(pa.array, zip(*rows))
                    columns = [pa.repeat(file_path, len(rows)), numbers, records]
                    yield pa.record_batch(columns, ["file", "number", "record"])

    configure_workers(spark)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema = "file string, number long, record binary"
    return files_df.select("path", "content").mapInArrow(split_files, schema)


def write_derived_records(
    derived_df: DataFrame, path: str, compression: str = "gzip"
) -> None:
    """Write `derive_records` output as WARC files to a new directory, partitioned by `record_type`."""
    # Derived records are UTF-8, so the text writer can store them. Strip the record terminator
    # because the writer appends it again as the line separator.
    unterminated = substring(
        "record", 1, length("record") - len(RECORD_TERMINATOR)
    ).cast("string")
    records_df = derived_df.filter(col("record").isNotNull()).select(
        "record_type", unterminated
    )
    records_df.write.partitionBy("record_type").text(
        path, compression, RECORD_TERMINATOR
    )
