"""Derive metadata and plain-text conversion records from WARC response records."""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nvl
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from eventlens.llm.documents import configure_workers
from eventlens.llm.ragged import text_slices
from eventlens.llm.warc.pages import Page, decode_content, parse_html
from eventlens.llm.warc.records import (
    MalformedRecordError,
    Message,
    decode_response_body,
    digest_matches,
    compute_digest,
    decode_transfer_encoding,
    format_record,
    parse_record,
)

HTML_TYPES = ("text/html", "application/xhtml+xml")
CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}

DERIVED_SCHEMA = """record_type string, record_id string, refers_to string, target_uri string, date string,
block_digest string, source_payload_digest string, problem string, record binary"""


class _DerivedRecord(NamedTuple):
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    date: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    record: bytes | None = None


def derive_record_id(source_id: str, record_type: str) -> str:
    """Return a deterministic id for a derived record, so that reruns produce identical bytes."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{record_type}').urn}>"


def _extract_page(response: Message) -> Page | None:
    content_type = response.fields.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*HTML_TYPES, "text/plain"):
        return None
    text = decode_content(decode_response_body(response), content_type)
    return parse_html(text) if media_type in HTML_TYPES else Page(text)


def _resolve_digests(
    source: Message, response: Message
) -> dict[str, str | bool | None]:
    """Return the source's digests, computing missing ones and verifying the declared ones."""
    block_digest, payload_digest = (
        source.fields.get(f"warc-{part}-digest") for part in ("block", "payload")
    )
    entity_body = decode_transfer_encoding(response)
    # Archives differ on whether the payload includes its transfer encoding, so accept either form.
    payload_verified = digest_matches(payload_digest, entity_body) or digest_matches(
        payload_digest, response.body
    )
    return {
        "block": block_digest or compute_digest(source.body),
        "block_verified": digest_matches(block_digest, source.body),
        "payload": payload_digest or compute_digest(entity_body),
        "payload_verified": payload_verified,
    }


def _derive_from_response(source: Message) -> Iterator[_DerivedRecord]:
    source_id = source.fields.get("warc-record-id")
    date = source.fields.get("warc-date")
    if not (source_id and date):
        raise MalformedRecordError("no WARC-Record-ID or WARC-Date")
    uri = source.fields.get("warc-target-uri")
    response = Message.parse(source.body, "HTTP")
    digests = _resolve_digests(source, response)
    page, problem = None, "digest differs" if False in digests.values() else None
    try:
        page = _extract_page(response)
    except MalformedRecordError as error:
        problem = str(error)

    def build_record(record_type: str, text: str) -> _DerivedRecord:
        block = text.encode(errors="replace")
        record_id = derive_record_id(source_id, record_type)
        digest = compute_digest(block)
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": uri,
            "WARC-Date": date,
            "WARC-Block-Digest": digest,
            "Content-Type": CONTENT_TYPES[record_type],
        }
        field_values = (
            record_type,
            record_id,
            source_id,
            uri,
            date,
            digest,
            digests["payload"],
            problem,
        )
        return _DerivedRecord(*field_values, format_record(headers.items(), block))

    metadata = {
        "warc": {"version": source.first_line, "headers": source.headers},
        "http": {"status_line": response.first_line, "headers": response.headers},
        "digests": digests,
    }
    if page:
        yield (conversion := build_record("conversion", page.text))
        metadata["conversion"] = {
            "id": conversion.record_id,
            "digest": conversion.block_digest,
        }
        metadata["page"] = {"title": page.title, "links": page.links}
    yield build_record(
        "metadata", json.dumps(metadata, ensure_ascii=False, separators=(",", ":"))
    )


def _derive_from_bytes(data: bytes) -> list[_DerivedRecord]:
    try:
        source = parse_record(data)
        is_response = source.fields.get("warc-type", "").lower() == "response"
        return list(_derive_from_response(source)) if is_response else []
    except MalformedRecordError as error:
        return [_DerivedRecord(problem=str(error))]


def derive_records(
    records_df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive linked records from the responses in the binary `record` column, without a shuffle.

    Each response produces a `metadata` record whose JSON contains the WARC and HTTP headers in
    order, the digests, and the page's title and links. An HTML or plain-text response also produces
    a `conversion` record with its full text (possibly empty), which the metadata references. Both
    refer to the response and keep its target URI and date. Other record types produce no rows.

    Returns `passthrough_cols`, except those that collide with an output column, followed by
    `record_type`, `record_id`, `refers_to`, `target_uri`, `date`, `block_digest`,
    `source_payload_digest`, `problem` and `record`. `problem` reports a digest mismatch or an
    undecodable body. A null, empty or malformed record produces one row in which `problem` is the
    only derived column set. Duplicate records produce duplicate rows.
    """
    configure_workers(records_df.sparkSession)
    derived_schema = StructType.fromDDL(DERIVED_SCHEMA)
    retained_cols = [
        name for name in passthrough_cols if name.lower() not in derived_schema.names
    ]
    source_df = records_df.select(
        *retained_cols, nvl(col("record").cast("binary"), lit(b""))
    )
    schema = StructType([*source_df.schema[:-1], *derived_schema])

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch.columns[-1]):
                *passthrough, records = batch[row_slice].columns
                derived = pa.array(
                    map(_derive_from_bytes, records.to_pylist()),
                    pa.list_(to_arrow_type(derived_schema)),
                )
                parent_indices = derived.value_parent_indices()
                columns = [
                    *(column.take(parent_indices) for column in passthrough),
                    *derived.values.flatten(),
                ]
                yield pa.record_batch(columns, schema.names)

    return source_df.mapInArrow(derive_batches, schema)
