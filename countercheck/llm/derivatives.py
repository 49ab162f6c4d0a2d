"""Build metadata (WAT) and plain-text conversion (WET) records from a crawl's responses."""

import json
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from countercheck.llm.rows import flatten_row
from countercheck.llm.warc import VERSION, Message, digest, verify_digest, parse_record
from countercheck.llm.web_pages import decode, decode_http_body, parse_page

_HTML_TYPES = ("text/html", "application/xhtml+xml")
# HTTP success status codes whose responses have a body.
_SUCCESS_STATUS_CODES = ("200", "201", "202", "203", "206")
_RESPONSES_PER_BATCH = 512


class DerivedRecord(NamedTuple):
    """A derived record and the fields that link it to its source response."""

    warc_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    block_digest: str | None = None
    source_payload_digest: str | None = None
    problem: str | None = None
    content: str | None = None
    record: bytes | None = None


_DERIVED_ARROW_TYPE = pa.struct(
    dict.fromkeys(DerivedRecord._fields, pa.string()) | {"record": pa.binary()}
)


def derive_records(records: DataFrame, max_payload_bytes: int = 256 << 20) -> DataFrame:
    """Convert each response in the `record` column to `DerivedRecord` rows, without a shuffle.

    Every response produces a `metadata` record: JSON with all its WARC and HTTP headers in order,
    its digests, and an HTML page's title, meta tags and links. A successful HTML or plain-text
    response also produces a `conversion` record with the full text. Both reference the response in
    WARC-Refers-To and keep its URI and date. Their ids are derived deterministically from the
    response id, so reruns and duplicate rows produce the same records. Other record types are
    skipped.

    A digest mismatch, or a payload that is unreadable or decompresses to over `max_payload_bytes`,
    is reported in `problem`. A null or malformed record produces one row with only `problem` set.
    Other columns are passed through, unless an output column has the same name.
    """

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                raw_records = chunk["record"].to_pylist()
                results = [
                    derive_from_record(raw, max_payload_bytes) for raw in raw_records
                ]
                source_idx = pa.array(
                    [i for i, group in enumerate(results) for _ in group], pa.int32()
                )
                flattened = pa.array(
                    [record for group in results for record in group],
                    _DERIVED_ARROW_TYPE,
                )
                yield pa.record_batch(
                    {"row": chunk["row"].take(source_idx), "made": flattened}
                )

    # Pack the pass-through columns into a struct, replacing the large record with a placeholder.
    input_df = records.select(
        F.struct("*").withField("record", F.lit(True)).alias("row"), "record"
    )
    schema_df = input_df.select(
        "row", F.lit(None).cast(from_arrow_type(_DERIVED_ARROW_TYPE)).alias("made")
    )
    derived_df = input_df.mapInArrow(convert_batches, schema_df.schema)
    return flatten_row(derived_df.select("row", "made.*"), *DerivedRecord._fields)


def derive_from_record(
    raw: bytes | None, max_payload_bytes: int
) -> list[DerivedRecord]:
    """Return the rows that `derive_records` produces for one raw WARC record."""
    try:
        source = parse_record(raw or b"")
    except ValueError as error:
        return [DerivedRecord(problem=str(error))]
    warc_headers = source.by_name()
    if warc_headers.get("warc-type") != "response":
        return []
    if not (warc_headers.get("warc-record-id") and warc_headers.get("warc-date")):
        return [DerivedRecord(problem="no WARC-Record-ID or WARC-Date")]

    metadata, text, problems = _parse_response(source, max_payload_bytes)
    envelope = {"WARC-Header-Metadata": source.fields, "Payload-Metadata": metadata}
    blocks = [("metadata", "application/json", json.dumps({"Envelope": envelope}))]
    if text is not None:
        blocks.append(("conversion", "text/plain; charset=utf-8", text))
    template = DerivedRecord(
        refers_to=warc_headers["warc-record-id"],
        target_uri=warc_headers.get("warc-target-uri"),
        source_payload_digest=warc_headers.get(
            "warc-payload-digest", metadata.get("Payload-Digest")
        ),
        problem="; ".join(problems) or None,
    )
    return [
        _build_derived_record(template, warc_headers["warc-date"], *block)
        for block in blocks
    ]


def _parse_response(
    source: Message, max_payload_bytes: int
) -> tuple[dict, str | None, list[str]]:
    """Return a response's metadata, its plain text (if any) and a list of errors."""
    warc_headers, metadata, problems = source.by_name(), {}, []

    def record_and_verify_digest(part: str, data: bytes) -> None:
        actual = metadata[f"{part}-Digest"] = digest(data)
        expected = warc_headers.get(f"warc-{part.lower()}-digest")
        if expected != actual and verify_digest(expected, data) is False:
            problems.append(f"wrong WARC-{part}-Digest")

    record_and_verify_digest("Block", source.body)
    try:
        if not source.body.startswith(b"HTTP/"):
            raise ValueError("not an HTTP response")
        response = Message.parse(source.body)
        status = response.first_line.partition(" ")[2][:3]
        metadata |= {
            "Status": status,
            "Headers": response.fields,
            "Length": len(response.body),
        }
        record_and_verify_digest("Payload", response.body)

        http_headers = response.by_name()
        content_type = http_headers.get("content-type", _HTML_TYPES[0]).lower()
        if not content_type.startswith((*_HTML_TYPES, "text/plain")):
            return metadata, None, problems
        text = decode(
            decode_http_body(response.body, http_headers, max_payload_bytes),
            content_type,
        )
        if content_type.startswith(_HTML_TYPES):
            text, title, metas, links = parse_page(text)
            metadata["HTML-Metadata"] = {"Title": title, "Metas": metas, "Links": links}
    except ValueError as error:
        return metadata, None, [*problems, str(error)]
    return metadata, text if status in _SUCCESS_STATUS_CODES else None, problems


def _build_derived_record(
    template: DerivedRecord, date: str, warc_type: str, content_type: str, content: str
) -> DerivedRecord:
    block = content.encode(errors="replace")
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{template.refers_to}#{warc_type}')}>"
    block_digest = digest(block)
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": template.target_uri,
        "WARC-Refers-To": template.refers_to,
        "WARC-Block-Digest": block_digest,
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    record = Message(VERSION, [field for field in fields.items() if field[1]], block)
    return template._replace(
        warc_type=warc_type,
        record_id=record_id,
        block_digest=block_digest,
        content=block.decode(),
        record=record.to_bytes(),
    )
