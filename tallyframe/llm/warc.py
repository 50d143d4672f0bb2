"""Build derivative WARC records from captured web pages.

Each response yields two records that point back to it by its record id: a metadata record
(JSON with title, links, source headers and payload digest) and a conversion record with the
page's plain text. ``write_warc`` writes them as WARC 1.1 files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.html_blocks import parse_page
from tallyframe.session import read_table

_RECORDS = (
    "array<struct<record_type:string,record_id:string,refers_to:string,target_uri:string,source_digest:string,"
    "block_digest:string,content_type:string,content:string,headers:string>>"
)
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _urn(*parts: str | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(parts))}>"


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def derive(
    page_id: str | None,
    url: str | None,
    html: str | None,
    date: str | None = None,
    source_headers: str | None = None,
    record_id: str | None = None,
    payload_digest: str | None = None,
) -> list[dict]:
    """The metadata and the conversion record of one response. A missing payload digest is made from
    the page, a missing record id from all that tells one capture from another."""
    page, payload = parse_page(html), (html or "").encode("utf-8", "replace")
    source_id, source_digest = _one_line(record_id), _one_line(payload_digest) or digest(payload)
    source_id = source_id or _urn("response", page_id, url, date, source_digest)
    metadata = {
        "title": page.title,
        "links": page.links,
        "payload_length": len(payload),
        "payload_digest": source_digest,
        "source_headers": source_headers,
    }
    contents = [
        ("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
        ("conversion", "text/plain; charset=utf-8", "\n".join(b.text for b in page.blocks)),
    ]
    records = []
    for kind, content_type, content in contents:
        block = content.encode("utf-8", "replace")
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": _urn(kind, source_id),
            "WARC-Date": date or _UNKNOWN_DATE,
            "WARC-Refers-To": source_id,
            "WARC-Target-URI": _one_line(url),
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
            "Content-Length": str(len(block)),
        }
        records.append(
            {
                "record_type": kind,
                "record_id": fields["WARC-Record-ID"],
                "refers_to": source_id,
                "target_uri": url,
                "source_digest": source_digest,
                "block_digest": fields["WARC-Block-Digest"],
                "content_type": content_type,
                "content": block.decode(),
                "headers": "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v),
            }
        )
    return records


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``responses`` (page_id, url, html; optional ``date`` as
    WARC text, ``http_headers``, and the response's own ``record_id`` and ``payload_digest``): page_id and the record's fields.

    NULL columns count as absent and a NULL page as empty; repeated rows give equal records;
    other columns are ignored.
    """
    names = ("date", "http_headers", "record_id", "payload_digest")
    optional = [F.col(c).cast("string") if c in responses.columns else F.lit(None).cast("string") for c in names]

    @F.arrow_udf(_RECORDS)
    def derived(
        ids: pa.Array, urls: pa.Array, pages: pa.Array, dates: pa.Array, headers: pa.Array, sources: pa.Array, digests: pa.Array
    ) -> pa.Array:
        names = [part.split(":")[0] for part in _RECORDS[13:-2].split(",")]
        kind = pa.list_(pa.struct([(name, pa.string()) for name in names]))
        columns = [c.to_pylist() for c in (ids, urls, pages, dates, headers, sources, digests)]
        return pa.array([derive(*row) for row in zip(*columns)], kind)

    records = derived(F.col("page_id").cast("string"), "url", "html", *optional)
    return responses.select("page_id", F.explode(records).alias("r")).select("page_id", "r.*")


def gzip_member(record: bytes) -> bytes:
    """A record as a gzip member of its own that ends with a zero byte.

    A member ends with its length in four bytes, the highest last: zero below 16 MB. A longer record
    is followed by an empty member, which ends with a zero, too.
    """
    packed = gzip.compress(record, mtime=0)
    return packed if packed[-1] == 0 else packed + gzip.compress(b"", mtime=0)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files below the new folder ``path``, one per partition, with a
    gzip member for each record, so that readers can start at any of them.

    The files are written by Spark's text writer, which ends each row with the zero byte that
    its member lacks; their names end in ``.txt``.
    """

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        return pa.array([gzip_member(r)[:-1] for r in rows.to_pylist()], pa.binary())

    record = F.concat("headers", F.lit("\r\n"), "content", F.lit("\r\n\r\n")).cast("binary")
    records.select(packed(record).cast("string").alias("value")).write.option("lineSep", "\0").text(path)


def page_derivatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metadata and plain-text conversion records of every stored page."""
    return derivative_records(read_table(spark, tables_dir, "pages"))
