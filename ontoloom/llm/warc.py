"""Web pages as WARC archives: written in deterministic shards, read back with their digests checked.

Every record is a gzip member of its own. A payload that occurs more than once
is stored with the page of the smallest id; the other pages' records are
revisits that refer to it. Shards follow from the pages alone, so a second run,
with any number of partitions, writes the same files.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import join_spread
from .running import stored
from .shared_files import new_file, read_file, write_with_manifest
from .sharding import balanced_shards

LEAST_SHARED_BYTES = 100
SHARD_BYTES = 128 << 20
FILE_BYTES = 64 << 20
MANIFEST = "shard int, number int, name string, records bigint, bytes bigint, sha256 string"
RECORD = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
          "record_type": pa.string(), "refers_to": pa.int64()}
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def place_key() -> Column:
    """A page's place in the archives: digits that sort like its id, null first and negative ones included, then its digest."""
    ordered_id = F.lpad(F.hex(F.col("page_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(ordered_id, F.lit("")), F.lit("/"), F.sha2(F.coalesce("html", F.lit("")), 256))


def page_keys(pages: DataFrame) -> DataFrame:
    """Each page's place in the order of the archives, with its payload's digest and size but not the payload.

    `key` sorts by page_id, then by digest. A null html is an empty payload.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")
    return pages.select(F.col("page_id").cast("long"), place_key().alias("key"), size.alias("bytes")).withColumn("digest", F.substring_index("key", "/", -1))


def revisits(keys: DataFrame, n_pages: int) -> DataFrame:
    """Keys of the pages that repeat another page's payload, with the page that they refer to.

    Of pages with the same payload of 100 bytes or more, those with the
    smallest page_id keep it, and the others refer to it.
    """
    large = keys.where(F.col("bytes") >= LEAST_SHARED_BYTES).select("key", "page_id", "digest")
    shared = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    found = join_spread(large, shared, "digest", n_pages).where(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")))
    return found.select("key", "first_id").distinct()


def _record_name(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}')}>"


def _record(row: dict, date: str) -> bytes:
    """One compressed record with freshly made headers and digests."""
    payload = (row["payload"] or "").encode()
    block = _HTTP + payload
    revisit = row["record_type"] == "revisit"
    digest = row["payload_digest"] if revisit else hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": _record_name(row["page_id"], digest), "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"] or f"urn:page:{row['page_id']}", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Page-ID": row["page_id"], "X-Payload-Length": row["payload_bytes"],
    }
    if row["url"] is None:
        headers["X-No-URI"] = "true"
    if revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_name(row["refers_to"], digest), "X-Refers-To-Page-ID": row["refers_to"],
        }
    headers |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page below `folder` and return the manifest.

    Pages are sorted by id (nulls first), then by digest, and cut into shards of
    about `shard_bytes` of payload. A shard rolls to a new file once a file's
    compressed size reaches `file_bytes`. `date` is the records' capture date.
    """
    keys = stored(page_keys(pages), "page_keys")
    sizes = keys.select("key", (F.col("bytes") + 500).alias("size"))
    size, n_pages = sizes.agg(F.sum("size"), F.count("*")).first()
    shards = (size or 0) // shard_bytes + 1
    begins = []
    if shards > 1:
        first = balanced_shards(sizes, ["key"], "size", shards).groupBy("shard").agg(F.min("key").alias("key"))
        begins = sorted(r["key"] for r in first.collect())[1:]  # one key per shard

    @F.arrow_udf("int")
    def shard_of(keys: pa.Array) -> pa.Array:
        return pa.array([bisect_right(begins, k) for k in keys.to_pylist()], pa.int32())

    def page_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """The rows of pages, each with what the row before it says about a revisit."""
        revisit = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            if not row["is_page"]:
                revisit = row
                continue
            again = revisit.get("key") == row["key"]
            digest, payload = row["key"].partition("/")[2], row["payload"] or ""
            yield row | {
                "payload_digest": digest, "payload_bytes": len(payload.encode()), "payload": None if again else payload,
                "record_type": "revisit" if again else "response", "refers_to": revisit["first_id"] if again else None,
            }

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = page_rows(batches)
        row, number, shard = next(rows, None), 0, None
        while row:
            number = number + 1 if row["shard"] == shard else 0
            shard, n, size, digest = row["shard"], 0, 0, hashlib.sha256()
            name = f"pages-{shard:06d}-{number:05d}.warc.gz"
            with new_file(folder, name) as out:
                while row and row["shard"] == shard and size < file_bytes:
                    data = _record(row, date)
                    out.write(data)
                    digest.update(data)
                    n, size, row = n + 1, size + len(data), next(rows, None)
            yield pa.RecordBatch.from_pylist(
                [{"shard": shard, "number": number, "name": name, "records": n, "bytes": size, "sha256": digest.hexdigest()}],
                pa.schema([("shard", pa.int32()), ("number", pa.int32()), ("name", pa.string()), ("records", pa.int64()),
                           ("bytes", pa.int64()), ("sha256", pa.string())]))

    # Payloads move once, to their shard. What is known about revisits travels next to them, in small rows of its own.
    payloads = pages.select(place_key().alias("key"), F.lit(True).alias("is_page"),
                            F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").alias("payload"))
    rows = payloads.unionByName(revisits(keys, n_pages).withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    records = rows.withColumn("shard", shard_of("key")).repartitionById(shards, "shard").sortWithinPartitions("shard", "key", "is_page", "url")
    return write_with_manifest(records, folder, write, MANIFEST)


def parse_archive(file) -> Iterator[dict]:
    """Records of an archive with their payloads; raises if a digest does not match."""
    with gzip.GzipFile(fileobj=file) as lines:
        while version := lines.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {version[:20]!r}")
            headers = {}
            while (line := lines.readline().strip()):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            if f"sha256:{hashlib.sha256(block).hexdigest()}" != headers["WARC-Block-Digest"]:
                raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
            number = lambda key: int(headers[key]) if key in headers else None
            revisit = headers["WARC-Type"] == "revisit"
            payload = None if revisit else block.partition(b"\r\n\r\n")[2]
            digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
            if not revisit and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
            yield {
                "page_id": number("X-Page-ID"), "url": None if "X-No-URI" in headers else headers["WARC-Target-URI"],
                "payload_bytes": number("X-Payload-Length") if revisit else len(payload), "payload_digest": digest,
                "record_type": headers["WARC-Type"], "refers_to": number("X-Refers-To-Page-ID"), "payload": payload,
            }


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in a manifest, one row each. Revisits have a null payload."""
    schema = pa.schema([*RECORD.items(), *[("payload", pa.binary())] * with_payload])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                with read_file(folder, name) as file:
                    rows, size = [], 0
                    for record in parse_archive(file):
                        rows.append({k: record[k] for k in schema.names})
                        size += record["payload_bytes"] * with_payload + 500
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return manifest.select("name").repartition(max(1, manifest.count())).mapInArrow(read, columns + ", payload binary" * with_payload)
