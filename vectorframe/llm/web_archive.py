"""Write pages as WARC archives with a two-level capture index, and read records back through it.

Records are sorted by their key, the URL with its host reversed, and written as
gzip members of one archive per partition.  Index lines in the same order are
cut into compressed blocks; a sparse directory keeps each block's first key and
place.  A lookup finds the archive by its key range, the block by binary search
in the directory, and reads only the byte ranges it needs.

Archives lie in the shared folder named by spark.checkpoint.dir.  A task that
runs again writes a new file, and only files named in the directory are read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorframe.session import work_path

#: Payloads shorter than this are always written in full.
LEAST_SHARED = 100
LINES_PER_BLOCK = 500
#: Bytes of payload per archive.
ARCHIVE_BYTES = 24 << 20
#: Up to this many payloads with copies, their table is broadcast; more are joined by key.
MOST_BROADCAST = 100_000

DIRECTORY = "archive string, first_key string, last_key string, start long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def capture_key(url: Column) -> Column:
    """URL with its host's labels reversed, as in 'org,example,www)/path'; empty for null."""
    parts = r"(?s)^(?:.*?://)?([^/?#]*)(.*)$"
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.coalesce(F.concat(F.concat_ws(",", F.reverse(F.split(host, r"\."))), F.lit(")"), F.regexp_extract(url, parts, 2)), F.lit(""))


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and not path.startswith("file://") else path)


def record(row: dict, date: str) -> bytes:
    """A WARC record: the page as an HTTP response, or a revisit that refers to one."""
    clean = lambda text: text.replace("\r", "%0D").replace("\n", "%0A")
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if row["url"] is None else clean(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "WARC-Page-ID": row["page_id"],
        "WARC-Page-Bytes": len(row["payload"]),
        "WARC-Refers-To-Page-ID": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    if row["record_type"] == "response":
        body += row["payload"]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + f"Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """Columns of RECORD from a record's bytes.  Fails if a payload does not have the stated digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha256:"), lambda k: int(fields[k]) if k in fields else None
    payload = body.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {fields.get('WARC-Page-ID')} does not have its digest")
    return {
        "page_id": number("WARC-Page-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": number("WARC-Page-Bytes"), "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To-Page-ID"), "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of pages (`page_id`, `url`, `html`; other columns are not read) and return the block directory.

    Of records with equal payloads of at least LEAST_SHARED bytes, those with
    the smallest page_id are responses and the others revisits that refer to
    it.  Null html is an empty payload.  Repeated rows each get a record; copies
    of the row with the smallest page_id are responses too.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    shared = pages.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
    shared = shared.filter("n > 1").drop("n").checkpoint()
    if shared.count() <= MOST_BROADCAST:
        shared = F.broadcast(shared)
    revisit = F.col("first_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    records = pages.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", capture_key(F.col("url")).alias("key"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), F.when(revisit, F.col("first_page")).alias("refers_to"),
    )
    size = pages.agg(F.sum(F.octet_length("payload"))).first()[0] or 0

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        store.create_dir(inner)
        name, entries, at = uuid.uuid4().hex, [], 0
        with store.open_output_stream(f"{inner}/{name}.warc.gz", compression=None) as archive:
            for batch in batches:
                for row in batch.to_pylist():
                    deflate = zlib.compressobj(1, wbits=31)
                    packed = deflate.compress(record(row, date)) + deflate.flush()
                    archive.write(packed)
                    entries.append((row["key"], at, len(packed)))
                    at += len(packed)
        blocks, at = [], 0
        with store.open_output_stream(f"{inner}/{name}.index", compression=None) as index:
            for k in range(0, len(entries), LINES_PER_BLOCK):
                lines = entries[k : k + LINES_PER_BLOCK]
                packed = zlib.compress("\n".join(f"{start} {length} {key.replace('%', '%25').replace(chr(10), '%0A')}" for key, start, length in lines).encode())
                index.write(packed)
                blocks.append({"archive": name, "first_key": lines[0][0], "last_key": lines[-1][0], "start": at, "length": len(packed)})
                at += len(packed)
        yield pa.RecordBatch.from_pylist(blocks, pa.schema([*((c, pa.string()) for c in ("archive", "first_key", "last_key")), ("start", pa.int64()), ("length", pa.int64())]))

    ordered = records.repartitionByRange(max(1, -(-size // ARCHIVE_BYTES)), "key", "page_id").sortWithinPartitions("key", "page_id")
    return ordered.mapInArrow(write, DIRECTORY).checkpoint()


def look_up(keys: DataFrame, directory: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """Records of all captures whose key is in keys (`key`, distinct), as columns of RECORD.

    payload: whether to return the payloads of responses; they are checked
    against their digests either way.  Revisits have none.
    """
    ranges = directory.groupBy("archive").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high")).orderBy("low", "high").collect()
    low, high, names = [r.low for r in ranges], [r.high for r in ranges], [r.archive for r in ranges]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Archives hold neighbouring key ranges; a key with many captures may lie in several.
            found = [(names[k], key) for key in batch.column("key").to_pylist() for k in range(bisect_left(high, key), bisect_right(low, key))]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["archive", "key"])

    def read(wanted: pa.Table, blocks: pa.Table) -> pa.Table:
        store, inner = open_store(folder)
        rows = []
        if wanted.num_rows and blocks.num_rows:
            name, keys = wanted.column("archive")[0].as_py(), set(wanted.column("key").to_pylist())
            order = sorted(blocks.to_pylist(), key=lambda b: b["start"])
            first, last = [b["first_key"] for b in order], [b["last_key"] for b in order]
            needed = sorted({k for key in keys for k in range(bisect_left(last, key), bisect_right(first, key))})
            with store.open_input_file(f"{inner}/{name}.index") as index, store.open_input_file(f"{inner}/{name}.warc.gz") as archive:
                for k in needed:
                    lines = zlib.decompress(index.read_at(order[k]["length"], order[k]["start"])).decode().split("\n")
                    for start, length, key in (line.split(" ", 2) for line in lines):
                        if key.replace("%0A", "\n").replace("%25", "%") in keys:
                            row = parse(zlib.decompress(archive.read_at(int(length), int(start)), 31))
                            rows.append(row if payload else row | {"payload": None})
        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        return pa.Table.from_pylist(rows, pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in RECORD.split(", ")]))

    routed = keys.select("key").mapInArrow(route, "archive string, key string")
    return routed.groupBy("archive").cogroup(directory.groupBy("archive")).applyInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and read every record back by its URL."""
    pages, store = spark.read.parquet(f"{folder}/pages.parquet"), work_path(spark, "archives")
    directory = write_archives(pages, store)
    return look_up(pages.select(capture_key(F.col("url")).alias("key")).distinct(), directory, store, payload=False).drop("url", "payload")
