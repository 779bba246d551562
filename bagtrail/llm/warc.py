"""WARC archives with a two-level capture index.

Captures are sorted by URL key, the host's labels reversed, so a site's pages lie together. Tasks write
them as gzip members and note key, place and length of each in index blocks, compressed too. The sparse
directory has one row per block: its first and last key and where it lies. A look-up finds the block in
the directory, searches inside it, and reads just the ranges it needs.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bagtrail.llm.common import join_ids, read_tasks, run_dir, stage

# Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
# Captures per index block.
BLOCK = 500
DIRECTORY = ("first_key string, last_key string, index_file string, offset long, length long, archive string, "
             "captures int")


def url_key(url: Column, page_id: Column) -> Column:
    """Sort key: reversed host, then the rest of the URL; the id tells repeated URLs apart."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://", "")
    host = F.lower(F.regexp_extract(rest, r"(?s)^[^/?#]*", 0))
    tail = F.regexp_replace(rest, r"(?s)^[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), tail, F.lit(" "),
                    F.lpad(F.coalesce(page_id.cast("string"), F.lit("")), 20, "0"))


def record(kind: str, capture, when: str) -> bytes:
    """One WARC record, without its compression. A revisit keeps the HTTP header and refers to the response."""
    payload = capture.html.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    digest = base64.b32encode(bytes.fromhex(capture.digest)).decode()
    # A line break would end the header early.
    uri = (capture.url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{capture.page_id or ''}>", f"WARC-Date: {when}",
            f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if kind == "revisit":
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{capture.refers_to}>"]
    return "\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What a record says: its header fields, the HTTP header's payload length and the payload."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return {"fields": fields, "length": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload}


def write_archives(pages: DataFrame, folder: str, *, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per page below ``folder``, which all executors share; return the directory.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the largest id is stored and
    the others refer to it. Null payloads count as empty; null ids are kept and rank lowest. Repeated rows get a
    record each, all of them stored in full if they have the largest id. A task that is run again writes new
    files, and the directory names only those of the run that succeeded.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    digests = stage(pages.select(F.col(id_col).alias("page_id"), F.sha1(payload).alias("digest"))
                    .where(F.octet_length(payload) >= REVISIT_BYTES), f"{folder}/digests")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = stage(digests.join(last, "digest").where("refers_to IS NOT NULL AND NOT page_id <=> refers_to")
                    .select("page_id", "digest", "refers_to").distinct(), f"{folder}/repeats")
    captures = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.sha1(payload).alias("digest"),
                            F.coalesce(F.col(html_col), F.lit("")).alias("html"), url_key(F.col(url_col), F.col(id_col)).alias("key"))
    # As text, ids pass through pandas unchanged beside nulls.
    captures = join_ids(captures, repeats, ["page_id", "digest"], "left").withColumns(
        {c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    target = f"{folder}/archives"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files = path = archive = index = None
        lines: list[str] = []
        blocks: list[tuple] = []

        def close_block() -> None:
            data = zlib.compress("\n".join(lines).encode())
            keys = [json.loads(lines[k])[0] for k in (0, -1)]
            blocks.append((*keys, f"{path}.idx", index.tell(), len(data), f"{path}.warc.gz", len(lines)))
            index.write(data)
            lines.clear()

        for frame in frames:
            if files is None:
                files, root = fs.FileSystem.from_uri(target)
                files.create_dir(root, recursive=True)
                path = f"{root}/{uuid.uuid4().hex}"
                archive = files.open_output_stream(f"{path}.warc.gz", compression=None)
                index = files.open_output_stream(f"{path}.idx", compression=None)
            for c in frame.itertuples():
                kind = "response" if pd.isna(c.refers_to) else "revisit"
                data, at = gzip.compress(record(kind, c, when), 4), archive.tell()
                archive.write(data)
                lines.append(json.dumps([c.key, at, len(data)]))
                if len(lines) == BLOCK:
                    close_block()
        if files is not None:
            if lines:
                close_block()
            archive.close()
            index.close()
            yield pd.DataFrame(blocks, columns=[c.split()[0] for c in DIRECTORY.split(", ")])

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    return stage(ordered.mapInPandas(write, DIRECTORY), f"{folder}/directory")


def read_captures(directory: DataFrame, folder: str, urls: list[str] | None = None) -> DataFrame:
    """Read records by range: all, or those of the given URLs.

    Returns ``(page_id, url, record_type, payload_bytes, payload_digest, refers_to, payload)``; a revisit's payload
    is null. A payload that doesn't match its digest raises an error.
    """
    spark = directory.sparkSession
    wanted: list[str] | None = None
    if urls is not None:
        rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"), F.lit("")).alias("k"))
        wanted = sorted({r.k.rpartition(" ")[0] + " " for r in rows.collect()})
        fits = F.lit(False)
        for k in wanted:
            fits = fits | ((F.col("first_key") <= k + "~") & (F.col("last_key") >= k))
        directory = directory.where(fits)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for block in frame.itertuples():
                with files.open_input_file(block.index_file) as source:
                    lines = [json.loads(x) for x in zlib.decompress(source.read_at(block.length, block.offset)).split(b"\n")]
                if wanted is not None:
                    keys = [x[0] for x in lines]
                    lines = [x for k in wanted for x in lines[bisect.bisect_left(keys, k):bisect.bisect_right(keys, k + "~")]]
                rows = []
                with files.open_input_file(block.archive) as source:
                    for _, offset, length in lines:
                        got = parse(gzip.decompress(source.read_at(length, offset)))
                        fields, payload = got["fields"], got["payload"]
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To")
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged record at {offset} of {block.archive}")
                        page_id = fields["WARC-Record-ID"][10:-1]
                        rows.append((int(page_id) if page_id else None, fields.get("WARC-Target-URI", ""), kind, got["length"],
                                     digest, int(refers[10:-1]) if refers else None, payload if kind == "response" else None))
                yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "payload_bytes", "payload_digest",
                                                  "refers_to", "payload"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    blocks = directory.count()
    tasks = read_tasks(spark, blocks, blocks << 24)  # 500 pages take some 16 MB
    return directory.repartition(tasks).mapInPandas(
        read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
              "payload binary")


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and report what the archives hold."""
    folder = run_dir(spark, "warc")
    directory = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_captures(directory, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
