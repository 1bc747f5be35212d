"""WARC archives: a deterministic sharded writer, and a reader that checks what it reads.

Records are range-sorted by page id, one range of ``SHARD_PAGES`` pages per shard, counted exactly. Each task writes its shard as a
series of files, rolled when their compressed size reaches ``FILE_BYTES``; every record is a gzip member
of its own, so readers can start at any. Headers and digests are made anew from the payload,
and the same pages always give the same files, however Spark splits them. A file gets its final name only once it is
complete, and only files listed in the manifest count: that is a table whose rows Spark commits for
the successful attempt of each task, so what a lost executor left behind is never read.

Of records with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the smallest page id holds the
payload and the others are revisits that refer to it. Payloads cross the network once. A null payload counts as
empty. Records with the same page id and payload refer to the first of them; a null page id sorts
first and is never referred to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import math
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadworthy.llm.storage import stored
from roadworthy.session import work_dir
from roadworthy.sources.tables import read_table

FILE_BYTES = 64 << 20
REVISIT_BYTES = 0
SHARD_PAGES = 4000
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, date: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record, compressed. A revisit keeps the HTTP head, which tells the payload's length, but not the payload."""
    digest = base32_sha1(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += b"" if revisit else payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest}')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(6, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


class ShardWriter:
    """Writes one shard's records to numbered files."""

    def __init__(self, folder: str, shard: int):
        self.files, self.root = pa.fs.FileSystem.from_uri(folder)
        self.shard, self.done, self.stream = shard, [], None
        self.files.create_dir(self.root)

    def write(self, record: bytes) -> None:
        if self.stream and self.size + len(record) > FILE_BYTES:
            self.close()
        if not self.stream:
            self.name = f"shard-{self.shard:06d}-{len(self.done):04d}.warc.gz"
            self.temporary = f"{self.root}/_{uuid.uuid4().hex}.{self.name}"
            self.stream, self.size, self.records = self.files.open_output_stream(self.temporary, compression=None), 0, 0
        self.stream.write(record)
        self.size, self.records = self.size + len(record), self.records + 1

    def close(self) -> None:
        if self.stream:
            self.stream.close()
            self.files.move(self.temporary, f"{self.root}/{self.name}")
            self.done.append((self.name, self.records, self.size))
            self.stream = None


def shard_starts(pages: DataFrame) -> list[float]:
    """The smallest page id of each shard but the first: every ``SHARD_PAGES``-th id in order.

    Spark's own range bounds come from samples that differ between runs. Here they only spread the sorting of the
    ids, whose places then follow from the sizes of the parts.
    """
    ordered = pages.select("page_id").repartitionByRange("page_id").sortWithinPartitions("page_id")
    # The number holds the part in its upper 31 bits and the place within it in the others.
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "page-order")
    part = F.shiftright("place", 33).alias("part")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("n")).select("part", before.alias("before"))
    rank = F.col("before") + F.col("place") - F.shiftleft("part", 33)
    starts = placed.withColumn("part", part).join(sizes, "part").where((rank > 0) & (rank % SHARD_PAGES == 0))
    return [row[0] for row in starts.select(F.col("page_id").cast("double").alias("start")).dropna().distinct().orderBy("start").collect()]


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes (page_id, url, html) rows to ``folder``; returns the manifest (file, records, bytes)."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    sums = stored(pages.select("page_id", F.sha1(payload).alias("sum"), F.length(payload).alias("size")), "payload-sums")
    same = ["sum", "size"]
    firsts = sums.where(F.col("size") >= REVISIT_BYTES).groupBy(*same).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = sums.join(firsts.where("n > 1"), same).select("page_id", "sum", "first").distinct()
    # What a page's record refers to travels ahead of the page into the same shard.
    notes = repeats.select("page_id", F.lit(0).alias("turn"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "sum", "first")
    rows = pages.select(
        "page_id", F.lit(1).alias("turn"), "url", payload.alias("payload"), F.lit(None).cast("string").alias("sum"), F.lit(None).cast("bigint").alias("first")
    )
    starts = shard_starts(sums)
    # It takes at least two ranges; a single shard gets both.
    find_shard = Bucketizer(splits=[-math.inf, *(starts or [0.0]), math.inf], inputCol="id", outputCol="shard")
    placed = find_shard.transform(notes.union(rows).withColumn("id", F.coalesce(F.col("page_id").cast("double"), F.lit(-math.inf))))
    placed = placed.repartitionById(len(starts) + 1, F.col("shard").cast("int")).drop("id", "shard")
    ordered = placed.sortWithinPartitions("page_id", "turn", "url", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ShardWriter(folder, TaskContext.get().partitionId())
        page, known, written = None, {}, set()
        for batch in batches:
            for page_id, turn, url, data, sum_, first in zip(*batch.columns):
                page_id, data = page_id.as_py(), data.as_py()
                if page_id != page:
                    page, known, written = page_id, {}, set()
                if turn.as_py() == 0:
                    known[sum_.as_py()] = first.as_py()
                    continue
                own = hashlib.sha1(data).hexdigest()
                first_id = known.get(own)
                revisit = first_id is not None and (first_id != page_id or own in written)
                written.add(own)
                writer.write(warc_record(page_id, url.as_py(), data, date, first_id if revisit else None, revisit))
        writer.close()
        names, records, sizes = zip(*writer.done) if writer.done else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())], ["file", "records", "bytes"]
        )

    return stored(ordered.mapInArrow(write, "file string, records bigint, bytes bigint"), "archive-manifest")


def read_records(stream) -> Iterator[tuple]:
    """The records of one archive file, in the columns of ``RECORDS``; fails if a payload doesn't match its digest."""

    def head() -> dict[str, str]:
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")) != b"":
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        return fields

    number = lambda text: None if text is None else int(text)
    while stream.readline():
        fields = head()
        block = stream.read(int(fields["content-length"]))
        stream.readline(), stream.readline()
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and (len(payload) != size or base32_sha1(payload) != digest):
            raise ValueError(f"damaged record {fields['warc-record-id']}")
        url = fields.get("warc-target-uri")
        yield (
            number(fields.get("page-id")),
            None if url is None else urllib.parse.unquote(url),
            size,
            digest,
            fields["warc-type"],
            number(fields.get("refers-to-page-id")),
        )


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """One row per record of the files that the manifest lists; each file is read as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pa.fs.FileSystem.from_uri(folder)
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [part.split()[0] for part in RECORDS.split(", ")]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows = []
                with files.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for record in read_records(stream):
                        rows.append(record)
                        if len(rows) == 1000:
                            yield pack(rows)
                            rows = []
                if rows:
                    yield pack(rows)

    return manifest.repartition(max(1, manifest.count()), "file").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to archives and read back."""
    archive = work_dir(spark, "corpus", "archive", fresh=True)
    manifest = write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), archive)
    return read_archives(manifest, archive).drop("url")
