"""Web archives (WARC 1.1) written by many tasks, and read back.

Pages are sorted by id and cut into shards: ranges of ids whose compressed
payloads add up to about ``roll_bytes``. The shards depend on the pages alone,
not on the number of tasks. Every shard is written by one task as one gzip file
under a temporary name; after the last one is complete, the files get their
final names and a manifest lists them. A reader trusts the manifest, so it never
sees a half-written archive.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewyield.llm.common import new_dir, read_table

# Payloads shorter than this are stored each time: a reference would be as long.
LEAST_SHARED = 100

# Compressed payload per file; a reader holds one file at a time.
ROLL_BYTES = 16 << 20

# Ids per block of a shard, and per range that shards never cross.
BLOCK_IDS, RANGE_IDS = 256, 1 << 20

RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "payload string")


def _packed(payload: Column) -> Column:
    """Compressed payloads: the form in which they move between tasks."""
    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        return pa.array([zlib.compress(t.as_buffer(), 1) for t in texts], pa.binary())
    return pack(payload)


def _unpacked(packed: Column) -> Column:
    @F.arrow_udf("string")
    def unpack(payloads: pa.Array) -> pa.Array:
        return pa.array([zlib.decompress(p.as_buffer()).decode("utf-8") if p.is_valid else None for p in payloads], pa.string())
    return unpack(packed)


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record(date: str) -> Column:
    """The text of a record without the two line ends after it. Digests and lengths are made anew from the payload."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _header("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    profile = F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))),
        _header("WARC-Profile", profile),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%s>", F.col("refers_to").cast("string")))),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)


def _shards(pages: DataFrame, roll_bytes: int) -> DataFrame:
    """The shard of each block of ids, from the compressed sizes of the blocks before it in its range."""
    sizes = pages.groupBy("id_range", "id_block").agg(F.sum(F.octet_length("packed")).alias("bytes"))
    before = Window.partitionBy("id_range").orderBy("id_block").rowsBetween(Window.unboundedPreceding, -1)
    full = F.floor(F.coalesce(F.sum("bytes").over(before), F.lit(0)) / roll_bytes)
    return sizes.select("id_block", F.format_string("%012d-%06d", "id_range", full).alias("shard"))


def write_archive(pages: DataFrame, path: str, roll_bytes: int = ROLL_BYTES,
                  date: str = "1970-01-01T00:00:00Z") -> list[str]:
    """Write ``page_id, url, html`` to archive files in the new folder ``path``; returns the files.

    A null html is an empty payload, and a null url leaves out its header. Of
    pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the
    smallest id is stored and the others refer to it. Pages without an id are
    stored like others and come first.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"), "url", _packed(payload).alias("packed"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.unhex(F.sha2(payload.cast("binary"), 256)).alias("digest"),
        F.floor(F.coalesce("page_id", F.lit(0)) / BLOCK_IDS).alias("id_block"),
        F.floor(F.coalesce("page_id", F.lit(0)) / RANGE_IDS).alias("id_range"))
    first = (pages.where(F.col("payload_bytes") >= LEAST_SHARED).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Shards and references are settled per block of ids, without payloads, so that those need only one join.
    shared = (pages.where("page_id is not null").select("id_block", "digest").join(first, "digest")
              .groupBy("id_block").agg(F.map_from_entries(F.collect_set(F.struct("digest", "first_id"))).alias("first_ids")))
    blocks = _shards(pages, roll_bytes).join(shared, "id_block", "left")
    first_id = F.col("first_ids")[F.col("digest")]
    placed = (pages.join(blocks, "id_block").withColumn("refers_to", F.when(F.col("page_id") != first_id, first_id))
              .select("shard", "page_id", "url", "refers_to", "payload_bytes", "digest",
                      F.when(F.col("refers_to").isNull(), F.col("packed")).alias("packed")))
    held = f"{path}/_incomplete"
    (placed.repartition("shard").sortWithinPartitions("shard", "page_id", "url", "digest")
     .withColumns({"payload": _unpacked(F.col("packed")), "payload_digest": F.lower(F.hex("digest"))})
     .select("shard", _record(date).alias("value"))
     .write.partitionBy("shard").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(held))
    return _commit(spark, held, path)


def _commit(spark: SparkSession, held: str, path: str) -> list[str]:
    """Give complete files their final names, then write the manifest that makes them count."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(held)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    for shard in sorted((s.getPath() for s in fs.listStatus(folder) if s.isDirectory()), key=lambda p: p.getName()):
        name = shard.getName().removeprefix("shard=")
        for i, part in enumerate(s.getPath() for s in fs.listStatus(shard) if s.getPath().getName().startswith("part-")):
            target = f"{path}/pages-{name}-{i:03d}.warc.gz"
            if not fs.rename(part, jvm.org.apache.hadoop.fs.Path(target)):
                raise OSError(f"{target} could not be written")
            files.append(target)
    draft, manifest = (jvm.org.apache.hadoop.fs.Path(f"{path}/{name}") for name in ("_manifest", "manifest.json"))
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps({"files": [f.rpartition("/")[2] for f in files]}, indent=1).encode()))
    out.close()
    if not fs.rename(draft, manifest):
        raise OSError(f"{path}/manifest.json could not be written")
    return files


def archive_files(spark: SparkSession, path: str) -> list[str]:
    """The complete files of an archive, from its manifest."""
    text = "\n".join(r.value for r in spark.read.text(f"{path}/manifest.json").collect())
    return [f"{path}/{name}" for name in json.loads(text)["files"]]


def records_of(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an uncompressed stream. Raises ``ValueError`` on a damaged one."""
    while line := stream.readline():
        if line == b"\r\n":
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) != size or hashlib.sha256(block).hexdigest() != headers["warc-block-digest"].rpartition(":")[2]:
            raise ValueError(f"damaged record {headers.get('warc-record-id')}")
        yield headers, block


def _page_id(header: str | None) -> int | None:
    digits = (header or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                      ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for headers, block in records_of(gzip.GzipFile(fileobj=pa.BufferReader(content.as_buffer()))):
                http, _, payload = block.partition(b"\r\n\r\n")
                digest, length = hashlib.sha256(payload).hexdigest(), len(payload)
                if headers["warc-type"] == "revisit":
                    digest = headers["warc-payload-digest"].rpartition(":")[2]
                    length = int(http.lower().rpartition(b"content-length:")[2])
                rows.append((_page_id(headers["warc-record-id"]), headers.get("warc-target-uri"), headers["warc-type"],
                             _page_id(headers.get("warc-refers-to")), length, digest, payload.decode("utf-8")))
                size += len(payload)
                if size >= 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ids, type, and size and digest of the full payload; revisits have no payload."""
    files = archive_files(spark, path)
    if not files:
        return spark.createDataFrame([], RECORDS)
    return spark.read.format("binaryFile").load(files).select("content").mapInArrow(_read, RECORDS)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and list what the archive files hold."""
    path = new_dir(spark, "archive")
    write_archive(read_table(spark, sf_dir, "pages"), path)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
