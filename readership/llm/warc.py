"""Web archives: pages written as WARC records, and found again through a capture index.

Archives are compressed WARC files of bounded size, each record a gzip member
of its own, so any record can be read without the rest of its file.  A payload
that several records share is stored once; the others revisit it.

The index has two levels.  Captures are sorted by their URL with the host
reversed (``com,example,www)/path``), which puts a site's pages side by side,
and cut into compressed blocks.  A sparse directory holds only the first URL of
each block.  A search looks its URLs up in the directory by halving, opens the
blocks that can hold them, and reads just those byte ranges of the archives.

An archive folder holds ``records`` (the WARC files), ``blocks`` (the index) and
``revisited`` (the digests of shared payloads).
"""

import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm.shared import shuffle_partitions
from readership.sources.workspace import cut_lineage, new_scratch_dir

#: Shorter payloads are always stored, as a record that revisits one would save nothing.
SHORTEST_REVISITED = 1000
#: Payload in an archive file, in bytes before compression, if its records are of average length.
FILE_BYTES = 16_000_000
#: Captures in an index block, and the most blocks that an index has; blocks grow when it needs more.
BLOCK_CAPTURES = 3000
MOST_BLOCKS = 100_000

_CLOSING = b"\r\n\r\n"
_READ = 65_536
_CAPTURE = pa.schema({"url": pa.string(), "file": pa.string(), "offset": pa.int64(), "length": pa.int64()})
#: Records that leave the Python worker together.
_RECORDS_AT_ONCE = 500
_RECORD = pa.schema(
    [(name, pa.string()) for name in ("record_id", "url", "record_type", "refers_to", "digest")] + [("payload", pa.binary())]
)


def _member(content: bytes) -> bytes:
    """``content`` as a gzip member, equal for equal contents."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


#: The two line ends behind every record, a member of their own: what Spark's text writer puts between rows.
_END = _member(_CLOSING)


def target_uri(url: Column) -> Column:
    """A URL as a record's header can hold it: white space and control characters become ``%20``."""
    return F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20")


def url_key(url: Column) -> Column:
    """A URL as the index sorts it: reversed lower-case host, ``)``, and the rest, whatever the scheme; empty for null."""
    parts = r"^(?:[^/?#]*://)?([^/?#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(target_uri(url), parts, 1)), r"\.")), ",")
    return F.coalesce(F.concat(host, F.lit(")"), F.regexp_replace(target_uri(url), parts, "")), F.lit(""))


def _sized(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back: Spark then knows its size, and needn't shuffle pages to join a small one."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_revisits(pages: DataFrame, folder: str) -> DataFrame:
    """Pages with ``digest`` and, where an equal payload is stored elsewhere, that record's id as ``refers_to``.

    ``pages`` has record_id, url and payload.  Of equal payloads of
    ``SHORTEST_REVISITED`` bytes or more the one with the largest id is stored.
    Rows that share this id, too, are all stored.  ``folder`` gets a table of
    the payloads that occur more than once.
    """
    digest = F.sha1("payload")
    long_ones = pages.where(F.length("payload") >= SHORTEST_REVISITED).select("record_id", digest.alias("digest"))
    stored = long_ones.groupBy("digest").agg(F.max("record_id").alias("stored"), F.count(F.lit(1)).alias("copies"))
    stored = _sized(stored.where("copies > 1").drop("copies"), f"{folder}/revisited")
    known = pages.select("record_id", "url", "payload", digest.alias("digest"))
    joined = known.join(stored, "digest", "left")
    return joined.select(
        "record_id", "url", "payload", "digest", F.expr("nullif(stored, record_id)").alias("refers_to")
    )


def _record(record_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One WARC record without its closing line ends."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if record_id is None else record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    fields["Content-Length"] = str(len(block))
    lines = [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + block


def _fields(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields and its payload, if it has one."""
    header, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return fields, block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archive(pages: DataFrame, folder: str, date: str) -> None:
    """Write every page as a record captured at ``date`` (such as 2024-03-01T00:00:00Z), and the index.

    ``pages`` has record_id, url and payload (binary).  A null payload is
    stored as an empty one.  ``folder`` must not hold an archive yet.
    """
    pages = pages.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))

    @F.arrow_udf("binary")
    def record(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*([value.as_py() for value in column] for column in columns))
            yield pa.array([_member(_record(*row, date)) for row in rows], pa.binary())

    ids = [F.col(column).cast("string") for column in ("record_id", "refers_to")]
    records = with_revisits(pages, folder).select(record(ids[0], target_uri(F.col("url")), "payload", "digest", ids[1]).alias("record"))
    rows, size = pages.agg(F.count(F.lit(1)), F.sum(F.length("payload"))).first()
    per_file = max(1, FILE_BYTES * rows // max(1, size or 0))
    # The text writer puts the bytes of each row and of the row end into the file as they are.
    write = records.select(F.col("record").cast("string")).write.option("maxRecordsPerFile", per_file)
    write.option("lineSep", _END.decode("latin-1")).option("encoding", "ISO-8859-1").text(f"{folder}/records")
    _write_index(pages.sparkSession, folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(f"{folder}/records")
    return files.select(F.substring_index("path", "/", -1).alias("file"), "content")


def _records_in(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and text of every record in an archive file."""
    start = at = 0
    record, unpack = b"", zlib.decompressobj(31)
    parts = []
    while at < len(content):
        fed = content[at : at + _READ]
        parts.append(unpack.decompress(fed))
        at += len(fed) - len(unpack.unused_data)
        if unpack.eof:
            text = b"".join(parts)
            if text != _CLOSING:
                record = text
            else:
                yield start, at - start, record
                start = at
            parts, unpack = [], zlib.decompressobj(31)


def _write_index(spark: SparkSession, folder: str) -> None:
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("file"), batch.column("content")):
                found = [
                    (_fields(record)[0].get("WARC-Target-URI"), file.as_py(), offset, length)
                    for offset, length, record in _records_in(content.as_py())
                ]
                yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*found), _CAPTURE.types)], schema=_CAPTURE)

    found = _files(spark, folder).mapInArrow(captures, "url string, file string, offset long, length long")
    found = cut_lineage(found.select(url_key(F.col("url")).alias("key"), "file", "offset", "length"))
    size = max(BLOCK_CAPTURES, -(-found.count() // MOST_BLOCKS))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: list[list] = []

        def block() -> pa.RecordBatch:
            packed = zlib.compress(json.dumps(held[:size]).encode())
            return pa.record_batch([[number], [held[0][0]], [packed]], ["number", "first_key", "captures"])

        for batch in batches:
            held += map(list, zip(*(column.to_pylist() for column in batch.columns)))
            while len(held) >= size:
                yield block()
                held, number = held[size:], number + 1
        if held:
            yield block()

    order = ["key", "file", "offset"]
    parts = shuffle_partitions(found)
    in_order = found.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    in_order.mapInArrow(blocks, "number long, first_key string, captures binary").write.parquet(f"{folder}/blocks")


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """(key, file, offset, length) of every capture of the URLs in the column ``url``, each once."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    directory = blocks.select("number", "first_key").orderBy("number").collect()
    shared = spark.sparkContext.broadcast(([row.first_key for row in directory], [row.number for row in directory]))

    @F.arrow_udf("array<long>")
    def blocks_with(keys: pa.Array) -> pa.Array:
        first_keys, numbers = shared.value
        return pa.array(
            [numbers[max(0, bisect_left(first_keys, key) - 1) : bisect_right(first_keys, key)] for key in keys.to_pylist()],
            pa.list_(pa.int64()),
        )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("captures"):
                found = zip(*json.loads(zlib.decompress(packed.as_py())))
                yield pa.record_batch([pa.array(column) for column in found], ["key", "file", "offset", "length"])

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    opened = blocks.join(keys.select(F.explode(blocks_with("key")).alias("number")).distinct(), "number", "left_semi")
    captures = opened.select("captures").mapInArrow(unpack, "key string, file string, offset long, length long")
    return captures.join(keys, "key", "left_semi")


def read_captures(spark: SparkSession, folder: str, captures: DataFrame) -> DataFrame:
    """(record_id, url, record_type, refers_to, digest, payload) of captures that ``find_captures`` gave.

    Ids are text.  A revisit has no payload; the record it refers to has it.
    """
    ranges = captures.groupBy("file").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("ranges"))
    ranges = _sized(ranges, f"{new_scratch_dir(spark, 'ranges')}/ranges")
    files = _files(spark, folder).join(ranges, "file").select("content", "ranges")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, ranges in zip(batch.column("content"), batch.column("ranges")):
                whole, found = memoryview(content.as_buffer()), ranges.as_py()
                for start in range(0, len(found), _RECORDS_AT_ONCE):
                    parts = found[start : start + _RECORDS_AT_ONCE]
                    rows = [_read(whole[part["offset"] : part["offset"] + part["length"]]) for part in parts]
                    yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), _RECORD.types)], schema=_RECORD)

    return files.mapInArrow(read, "record_id string, url string, record_type string, refers_to string, digest string, payload binary")


def _read(packed: memoryview) -> tuple:
    """The columns of ``_RECORD`` from one record's bytes in an archive."""
    fields, payload = _fields(zlib.decompress(packed, 31))
    refers_to = fields.get("WARC-Refers-To")
    return (
        fields["WARC-Record-ID"][len("<urn:page:") : -1] or None,
        fields.get("WARC-Target-URI"),
        fields["WARC-Type"],
        refers_to and refers_to[len("<urn:page:") : -1],
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        None if refers_to else payload,
    )
