"""WARC archives: writing pages as records, and reading archives of any size in parallel.

The text, such as ``WARC/1.1``, that starts a record can also stand inside a payload, so
a task that starts in the middle of a file cannot trust it.  Each task lists its
candidate records and where the chain of their successors leaves its part of the
file.  Pointer jumping over these exits, from the start of each file, finds where
every part is really entered, and only records on that chain are returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.near_dedup import sent_if_few
from loanlens.sources.warehouse import ensure_checkpoint_dir

MAGIC = "WARC/1.1\r\n"
#: Record marks of all versions that are read; they are equally long.
MAGICS = (MAGIC, "WARC/1.0\r\n")
END = "\r\n\r\n"
#: Payloads of at least this many bytes are stored once.
LEAST_REVISIT = 1000
#: Rows of a list of file parts that are sent to every task at once.
SMALL = 1_000_000


def write_warc(pages: DataFrame, path: str, least: int = LEAST_REVISIT) -> None:
    """Write one record per row of (page_id long, url string, html string) to uncompressed archives.

    Of rows with equal payloads of ``least`` bytes or more the one with the
    largest page_id is a response and the others are revisits of it, without the
    payload.  NULL html is an empty payload; a NULL page_id gives no record id
    and counts as smaller than any other.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
    shared = rows.filter(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    shared = shared.filter((F.col("n") > 1) & F.col("first").isNotNull()).select("digest", "first").checkpoint()
    known = rows.join(sent_if_few(shared), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def line(name: str, value: F.Column | str) -> F.Column:
        return F.concat(F.lit(name + ": "), F.col(value) if isinstance(value, str) else value, F.lit("\r\n"))

    header = F.concat_ws(  # skips lines whose value is NULL
        "",
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]+", "%0A")),
        F.when(revisit, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header, F.when(revisit, "").otherwise(F.col("payload")))
    known.select(record.alias("value")).write.option("lineSep", END).text(path)


def _header(chunk: bytes) -> tuple[dict[str, str], int, int]:
    """(fields, start of the content, length of the content) of a record after its first line; length -1 if it is none."""
    end = chunk.find(b"\r\n\r\n")
    if end < 0:
        return {}, 0, -1
    fields = {}
    for field in chunk[:end].decode("utf-8", "replace").split("\r\n"):
        name, _, value = field.partition(":")
        fields[name.lower()] = value.strip()
    length = fields.get("content-length", "")
    return fields, end + 4, int(length) if length.isascii() and length.isdigit() else -1


def _record(chunk: bytes) -> list:
    fields, start, length = _header(chunk)

    def number(name: str) -> int | None:
        value = fields.get(name, "").rpartition(":")[2].rstrip(">")
        return int(value) if value.lstrip("-").isdigit() else None

    payload = chunk[start : start + length]
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if fields.get("warc-type") == "revisit":  # its payload is stored elsewhere
        told = number("x-payload-length")
        size, digest = length if told is None else told, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return [number("warc-record-id"), fields.get("warc-type"), number("warc-refers-to"), size, digest, fields.get("warc-target-uri"), payload]


def _chunks(spark: SparkSession, path: str, magic: str) -> DataFrame:
    """What stands between the record marks, in file order within each part (file, block) that a task reads."""
    text = spark.read.option("lineSep", magic).text(path)
    return text.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, int, bytes, list]]:
    """((file, block), offset behind the record mark, chunk, further columns) of each chunk; offsets count from the part's start."""
    part, at = None, 0
    for batch in batches:
        for file, block, chunk, *more in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, block) != part:
                part, at = (file, block), 0
            yield part, at, chunk, more
            at += len(chunk) + len(MAGIC)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every candidate record with the offset at which its chain of successors leaves the part."""

    def finished(part: tuple, found: list[tuple[int, int]], end: int) -> pa.RecordBatch:
        leaves: dict[int, int] = {}
        for at, after in reversed(found):
            if after is not None:
                leaves[at] = leaves.get(after, after)
        ats = [at for at, _ in found]
        columns = [[part[0]] * len(ats), [part[1]] * len(ats), ats, [leaves.get(a) for a in ats], [end] * len(ats)]
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["file", "block", "at", "leaves", "end"])

    now, found, end = None, [], 0
    for part, at, chunk, _ in _parts(batches):
        if part != now:
            if found:
                yield finished(now, found, end)
            now, found = part, []
        _, start, length = _header(chunk)
        # A chunk that is no record leads nowhere; it is listed so that the part's length is known.
        found.append((at, at + start + length + len(END) + len(MAGIC) if length >= 0 else None))
        end = at + len(chunk) + len(MAGIC)
    if found:
        yield finished(now, found, end)


def _entries(candidates: DataFrame) -> DataFrame:
    """(file, block, base, entry, next_entry): where the record chain enters each part, by pointer jumping from file starts."""
    parts = candidates.groupBy("file", "block").agg(F.max("end").alias("end"), F.min("at").alias("first_at"))
    order = Window.partitionBy("file").orderBy("block")
    parts = parts.withColumn("base", F.sum("end").over(order) - F.col("end")).checkpoint()
    placed = candidates.join(sent_if_few(parts.select("file", "block", "base")), ["file", "block"]).select(
        "file", "block", (F.col("base") + F.col("at")).alias("pos"), (F.col("base") + F.col("leaves")).alias("to")
    ).checkpoint()
    jumps = placed.filter("to IS NOT NULL").select("file", "pos", "to")
    reached = placed.filter(F.col("pos") == len(MAGIC)).select("file", "pos")
    n = reached.count()
    while True:
        further = reached.join(jumps, ["file", "pos"]).select("file", F.col("to").alias("pos"))
        reached = reached.union(further).distinct().checkpoint()
        before, n = n, reached.count()
        if n == before:
            break
        ahead = jumps.select("file", F.col("pos").alias("to"), F.col("to").alias("later"))
        jumps = jumps.join(ahead, ["file", "to"], "left").select("file", "pos", F.coalesce("later", "to").alias("to")).checkpoint()
    entry = reached.join(placed, ["file", "pos"]).groupBy("file", "block").agg(F.min("pos").alias("entry"))
    last = reached.groupBy("file").agg(F.max("pos").alias("last"))
    following = order.rowsBetween(1, Window.unboundedFollowing)
    return parts.join(entry, ["file", "block"], "left").join(last, "file").select(
        "file", "block", "base", "entry", F.coalesce(F.first("entry", True).over(following), "last").alias("next_entry")
    )


#: Columns of a record, then those of a piece of one that several parts hold.
RECORD = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("url", pa.string()), ("payload", pa.binary()),
])
PIECE = pa.schema([("file", pa.string()), ("ends", pa.int64()), ("pos", pa.int64()), ("piece", pa.binary())])
RECORD_TYPES = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, url string, payload binary"
PIECE_TYPES = "file string, ends long, pos long, piece binary"


def _batch(rows: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _records(batches: Iterator[pa.RecordBatch], magic: str) -> Iterator[pa.RecordBatch]:
    """Records on the chain; of one that runs over parts, its pieces with the offset at which it ends."""
    schema = pa.schema([*RECORD, *PIECE])
    rows, size = [], 0
    now, ends, pieces, whole_start = None, None, [], False

    def close() -> None:
        """Store the record in ``pieces``, whole if this part holds it from start to end."""
        if pieces and whole_start and pieces[-1][0] + len(pieces[-1][1]) + len(MAGIC) >= ends:
            rows.append([*_record(magic.encode().join(p for _, p in pieces)), *[None] * len(PIECE)])
        else:
            rows.extend([*[None] * len(RECORD), now[0], ends, pos, piece] for pos, piece in pieces)

    for part, at, chunk, (base, entry, next_entry) in _parts(batches):
        pos = base + at
        if part != now:
            close()
            # Before its entry a part holds the rest of an earlier part's record.
            now, ends, pieces, whole_start = part, next_entry if entry is None else entry, [], False
        if pos == ends and entry is not None:
            close()
            _, start, length = _header(chunk)
            ends, pieces, whole_start = pos + start + length + len(END) + len(MAGIC) if length >= 0 else -1, [], True
        # What stands before a file's first record or behind a broken one belongs to no record.
        if len(MAGIC) <= pos < ends:
            pieces.append((pos, chunk))
            size += len(chunk)
        if size > 8 << 20 and rows:
            yield _batch(rows, schema)
            rows.clear()
            size = 0
    close()
    if rows:
        yield _batch(rows, schema)


def _merged(batches: Iterator[pa.RecordBatch], magic: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_record(magic.encode().join(p["piece"] for p in pieces)) for pieces in batch.column(0).to_pylist()]
        if rows:
            yield _batch(rows, RECORD)


def _on_chain(chunks: DataFrame, candidates: DataFrame, magic: str) -> DataFrame:
    """The records of all files that start with this mark."""
    entries = _entries(candidates).checkpoint()
    # A shuffle would lose the order of the chunks, so a list of parts too long to send is sent in groups of files.
    n_groups = entries.count() // SMALL + 1
    group = F.pmod(F.xxhash64("file"), F.lit(n_groups))
    groups = [chunks.filter(group == n).join(F.broadcast(entries.filter(group == n)), ["file", "block"]) for n in range(n_groups)]
    found = reduce(DataFrame.unionByName, groups).select("file", "block", "chunk", "base", "entry", "next_entry")
    found = found.mapInArrow(lambda batches: _records(batches, magic), f"{RECORD_TYPES}, {PIECE_TYPES}")
    records = found.filter("file IS NULL").select(*RECORD.names)
    if not entries.filter("base > 0").limit(1).count():
        return records  # every file was read in one part
    pieces = found.filter("file IS NOT NULL").groupBy("file", "ends").agg(F.sort_array(F.collect_list(F.struct("pos", "piece"))).alias("pieces"))
    return records.unionByName(pieces.select("pieces").mapInArrow(lambda batches: _merged(batches, magic), RECORD_TYPES))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, with their payloads as bytes.

    An archive holds records of one version, 1.0 or 1.1.  A file that is not
    empty and does not start with a record is an error.

    Columns: page_id, record_type, refers_to, payload_bytes, payload_digest,
    url, payload.  ``payload_bytes`` and ``payload_digest`` (SHA-1) are taken from
    the payload as read.  Revisits have an empty payload; theirs are those that
    the header gives for the full one.
    """
    ensure_checkpoint_dir(spark)
    versions, begun = [], 0
    for magic in MAGICS:
        chunks = _chunks(spark, path, magic).toDF("file", "block", "chunk")
        candidates = chunks.mapInArrow(_candidates, "file string, block long, at long, leaves long, end long").checkpoint()
        first = (F.col("block") == 0) & (F.col("at") == len(MAGIC))
        files = candidates.agg(F.count_distinct("file").alias("n"), F.count_if(first).alias("begun")).first()
        versions.append(_on_chain(chunks, candidates, magic))
        begun += files.begun
        if begun == files.n:
            return reduce(DataFrame.unionByName, versions)
    raise ValueError(f"{files.n - begun} files in {path} do not start with a WARC record")
