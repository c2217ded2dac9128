"""Web archives: gzip-per-record WARC files written and read by Spark tasks.

The reader is sequential within an archive and parallel across archives.  Each
record is one gzip member; it is inflated piece by piece, framed by its
``Content-Length`` and checked against the digests in its header.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from churnlens.llm.batches import store, text_slices

PIECE = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "path string, n_records long, n_bytes long"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, verified boolean, payload binary")


def mark_revisits(records: DataFrame, key: str, min_bytes: int = 1000) -> DataFrame:
    """Add ``original``: the largest key among records with the same payload, where it is another.

    ``records`` has ``payload`` (binary).  Payloads under ``min_bytes`` are
    never revisits.  Rows that share the largest key are all originals.  Input
    columns ``original``, ``payload_digest`` and ``payload_bytes`` are replaced.
    """
    sized = (records.drop("original").withColumn("payload_digest", F.sha1("payload"))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    repeated = (sized.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                .agg(F.max(key).alias("original"), F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    # Stored first, so that its size is known when the join with the payloads is planned.
    return (sized.join(store(repeated, "repeated-payloads"), "payload_digest", "left")
            .withColumn("original", F.when(~F.col("original").eqNullSafe(F.col(key)),
                                           F.col("original"))))


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if ":/" in folder else "/" + folder.lstrip("/"))


def _base32(digest: bytes) -> str:
    return "sha1:" + base64.b32encode(digest).decode()


def record_member(record_id: str, target_uri: str | None, payload: bytes,
                  refers_to: str | None, date: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to`` a revisit that holds no payload."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}",
             f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Payload-Digest: {_base32(hashlib.sha1(payload).digest())}",
             f"WARC-Block-Digest: {_base32(hashlib.sha1(block).digest())}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if target_uri:
        lines.append("WARC-Target-URI: " + re.sub(r"\s+", "%20", target_uri.strip()))
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def write_warc(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
               archive_bytes: int = 256 << 20) -> DataFrame:
    """Write records to WARC archives in ``folder`` and return the manifest of the archives.

    ``records`` has ``record_id``, ``target_uri``, ``payload`` (null: empty) and
    ``refers_to`` (null: the record is a response).  A task that runs twice
    writes under another name; the manifest lists the archives of one run only.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _open_folder(folder)
        system.create_dir(base, recursive=True)
        part, run, number, out = TaskContext.get().partitionId(), uuid.uuid4().hex[:8], 0, None
        path, count, size, done = "", 0, 0, []
        for piece in text_slices(batches, "payload"):
            for row in piece.to_pylist():
                if out is None:
                    path = f"{base}/part-{part:05d}-{run}-{number:03d}.warc.gz"
                    out, number, count, size = system.open_output_stream(path, compression=None), number + 1, 0, 0
                member = record_member(row["record_id"] or "", row["target_uri"],
                                       row["payload"] or b"", row["refers_to"], date)
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    done.append((path, count, size))
                    out = None
        if out is not None:
            out.close()
            done.append((path, count, size))
        scheme = folder.split(":", 1)[0] + "://" if "://" in folder else ""
        yield pa.RecordBatch.from_arrays(
            [pa.array([scheme + p for p, _, _ in done], pa.string()),
             pa.array([n for _, n, _ in done], pa.int64()),
             pa.array([n for _, _, n in done], pa.int64())], ["path", "n_records", "n_bytes"])

    rows = records.select("record_id", "target_uri", F.col("payload").cast("binary").alias("payload"),
                          "refers_to")
    return store(rows.mapInArrow(write, MANIFEST), "warc-manifest")


class _Archive:
    """The compressed bytes of an archive, handed out in pieces that can be given back."""

    def __init__(self, stream):
        self.stream, self.left = stream, b""

    def take(self) -> bytes:
        piece, self.left = self.left or self.stream.read(PIECE), b""
        return piece


class _Member:
    """One gzip member, inflated only as far as it is read."""

    def __init__(self, archive: _Archive):
        self.archive, self.inflate, self.held = archive, zlib.decompressobj(31), b""

    def _more(self) -> bytes:
        if self.inflate.eof:
            raise ValueError("the record is longer than its gzip member")
        packed = self.archive.take()
        if not packed:
            raise ValueError("the archive ends inside a record")
        plain = self.inflate.decompress(packed, PIECE)
        self.archive.left = self.inflate.unused_data if self.inflate.eof else self.inflate.unconsumed_tail
        return plain

    def until(self, mark: bytes, limit: int = PIECE) -> bytes:
        while mark not in self.held:
            if len(self.held) > limit:
                raise ValueError("a record header has no end")
            self.held += self._more()
        found, _, self.held = self.held.partition(mark)
        return found

    def pieces(self, length: int) -> Iterator[bytes]:
        while length:
            piece = self.held or self._more()
            self.held = piece[length:]
            piece = piece[:length]
            length -= len(piece)
            yield piece

    def finish(self) -> None:
        while not self.inflate.eof:
            self._more()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _hex(digest: str | None) -> str | None:
    if not digest or not digest.lower().startswith("sha1:"):
        return None
    value = digest[5:]
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def read_records(stream, with_payload: bool = True) -> Iterator[dict]:
    """Records of one archive in file order.

    ``verified`` says that every SHA-1 digest the header states was met.
    Damaged compression or framing raises ValueError.
    """
    archive = _Archive(stream)
    while first := archive.take():
        archive.left = first
        member = _Member(archive)
        try:
            fields = _fields(member.until(b"\r\n\r\n"))
            block, http, payload = hashlib.sha1(), b"", hashlib.sha1()
            kept, in_body = [], not fields.get("content-type", "").startswith("application/http")
            size = 0
            for piece in member.pieces(int(fields["content-length"])):
                block.update(piece)
                if not in_body:
                    http += piece
                    if b"\r\n\r\n" not in http:
                        continue
                    http, _, piece = http.partition(b"\r\n\r\n")
                    in_body = True
                payload.update(piece)
                size += len(piece)
                if with_payload:
                    kept.append(piece)
            member.finish()
        except (zlib.error, KeyError) as error:
            raise ValueError(f"damaged WARC record: {error!r}") from error
        revisit = fields.get("warc-type") == "revisit"
        stated, own = _hex(fields.get("warc-payload-digest")), payload.hexdigest()
        verified = _hex(fields.get("warc-block-digest")) in (None, block.hexdigest())
        if revisit:
            size = int(_fields(http).get("content-length") or 0)
        else:
            verified = verified and stated in (None, own)
        yield {"record_id": fields.get("warc-record-id", "").strip("<>"),
               "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
               "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
               "payload_bytes": size, "payload_digest": stated if revisit else own,
               "verified": verified, "payload": b"".join(kept) if with_payload and not revisit else None}


def read_warc(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read every record of the archives named in column ``path``, one archive per task.

    A revisit has the payload digest and length of the record it refers to and
    no payload.  Without ``with_payload`` the payloads are checked but not
    returned.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()),
                        ("target_uri", pa.string()), ("refers_to", pa.string()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("verified", pa.bool_()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = _open_folder(path)
                rows, held = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for record in read_records(stream, with_payload):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 200
                        if held > PIECE * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORDS)
