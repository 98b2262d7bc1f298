"""Write pages as compressed web archives, and read archives back.

Each task writes one archive. Its first records train a Zstandard dictionary, which stands
in a skippable frame at the head of the file; every record is then a frame of its own, so a
reader can start at any record. Pages with equal payloads are stored once: the others refer
to the one that holds it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.session import cut_lineage

#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 1 << 16
#: Records of about this many bytes are sampled for an archive's dictionary before any is written.
SAMPLE_BYTES = 1 << 22
INDEX = ["archive", "position", "length", "id", "record_type"]


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)


def _record_uri(page: object) -> str:
    return "none" if page is None else "urn:page:" + quote(str(page), safe="")


def page_record(page: object, url: str | None, payload: bytes, original: object, revisit: bool, date: str) -> bytes:
    """One response record, or a revisit record that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_record_uri(page)}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or _record_uri(page), safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", "Content-Type: application/http; msgtype=response"]
    if revisit:
        head += [f"WARC-Refers-To: <{_record_uri(original)}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Dictionary of what the records have in common; none if they are too few or too short to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[:8192] for r in records], k=256, d=8)
    except zstandard.ZstdError:
        return None


def _write(folder: str, date: str):
    def write(batches):
        pages = ((row["id"], row["record_type"], page_record(row["id"], row["url"], row["payload"], row["original"], row["record_type"] == "revisit", date))
                 for batch in batches for k in range(0, batch.num_rows, 64) for row in batch.slice(k, 64).to_pylist())
        sampled, size = [], 0
        for page in pages:
            sampled.append(page)
            size += len(page[2])
            if size >= SAMPLE_BYTES:
                break
        if not sampled:
            return
        store, path = _open_folder(folder)
        store.create_dir(path, recursive=True)
        name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
        dictionary = train_dictionary([p[2] for p in sampled])
        compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
        rows = []
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            if dictionary:
                data = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for part in (sampled, pages):
                for page, kind, record in part:
                    frame = compress(record)
                    rows.append((name, out.tell(), len(frame), page, kind))
                    out.write(frame)
        for k in range(0, len(rows), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k : k + 10_000]), [pa.string(), pa.int64(), pa.int64(), None, pa.string()])], INDEX)
    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0) -> DataFrame:
    """Write every page as a record under ``folder`` and return the index of the records.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the largest id is
    a response, the others revisit it; shorter payloads are always responses. The index has
    archive (file name), position, length, id and record_type, is complete before this returns,
    and names only files of tasks that succeeded. Null payloads are empty; a null url is
    replaced by the record's own; repeated rows become repeated records.
    """
    coded = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                         F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"))
    coded = coded.withColumn("digest", F.sha1("payload"))
    copied = (coded.where(F.length("payload") >= min_bytes).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "original"))
    known = coded.join(copied.hint("shuffle_hash"), "digest", "left")
    records = known.select("id", "url", "payload", "original", F.when(F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original")), "revisit")
                           .otherwise("response").alias("record_type"))
    kind = coded.schema["id"].dataType.simpleString()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return cut_lineage(records.mapInArrow(_write(folder, date), f"archive string, position long, length long, id {kind}, record_type string"))


def archived_records(stream) -> "io.BufferedReader":
    """Decompressed bytes of an archive, whose dictionary is taken from its first frame."""
    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(stream.read(struct.unpack("<I", head[4:])[0]))
    else:
        stream.seek(0)
    return io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True), 1 << 16)


def parse_records(text: "io.BufferedReader"):
    """Header fields (lower-case names) and block of each record."""
    while line := text.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not an archive record: {line[:40]!r}")
        fields = {}
        while (line := text.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = text.read(int(fields["content-length"]))
        text.read(4)
        yield fields, block


def _page_of(uri: str | None) -> str | None:
    return unquote(uri.strip("<>").removeprefix("urn:page:")) if uri and uri != "<none>" else None


def read_archives(archives: DataFrame, folder: str, id_type: str = "long") -> DataFrame:
    """Read whole archives and describe each record's payload.

    ``archives`` lists file names in its column archive. Returns id, payload_bytes,
    payload_digest, record_type, refers_to and payload (null for a revisit, whose length and
    digest are those of the page it refers to). A payload that does not match its digest fails.
    """
    def read(batches):
        store, path = _open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_file(f"{path}/{name}") as stream:
                    rows = []
                    for fields, block in parse_records(archived_records(stream)):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        revisit = fields["warc-type"] == "revisit"
                        if not revisit and base32_sha1(payload) != digest:
                            raise ValueError(f"{name}: payload of {fields['warc-record-id']} is damaged")
                        size = int(re.search(rb"(?i)\ncontent-length: *(\d+)", head)[1])
                        rows.append((_page_of(fields["warc-record-id"]), size, digest, fields["warc-type"],
                                     _page_of(fields.get("warc-refers-to")), None if revisit else payload))
                        if len(rows) == 256:
                            yield _payload_rows(rows)
                            rows = []
                    if rows:
                        yield _payload_rows(rows)

    return (archives.mapInArrow(read, "id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
            .withColumns({"id": F.col("id").cast(id_type), "refers_to": F.col("refers_to").cast(id_type)}))


def _payload_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                      ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
