"""Converting legacy ARC crawl archives to WARC, and reading WARC archives.

Both formats are streams of records: a header that declares a length, and so
many bytes.  Archives are compressed files, which Spark reads from start to end
in one task each, so a record is found by its declared length alone, whatever
its content looks like, and only one record has to fit into memory.

An ARC file names the fields of its record headers in its first block, which
differs between versions.  The converter takes addresses, dates and content
types from there, and makes up what ARC lacks: identifiers, record types and
payload digests.  Of records with equal payloads only the first is stored
whole; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
# A record's end in WARC, and so what Spark puts after each record.
RECORD_END = "\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
ARC_RECORD = ("record_id string, url string, date string, address string, content_type string, head binary, "
              "payload binary, payload_bytes long, payload_digest string, problem string")
WARC_RECORD = ("record_id string, record_type string, url string, date string, refers_to_id string, head binary, "
               "payload binary, payload_bytes long, payload_digest string, problem string")


class ArchiveEnd(Exception):
    """The archive holds fewer bytes than a record declares."""


class Archive:
    """One archive's bytes, given as its lines."""

    def __init__(self, lines: Iterator[bytes]):
        self._lines = lines
        self._rest: bytes | None = None

    def line(self) -> bytes | None:
        """The next line that isn't empty, or None at the end."""
        while True:
            line = self._rest if self._rest is not None else next(self._lines, None)
            self._rest = None
            if line is None or line.strip():
                return line

    def head(self) -> list[bytes]:
        """The lines up to an empty one."""
        found = []
        while line := (next(self._lines, b"")).rstrip(b"\r"):
            found.append(line)
        return found

    def block(self, length: int) -> bytes:
        """The next ``length`` bytes."""
        parts, have = [], -1
        while have < length and length:
            line = next(self._lines, None)
            if line is None:
                raise ArchiveEnd(f"{length} bytes declared, {max(have, 0)} found")
            parts.append(line)
            have += len(line) + 1
        if have > length:
            self._rest = parts[-1][len(parts[-1]) - (have - length):]
            parts[-1] = parts[-1][:len(parts[-1]) - (have - length)]
        return b"\n".join(parts)


def split_head(block: bytes) -> tuple[bytes, bytes]:
    """A server's answer as its head, with the empty line after it, and its
    payload.  A block without a head is all payload."""
    found = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[:found.end()], block[found.end():]) if found else (b"", block)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def header_pattern(fields: list[str]) -> re.Pattern[str]:
    """Matches a record header of these fields.  Addresses and content types may
    hold spaces."""
    loose = {"URL": "(?P<URL>.*)", "Content-type": "(?P<type>.*?)", "Archive-date": r"(?P<date>\d{4,14})",
             "Archive-length": r"(?P<length>\d+)", "IP-address": r"(?P<address>\S+)"}
    return re.compile(" ".join(loose.get(f, r"\S+") for f in fields))


def arc_records(archive: Archive, number: int) -> Iterator[dict]:
    """The records of an ARC archive; ``number`` tells archives apart."""
    opening = archive.line()
    if opening is None:
        return
    own = opening.decode("utf-8", "replace").strip().rsplit(" ", 1)
    if not own[0].startswith("filedesc:") or not own[-1].isdigit():
        yield {"problem": "no ARC archive: it doesn't start with filedesc:"}
        return
    described = archive.block(int(own[1])).decode("utf-8", "replace").splitlines()
    pattern = header_pattern(described[1].split() if len(described) > 1 else [])
    nth = 0
    while (line := archive.line()) is not None:
        nth += 1
        own = pattern.fullmatch(line.decode("utf-8", "replace").rstrip("\r"))
        if not own or "length" not in own.groupdict():
            yield {"problem": f"record {nth}: unreadable header"}
            return
        head, payload = split_head(archive.block(int(own["length"])))
        date = own["date"] + "00000101000000"[len(own["date"]):]
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{number}:{nth}')}", "url": own["URL"],
               "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
               "address": own["address"], "content_type": own["type"], "head": head, "payload": payload,
               "payload_bytes": len(payload), "payload_digest": digest(payload)}


def warc_records(archive: Archive, number: int) -> Iterator[dict]:
    """The records of a WARC archive."""
    nth = 0
    while (line := archive.line()) is not None:
        nth += 1
        if not line.startswith(b"WARC/"):
            yield {"problem": f"record {nth}: unreadable header"}
            return
        fields = {name.strip().lower(): value.strip() for name, _, value in
                  (field.decode("utf-8", "replace").partition(":") for field in archive.head())}
        head, payload = split_head(archive.block(int(fields["content-length"])))
        stored, told = digest(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:")
        whole = fields["warc-type"] != "revisit"
        yield {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
               "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "refers_to_id": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
               "head": head, "payload": payload, "payload_bytes": len(payload) if whole else None,
               "payload_digest": told or stored, "problem": f"record {nth}: payload differs from its digest" if whole and told not in ("", stored) else None}


def read(spark: SparkSession, folder: str, records: Callable[[Archive, int], Iterator[dict]], schema: str) -> DataFrame:
    """A row for each record of the archives in ``folder``.

    An archive that breaks off or holds an unreadable header ends in a row that
    has only ``problem``; its records up to there are returned.  Archives must be
    compressed, or small enough for one task, as Spark would split them.
    """
    lines = spark.read.option("lineSep", "\n").text(folder).select(
        F.xxhash64("_metadata.file_path").alias("archive"),
        F.when(F.col("_metadata.file_path").endswith(".gz") | (F.col("_metadata.file_block_length") == F.col("_metadata.file_size")),
               F.col("value").cast("binary")).otherwise(F.raise_error(F.lit("compress archives of this size first"))).alias("line"))
    columns = [part.split()[0] for part in schema.split(", ")]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        ahead = next(pairs, None)
        waiting: list[dict] = []
        size = 0

        def own_lines(number: int) -> Iterator[bytes]:
            nonlocal ahead
            while ahead is not None and ahead[0] == number:
                line = ahead[1]
                ahead = next(pairs, None)
                yield line

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in waiting], kinds[c]) for c in columns], columns)

        while ahead is not None:
            number = ahead[0]
            lines = own_lines(number)
            found = records(Archive(lines), number)
            while True:
                try:
                    record = next(found, None)
                except ArchiveEnd as problem:
                    record = {"problem": f"broken off: {problem}"}
                if record is None:
                    break
                waiting.append(record)
                size += len(record.get("payload") or b"")
                if size >= BATCH_BYTES:
                    yield batch()
                    waiting, size = [], 0
            for _ in lines:  # what follows a problem
                pass
        if waiting:
            yield batch()

    kinds = {part.split()[0]: {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[part.split()[1]] for part in schema.split(", ")}
    return lines.mapInArrow(parse, schema)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """``ARC_RECORD`` of each record of the ARC archives in ``folder``; see ``read``."""
    return read(spark, folder, arc_records, ARC_RECORD)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """``WARC_RECORD`` of each record of the WARC archives in ``folder``; see ``read``.
    Revisits have the digest of the payload that they refer to, but no length."""
    return read(spark, folder, warc_records, WARC_RECORD)


def repeated_payloads(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``record_id, first_id, first_url, first_date`` of each server's answer whose
    payload, of at least ``least_bytes``, was stored before: by date, then by
    record_id."""
    small = records.where((F.col("payload_bytes") >= least_bytes) & (F.length("head") > 0)).select("payload_digest", "date", "record_id", "url")
    firsts = small.groupBy("payload_digest").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("date", "record_id", "url")).alias("first"))
    return (small.join(firsts.where("times > 1"), "payload_digest").where(F.col("record_id") != F.col("first.record_id"))
            .select("record_id", F.col("first.record_id").alias("first_id"), F.col("first.url").alias("first_url"), F.col("first.date").alias("first_date")))


def warc_text(record_type: Column) -> Column:
    """A record's header and block, without the end of the record."""
    revisit = record_type == "revisit"
    block_bytes = F.octet_length("head") + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    when = lambda test, text: F.when(test, text).otherwise(F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", record_type),
        line("WARC-Record-ID", F.concat(F.lit("<"), F.col("record_id"), F.lit(">"))),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")),
        when(~F.col("address").isin("0.0.0.0", "-"), line("WARC-IP-Address", F.col("address"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<"), F.col("first_id"), F.lit(">"))),
            line("WARC-Refers-To-Target-URI", F.col("first_url")), line("WARC-Refers-To-Date", F.col("first_date")),
            line("WARC-Profile", F.lit(SAME_PAYLOAD)))),
        line("Content-Type", F.when(record_type == "resource", F.col("content_type")).otherwise(F.lit("application/http; msgtype=response"))),
        line("Content-Length", block_bytes.cast("string")), F.lit("\r\n"))
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    return F.concat(header.cast("binary"), F.col("head"), payload).cast("string")


def convert(spark: SparkSession, arc_folder: str, warc_folder: str, least_bytes: int = 0) -> None:
    """Write the records of the ARC archives in one folder as WARC archives to
    another, a new one.

    A server's answer becomes a response, or a revisit without payload if
    ``repeated_payloads`` finds its payload elsewhere; anything else (such as an
    address looked up) becomes a resource.  What ``read_arc`` reports as a
    problem isn't written.  A rerun gives the same identifiers.
    """
    records = read_arc(spark, arc_folder).where("problem IS NULL")
    repeated = repeated_payloads(records, least_bytes)
    kind = F.when(F.length("head") == 0, "resource").when(F.col("first_id").isNotNull(), "revisit").otherwise("response")
    (records.join(repeated, "record_id", "left").select(warc_text(kind).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(warc_folder))
