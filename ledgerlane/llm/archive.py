"""Web archives: writing pages as WARC records and reading them back.

Of pages with equal payloads only one keeps it; the others become revisit
records that name it.  A payload longer than a segment is stored as a first
record and numbered continuation records, and is read back as rows of record
identifier and chunk number.  The reader carries length and digest from chunk
to chunk, so neither side of an archive ever holds a whole long record.

Archives are written through Spark's text writer with the blank lines that end
a record as line separator; they land wherever Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
SEGMENT_CHARS = 1 << 20
HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CHUNKS = (
    "page_id long, chunk long, data binary, last boolean, record_type string, refers_to long, payload_bytes long, payload_digest string"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: every 5 hexadecimal digits give 4 letters."""
    digits = F.sha1(payload)
    value = lambda i: F.conv(F.substring(digits, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
    letter = lambda i: F.substring(F.lit(BASE32), F.call_function("shiftright", value(i), 15 - 5 * (i % 4)).bitwiseAND(F.lit(31)) + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def records(pages: DataFrame, min_revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """One row ``record`` per WARC record, segments of a payload in order.

    A null payload is empty.  The page with the largest identifier keeps a
    shared payload; rows repeated under that identifier all keep it.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", base32_sha1(F.col("payload").cast("binary")))
    owners = known.groupBy(F.col("digest").alias("d")).agg(F.max("page_id").alias("owner"))
    shared = known.join(owners, F.col("digest") == F.col("d"))
    revisit = (F.octet_length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("owner"))
    n_segments = F.when(revisit, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(F.length("payload") / SEGMENT_CHARS))).cast("int")
    segments = shared.select("*", revisit.alias("revisit"), n_segments.alias("n")).select("*", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k"))

    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    first = F.col("k") == 1
    data = F.when(F.col("revisit"), F.lit("")).otherwise(F.substring(F.col("payload"), (F.col("k") - 1) * SEGMENT_CHARS + 1, F.lit(SEGMENT_CHARS)))
    block = F.concat(F.when(first, F.lit(HTTP_HEADER)).otherwise(F.lit("")), data)
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").when(first, "response").otherwise("continuation")),
        line("WARC-Record-ID", F.when(first, page(F.col("page_id"))).otherwise(F.concat(F.lit("<urn:segment:"), F.concat_ws(":", "page_id", "k"), F.lit(">")))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]+", "%20")),
        F.when(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")))),
        F.when(F.col("revisit"), line("WARC-Refers-To", page(F.col("owner")))),
        F.when(F.col("revisit"), line("WARC-Refers-To-Payload-Length", F.octet_length("payload"))),
        F.when(F.col("n") > 1, line("WARC-Segment-Number", F.col("k"))),
        F.when(~first, line("WARC-Segment-Origin-ID", page(F.col("page_id")))),
        F.when((F.col("n") > 1) & (F.col("k") == F.col("n")), line("WARC-Segment-Total-Length", F.octet_length("payload") + len(HTTP_HEADER))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block)),
    )
    return segments.select(F.concat(header, F.lit(END), block).alias("record"))


def write_archives(pages: DataFrame, folder: str, **options: object) -> None:
    """Write one compressed archive per partition into a new folder."""
    records(pages, **options).write.option("lineSep", END).option("compression", "gzip").text(folder)


class _Reader:
    """Follows the records of an archive through its blank-line-separated pieces."""

    def __init__(self) -> None:
        self.head: dict[str, str] | None = None
        self.block, self.missing, self.overlap = [], 0, 0
        self.page, self.chunk, self.size, self.digest = None, 0, 0, hashlib.sha1()

    def feed(self, piece: bytes) -> dict | None:
        """Take the next piece; gives the chunk of a record that it completes."""
        piece, self.overlap = piece[self.overlap :], 0
        if self.head is None:
            if not piece:  # the rest of the last separator
                return None
            lines = piece.decode().split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError(f"no WARC record starts with {piece[:40]!r}")
            self.head = dict(x.split(": ", 1) for x in lines[1:])
            self.block, self.missing = [], int(self.head["Content-Length"])
            return None
        self.block.append(piece)
        self.missing -= len(piece)
        if self.missing == 0:
            return self._chunk()
        # The block goes on with what was taken for a separator; a final line break shares half of the real one.
        self.block.append(END[: self.missing].encode())
        self.missing -= len(END)
        if self.missing >= 0:
            return None
        self.overlap = -self.missing
        return self._chunk()

    def _chunk(self) -> dict:
        head, self.head = self.head, None
        data = b"".join(self.block)
        if head["WARC-Type"] != "continuation":
            data = data.partition(END.encode())[2]
            self.page, self.chunk, self.size, self.digest = head["WARC-Record-ID"], 0, 0, hashlib.sha1()
        elif head["WARC-Segment-Origin-ID"] != self.page:
            raise ValueError(f"segments of {self.page} are incomplete")
        self.chunk += 1
        self.size += len(data)
        self.digest.update(data)
        number = lambda urn: int(x) if urn and (x := urn[len("<urn:page:") : -1]) else None
        row = {"page_id": number(self.page), "chunk": self.chunk, "data": data, "record_type": "response", "refers_to": None}
        row["last"] = "WARC-Segment-Number" not in head or "WARC-Segment-Total-Length" in head
        row["payload_bytes"], row["payload_digest"] = self.size, base64.b32encode(self.digest.digest()).decode()
        if head["WARC-Type"] == "revisit":
            row |= {"record_type": "revisit", "refers_to": number(head["WARC-Refers-To"])}
            row |= {"payload_bytes": int(head["WARC-Refers-To-Payload-Length"]), "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:")}
        return row


def read_archives(spark: SparkSession, folder: str, with_data: bool = True) -> DataFrame:
    """The chunk rows of all records in a folder of archives.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and
    including the chunk, and so all of it where ``last`` is true.  Compressed
    archives are not split, hence each is read in order by one task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader()
        names = [x.split()[0] for x in CHUNKS.split(", ")]
        kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
        schema = pa.schema([(n, kinds[x.split()[1]]) for n, x in zip(names, CHUNKS.split(", "), strict=True)])
        for batch in batches:
            rows, held = [], 0
            for piece in batch.column(0).cast(pa.binary()):
                if row := reader.feed(piece.as_py()):
                    held += len(row["data"])
                    rows.append(row if with_data else row | {"data": None})
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.option("lineSep", END).text(folder).mapInArrow(run, CHUNKS)
