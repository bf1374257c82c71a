"""Web archives: WARC files written by Spark and read as a Spark data source.

Repeated payloads are stored once.  The record with the largest id is the
response; the others are revisit records that refer to it and keep the length
and digest of the payload.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from taskspark.session import ensure_checkpoint_dir

LINE = "\r\n"
RECORD_END = LINE + LINE
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_SCHEME = "urn:page:"
BROADCAST_ROWS = 100_000

FIELDS = ("record_id bigint, record_type string, target_uri string, refers_to bigint, "
          "payload_digest string, payload_bytes bigint, payload binary")


def sha1_base32(text: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    digest = F.sha1(text)
    five_bytes = lambda i: F.conv(F.substring(digest, F.lit(1) + i * 10, F.lit(10)), 16, 10).cast("long")
    letters = F.flatten(F.transform(F.transform(F.sequence(F.lit(0), F.lit(3)), five_bytes), lambda value: F.array(*[
        F.substring(F.lit(BASE32), F.shiftright(value, 35 - 5 * i).bitwiseAND(F.lit(31)).cast("int") + 1, F.lit(1))
        for i in range(8)])))
    return F.array_join(letters, "")


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` (record_id, url, payload).

    A null payload is empty, a null url leaves out its header.  Of records with
    equal payloads of at least ``min_revisit_bytes`` that with the largest
    record_id is the response; records that share this id all are.  A row
    without record_id is a revisit if another row has its payload.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce("payload", F.lit(""))
    rows = pages.select(F.col("record_id").cast("bigint").alias("record_id"), "url", payload.alias("payload"),
                        sha1_base32(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    repeats = (rows.where(F.col("size") >= min_revisit_bytes).groupBy("digest", "size")
               .agg(F.max("record_id").alias("latest"), F.count("*").alias("n")).where("n > 1 and latest is not null")
               .drop("n").checkpoint())
    if repeats.count() <= BROADCAST_ROWS:
        repeats = F.broadcast(repeats)
    rows = rows.join(repeats, ["digest", "size"], "left")
    revisit = F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("record_id"))
    urn = lambda c: F.concat(F.lit("<" + ID_SCHEME), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(LINE + LINE))
    header = lambda name, value: F.concat(F.lit(name + ": "), value)
    url = F.regexp_replace("url", r"[\r\n]", " ")
    head = F.concat_ws(
        LINE, F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", urn("record_id")), header("WARC-Date", F.lit(date)), header("WARC-Target-URI", url),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, header("WARC-Refers-To", urn("latest"))), F.when(revisit, header("WARC-Profile", F.lit(PROFILE))),
        header("Content-Type", F.lit("application/http;msgtype=response")),
        header("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")))
    record = F.concat(head, F.lit(LINE + LINE), http, F.when(revisit, "").otherwise(F.col("payload")))
    rows.select(record.alias("value")).write.option("lineSep", RECORD_END).text(path)


@dataclass
class ArchiveFile(InputPartition):
    path: str


def _headers(stream: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case; none at the end of the file."""
    found = {"": stream.readline().decode().strip()}
    while line := stream.readline().decode("utf-8", "replace").rstrip(LINE):
        name, _, value = line.partition(":")
        found[name.lower()] = value.strip()
    return found if found[""] else {}


class WarcReader(DataSourceReader):
    """Reads records header first; a payload is only read if its record is wanted."""

    def __init__(self, path: str, payload: bool, measure: bool, headers: dict[str, list[str]]):
        self.path, self.payload, self.measure = path, payload, measure
        self.wanted = {name.lower(): set(values) for name, values in headers.items()}

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        prefix = self.path[:len(self.path) - len(path)] if self.path.endswith(path) else ""
        return [ArchiveFile(prefix + x.path) for x in store.get_file_info(fs.FileSelector(path))
                if x.is_file and x.size and x.base_name[0] not in "._"]

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # Spark's way to read a source without partitions
            return
        store, path = fs.FileSystem.from_uri(partition.path)
        with io.BufferedReader(store.open_input_file(path), 1 << 20) as stream:
            while head := _headers(stream):
                left = int(head["content-length"])
                if all(head.get(name) in values for name, values in self.wanted.items()):
                    began = stream.tell()
                    size = int(_headers(stream)["content-length"])
                    left -= stream.tell() - began
                    digest = head.get("warc-payload-digest", "").removeprefix("sha1:")
                    payload = stream.read(left) if self.payload or self.measure else None
                    left = left if payload is None else 0
                    if self.measure and head["warc-type"] != "revisit":
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    number = lambda name: int(x) if (x := head.get(name, "").strip("<>").removeprefix(ID_SCHEME)) else None
                    yield (number("warc-record-id"), head["warc-type"], head.get("warc-target-uri"), number("warc-refers-to"),
                           digest, size, payload if self.payload else None)
                stream.seek(left + len(RECORD_END), io.SEEK_CUR)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``.

    Option ``payload`` (true or false) tells whether payloads are returned,
    option ``measure`` whether their sizes and digests are taken from their
    bytes, option ``headers`` which records are read: a JSON object of the
    values allowed for each WARC header.  Without the first two, payloads are
    passed over unread.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return FIELDS

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true",
                          self.options.get("measure", "false").lower() == "true",
                          json.loads(self.options.get("headers", "{}")))


def read_warc(spark: SparkSession, path: str, payload: bool = True,
              headers: dict[str, list[str]] | None = None, measure: bool = False) -> DataFrame:
    """Records of the WARC files in the folder ``path``; see FIELDS.

    ``headers`` names the values to keep of WARC headers, such as
    ``{"WARC-Type": ["response"]}``; other records are passed over unread.  These
    predicates are given here rather than taken from ``where``, because Spark
    4.1 goes on using the filters of a DataFrame's first query in its later ones.
    Without ``payload`` that column is null.  A revisit has an empty payload.

    ``payload_bytes`` and ``payload_digest`` are what the headers say.  With
    ``measure`` they are taken from the bytes stored, so that damage shows; only
    those of revisits, which store none, still come from the headers.
    """
    spark.dataSource.register(WarcDataSource)
    return (spark.read.format("warc").option("payload", str(payload).lower())
            .option("measure", str(measure).lower()).option("headers", json.dumps(headers or {})).load(path))
