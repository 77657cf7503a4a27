"""Write web pages as WARC archives and read archives back.

An archive is one long run of records, each announced by a version line and a
content length. A payload may hold such lines too, so a reader that starts in
the middle of a file can't tell where a record begins. Here every task reports
each place that looks like a record, with the place where the next one would
start; following those links from the start of the file by pointer jumping
leaves the true records.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import staged

MAGIC = "WARC/1."
END = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    compression: str = "gzip",
    records_per_file: int = 20_000,
) -> None:
    """Write one WARC record per row to files under ``path``.

    The payload is the text in UTF-8, empty for null. Of the pages with equal
    payloads of at least 100 bytes, the one with the smallest id is a response
    record and the others are revisit records that name it; shorter payloads
    are always written. Pages that repeat that smallest id are responses too;
    pages without an id are responses, and no revisit names them. Control
    characters and spaces in a URL become ``%20``.

    A file holds at most ``records_per_file`` records, so that the list of its
    records fits one task when it is read.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")
    )
    long = rows.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
    repeated = staged(
        long.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"),
        "payloads",
    )
    revisit = F.col("id") != F.col("first")
    body = F.when(revisit, "").otherwise(F.col("payload"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "%20")
    record = F.concat(
        F.lit(MAGIC + "1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        _record_id(F.col("id")),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: "), _record_id(F.col("first")))).otherwise(""),
        F.lit("\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit("\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit(END),
        body,
    )
    (
        rows.join(repeated, "digest", "left")
        .select(record.alias("value"))
        .write.option("lineSep", END)
        .option("compression", compression)
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


HEADER = {name: re.compile(rb"(?im)^" + name.encode() + rb":[ \t]*([^\r\n]*)") for name in (
    "WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest", "Content-Length",
)}


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers the pieces between magic strings within each file split, and
    reads the length of the record that each seems to start."""
    split, number = None, 0
    for batch in batches:
        numbers, heads, lengths = [], [], []
        for file, start, value in zip(batch["file"], batch["start"], batch["value"], strict=True):
            number = number + 1 if (file, start) == split else 0
            split = (file, start)
            numbers.append(number)
            end = value.find(b"\r\n\r\n")
            length = HEADER["Content-Length"].search(value, 0, end) if end > 0 and value[1:3] == b"\r\n" else None
            valid = length is not None and length[1].strip().isdigit()
            heads.append(end + 4 if valid else None)
            lengths.append(int(length[1]) if valid else None)
        yield batch.assign(number=numbers, size=batch["value"].map(len), head=heads, length=lengths)


def true_records(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Which candidates are reachable from the first one.

    ``starts`` are the candidates' places in rising order, ``successors`` where
    each says the next record starts (-1: nowhere). Each round doubles the
    distance that a pointer jumps, so a file takes as many rounds as its number
    of records has binary digits.
    """
    count = len(starts)
    at = np.minimum(np.searchsorted(starts, successors), count - 1)
    jump = np.append(np.where(starts[at] == successors, at, count), count)
    jump = np.where(jump > np.arange(count + 1), jump, count)
    reached = np.zeros(count + 1, bool)
    reached[0] = True
    while (jump[:-1] < count).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return reached[:-1]


def _owners(file: pd.DataFrame) -> pd.DataFrame:
    """The true record that each piece of one file belongs to."""
    file = file.sort_values(["start", "number"], kind="stable").reset_index(drop=True)
    size = file["size"].to_numpy(np.int64) + len(MAGIC)
    places = np.cumsum(size) - size
    # The first piece is what stands before the first magic string.
    head, length = file["head"].fillna(-1).to_numpy(np.int64), file["length"].fillna(-1).to_numpy(np.int64)
    successors = np.where(head >= 0, places + head + length + len(END) + len(MAGIC), -1)
    true = np.zeros(len(file), bool)
    if len(file) > 1 and size[0] == len(MAGIC):
        true[1:] = true_records(places[1:], successors[1:])
    owner = np.maximum.accumulate(np.where(true & (head >= 0), np.arange(len(file)), -1))
    file = file.assign(owner=owner, part=np.arange(len(file)) - owner)
    file = file[owner >= 0]
    return file.assign(parts=file.groupby("owner")["owner"].transform("size"))[["file", "start", "number", "owner", "part", "parts"]]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``, plain or compressed.

    Returns ``(record_type, record_id, refers_to, target_uri, digest, payload)``
    with the payload as binary; a header that a record lacks is null. Only
    records that can be reached from the start of their file count: text inside
    a payload that looks like a record is part of that payload, and what
    follows a damaged record is left out. Plain files are read in splits by
    many tasks.
    """
    pieces = (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").cast("binary"))
    )
    places = "file string, start bigint, number int"
    # Stored, as a second reading could split the files at other places.
    pieces = staged(pieces.mapInPandas(_numbered, f"{places}, value binary, size bigint, head bigint, length bigint"), "pieces")
    owners = pieces.drop("value").groupBy("file").applyInPandas(_owners, f"{places}, owner int, part int, parts int")
    owners = staged(owners, "records")
    owned = pieces.select("file", "start", "number", "value").join(owners, ["file", "start", "number"])
    # Only a payload that holds the magic string itself comes in several pieces.
    parts = F.transform(F.array_sort(F.collect_list(F.struct("part", "value"))), lambda p: p["value"])
    joined = F.aggregate(
        F.slice("values", 2, F.size("values")), F.get("values", F.lit(0)), lambda a, b: F.concat(a, F.lit(MAGIC.encode()), b)
    )
    several = owned.where("parts > 1").groupBy("file", "owner").agg(parts.alias("values")).select(joined.alias("value"))
    return owned.where("parts = 1").select("value").union(several).mapInPandas(
        _parsed, "record_type string, record_id string, refers_to string, target_uri string, digest string, payload binary"
    )


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI", "WARC-Payload-Digest"]
    for batch in batches:
        rows = []
        for value in batch["value"]:
            end = value.find(b"\r\n\r\n")
            found = [HEADER[name].search(value, 0, end) for name in names]
            length = int(HEADER["Content-Length"].search(value, 0, end)[1])
            rows.append([m and m[1].decode("utf-8", "replace") for m in found] + [value[end + 4 : end + 4 + length]])
        yield pd.DataFrame(rows, columns=["record_type", "record_id", "refers_to", "target_uri", "digest", "payload"])
