"""Find benchmark passages in documents by a prefix-filtered set join.

A document contains a window of an item only if it contains every shingle of
it, so the rarest one suffices as the join key. Documents are scanned for those
shingles; a place where one occurs joins the windows it stands for, and the
words around it are compared with the window's own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import staged

# Lower-cases A-Z and blanks what is no part of a word: all of ASCII but letters
# and digits.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
FILTER_BITS = 23


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def shingle_keys(words: list[bytes]) -> np.ndarray:
    """Hashes of each two neighbouring words, then of each single word. Single
    words stand for windows of one word only."""
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words)) * np.uint64(0x9E3779B97F4A7C15)
    pairs = (single[:-1] + (single[1:] >> np.uint64(17))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return np.concatenate([pairs, ~single]).view(np.int64)


def _filter_slot(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def _key_filter(keys: DataFrame) -> Broadcast:
    """Bit table of the ``key`` column for every task: of fixed size, however
    many keys there are. What it lets through in vain, the join drops."""
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - FILTER_BITS}) & 63 as int))")
    bits = keys.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    table = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in bits.collect():
        table[row["at"]] = row["bits"]
    return keys.sparkSession.sparkContext.broadcast(table)


def _passing(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    slots = _filter_slot(keys)
    hits = table.view(np.uint64)[slots >> np.uint64(6)] >> (slots & np.uint64(63))
    return np.flatnonzero(hits & np.uint64(1))


def _windows(window: int):
    """Every window of each item with its shingles and their places."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"], strict=True):
                words = words_of(text)
                if not words:
                    continue
                size = min(window, len(words))
                keys = shingle_keys(words)
                starts = range(len(words) - size + 1)
                yield pd.DataFrame({
                    "item": item,
                    "window": [b" ".join(words[i : i + size]).decode("utf-8", "replace") for i in starts],
                    "length": size,
                    "keys": [keys[i : i + size - 1] if size > 1 else keys[-1:] for i in starts],
                })

    return rows


def _counted(table: Broadcast):
    """How often the shingles in the filter occur, by batch."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch["text"]:
                if words := words_of(text):
                    keys = shingle_keys(words)
                    found.append(keys[_passing(keys, table.value)])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"key": keys, "count": counts})

    return rows


def _places(table: Broadcast, window: int):
    """Words of each document, and where shingles in the filter occur: the key,
    its place, and the words around it that a window could cover."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths, places = [], []
            for text in batch["text"]:
                words = words_of(text)
                own = []
                if words:
                    keys = shingle_keys(words)
                    for i in _passing(keys, table.value).tolist():
                        at = i if i < len(words) - 1 else i - len(words) + 1
                        first = max(0, at - window + 1)
                        around = b" ".join(words[first : at + window]).decode("utf-8", "replace")
                        own.append({"key": int(keys[i]), "at": at, "first": first, "around": around})
                lengths.append(len(words))
                places.append(own)
            yield batch.drop(columns="text").assign(n_words=lengths, places=places)

    return rows


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """Benchmark words in each document, one row per input row.

    Returns ``(id_col, text_key, n_words, n_hit, items)``: the document's words,
    those inside any window of ``window`` consecutive words of an item (all of
    an item with fewer), and the sorted ids of such items as strings. Case of
    A-Z and characters between words don't count. ``text_key`` is a hash of the
    text. Null texts have no words; items without words are found nowhere; an
    item without an id marks words but isn't listed.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    windows = items.mapInPandas(_windows(window), "item string, window string, length int, keys array<bigint>")
    windows = staged(windows.groupBy("window", "length", "keys").agg(F.collect_set("item").alias("items")), "windows")
    shingles = windows.select("window", F.posexplode("keys").alias("offset", "key"))

    texts = docs.select(F.col(text_col).alias("text"))
    counts = texts.mapInPandas(_counted(_key_filter(shingles.select("key"))), "key bigint, count bigint")
    counts = counts.groupBy("key").agg(F.sum("count").alias("count"))
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "key", "offset")
    rarest = shingles.join(counts, "key", "left").groupBy("window").agg(F.min(rarity).alias("rarest"))
    # A window whose rarest shingle occurs nowhere can't be contained.
    prefixes = staged(
        rarest.where("rarest.count > 0")
        .join(windows, "window")
        .groupBy(F.col("rarest.key").alias("key"))
        .agg(F.collect_list(F.struct("window", "length", F.col("rarest.offset").alias("offset"), "items")).alias("windows")),
        "prefixes",
    )

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    scanned = rows.mapInPandas(
        _places(_key_filter(prefixes.select("key")), window),
        f"id {kind}, text_key bigint, n_words bigint, places array<struct<key: bigint, at: int, first: int, around: string>>",
    )
    scanned = staged(scanned.withColumn("row", F.monotonically_increasing_id()), "places")

    places = scanned.select("row", "n_words", F.inline("places")).withColumn("around", F.split("around", " "))

    def contained(w):
        start = F.col("at") - w["offset"]
        inside = (start >= F.col("first")) & (start + w["length"] <= F.col("n_words"))
        same = F.array_join(F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, w["length"]), " ") == w["window"]
        return inside & same

    def span(w):
        return F.struct((F.col("at") - w["offset"]).alias("start"), w["length"].alias("length"), w["items"].alias("items"))

    spans = places.join(prefixes, "key").select("row", F.transform(F.filter("windows", contained), span).alias("spans"))
    found = spans.where(F.size("spans") > 0).groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    found = found.select(
        "row",
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("spans.items"))).alias("items"),
    )
    return scanned.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that hold any benchmark window. Columns
    stay as they are; documents without text stay."""
    hits = benchmark_hits(docs, benchmark, id_col, text_col, **settings).where("n_hit > 0")
    leaked = hits.select("text_key").distinct()
    return docs.join(leaked, F.xxhash64(docs[text_col]) == leaked["text_key"], "left_anti")
