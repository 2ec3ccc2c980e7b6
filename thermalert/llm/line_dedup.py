"""Drop lines that many documents repeat, and keep that reversible.

The exact record is a table of references: one row per document and line key
it holds.  New documents are added to it and deleted ones taken out, so the
lines to drop can be derived again at any time, and a line that has become
rare comes back.  A line key is the line without ASCII white space at its
ends and with A-Z lower-cased.

Few lines of a corpus are repeated.  The keys of those that are go into cuckoo
filters, one per shard of the key space, which also support insertion and
deletion.  Documents are probed against the filters, and only lines that hit
are looked up in the exact table, so false hits never drop a line.  While the
filters are small they are broadcast; beyond that size every long enough line
is looked up.

A null or empty text is one empty line.  Every row counts as one document;
rows that share the largest ``doc_id`` all keep a line.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermalert.llm.tables import corpus_table
from thermalert.session import checkpointed

MIN_LENGTH = 20
MIN_DOCUMENTS = 3
SHARD_KEYS = 1 << 16
# Filters take about 3 bytes a key; with more keys than this they are not broadcast.
BROADCAST_KEYS = 1 << 24

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SPACES = " \t\n\x0b\x0c\r"
SLOTS, MAX_MOVES = 4, 500
_MIX = np.uint64(0x9E3779B97F4A7C15)


class CuckooFilter:
    """A set of 64-bit keys in 16 bits each, with rare false hits and no misses.

    Each key has two possible buckets; a full bucket moves one of its entries
    to that entry's other bucket.  When no place is found the table doubles.
    """

    def __init__(self, keys: np.ndarray, table: np.ndarray | None = None):
        self.keys = {int(k) for k in keys}
        self.table = table
        if table is None:
            self._build(max(1, int(np.ceil(len(self.keys) / (0.8 * SLOTS)))))

    def _build(self, buckets: int) -> None:
        size = 1 << (buckets - 1).bit_length()
        while True:
            self.table = np.zeros((size, SLOTS), np.uint16)
            if all(self._place(k) for k in self.keys):
                return
            size *= 2

    @staticmethod
    def _prints(keys: np.ndarray) -> np.ndarray:
        return ((keys >> np.uint64(48)).astype(np.uint16) | np.uint16(1)).astype(np.uint16)

    def _buckets(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.table) - 1)
        first = keys & mask
        return first, first ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return ((prints.astype(np.uint64) * _MIX) >> np.uint64(32)) & np.uint64(len(self.table) - 1)

    def _place(self, key: int) -> bool:
        one = np.array([key], np.uint64)
        entry = self._prints(one)
        bucket, other = (int(b[0]) for b in self._buckets(one, entry))
        for b in (bucket, other):
            free = np.flatnonzero(self.table[b] == 0)
            if len(free):
                self.table[b, free[0]] = entry[0]
                return True
        for move in range(MAX_MOVES):
            slot = move % SLOTS
            entry[0], self.table[bucket, slot] = self.table[bucket, slot], entry[0]
            bucket ^= int(self._jump(entry)[0])
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = entry[0]
                return True
        return False

    def insert(self, key: int) -> None:
        if key not in self.keys:
            self.keys.add(key)
            if not self._place(key):
                self._build(2 * len(self.table))

    def delete(self, key: int) -> None:
        """Take out a key that was inserted; other keys stay."""
        if key in self.keys:
            self.keys.remove(key)
            one = np.array([key], np.uint64)
            entry = self._prints(one)
            for b in self._buckets(one, entry):
                used = np.flatnonzero(self.table[int(b[0])] == entry[0])
                if len(used):
                    self.table[int(b[0]), used[0]] = 0
                    return

    def holds(self, keys: np.ndarray) -> np.ndarray:
        prints = self._prints(keys)
        first, second = self._buckets(keys, prints)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(all_lines: Column, min_length: int = MIN_LENGTH) -> Column:
    """The 128-bit key of each line; null for lines whose key text is shorter than ``min_length``."""

    def key(line: Column) -> Column:
        bare = F.translate(F.btrim(line, F.lit(_SPACES)), _UPPER, _UPPER.lower())
        long_enough = F.length(bare) >= min_length
        return F.when(long_enough, F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b")))

    return F.transform(all_lines, key)


def references(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The exact record of ``docs``: ``doc_id`` and ``key``, once per document and key."""
    keys = F.array_compact(F.array_distinct(line_keys(lines(F.col("text")), min_length)))
    return docs.select("doc_id", F.explode(keys).alias("key"))


def add_documents(record: DataFrame, docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    return record.unionByName(references(docs, min_length))


def delete_documents(record: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return record.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")


def repeated_keys(record: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Keys held by at least ``min_documents`` documents: their count and the document that keeps the line."""
    counts = record.groupBy("key").agg(F.count("*").alias("n_documents"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_documents") >= min_documents)


@dataclass(frozen=True)
class ShardedFilter:
    """Cuckoo filters by the shard that a key belongs to."""

    tables: dict[int, np.ndarray]
    shards: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.zeros(len(keys), bool)
        shard = (keys >> np.uint64(24)) % np.uint64(self.shards)
        order = np.argsort(shard, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            if len(own) and (table := self.tables.get(int(shard[own[0]]))) is not None:
                out[own] = CuckooFilter(np.zeros(0, np.uint64), table).holds(keys[own])
        return out


def _build_shard(keys: pd.DataFrame) -> pd.DataFrame:
    table = CuckooFilter(keys.a.to_numpy().view(np.uint64)).table
    return pd.DataFrame({"shard": [keys.shard.iloc[0]], "table": [table.tobytes()]})


def build_filters(repeated: DataFrame, n_keys: int) -> ShardedFilter:
    """Filters over the keys of ``repeated``, built shard by shard on the cluster."""
    shards = max(1, -(-n_keys // SHARD_KEYS))
    unsigned = F.shiftrightunsigned("key.a", 24)
    built = (
        repeated.select(F.col("key.a").alias("a"), (unsigned % shards).alias("shard"))
        .groupBy("shard")
        .applyInPandas(_build_shard, "shard long, table binary")
    )
    return ShardedFilter({r.shard: np.frombuffer(r.table, np.uint16).reshape(-1, SLOTS) for r in built.collect()}, shards)


def _probe(filters: ShardedFilter):
    shared = SparkSession.active().sparkContext.broadcast(filters)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def probe(keys: pd.Series) -> pd.Series:
        """Positions of the keys that may be repeated."""
        sizes = keys.map(len).to_numpy()
        flat = np.concatenate([*keys, np.zeros(0, np.int64)]).astype(np.int64).view(np.uint64)
        hit = shared.value.holds(flat)
        ends = np.cumsum(sizes)
        return pd.Series([np.flatnonzero(hit[e - n : e]).astype(np.int32) for e, n in zip(ends, sizes, strict=True)], dtype=object)

    return probe


_TEXT_HASH = "_text_hash"


def _text_hash() -> Column:
    """Tells apart rows that share a ``doc_id`` but not their text."""
    return F.xxhash64("text").alias(_TEXT_HASH)


def lines_to_drop(docs: DataFrame, repeated: DataFrame, min_length: int = MIN_LENGTH, broadcast_keys: int = BROADCAST_KEYS) -> DataFrame:
    """Per ``doc_id`` and text with any: the positions of the lines that ``repeated`` leaves to another document."""
    n_keys = repeated.count()
    keys = docs.select("doc_id", _text_hash(), line_keys(lines(F.col("text")), min_length).alias("keys"))
    if n_keys <= broadcast_keys:
        first = F.transform("keys", lambda k: F.coalesce(k["a"], F.lit(0)))
        suspects = keys.withColumn("at", F.explode(_probe(build_filters(repeated, n_keys))(first)))
        suspects = suspects.select("doc_id", _TEXT_HASH, "at", F.get("keys", F.col("at")).alias("key"))
    else:
        suspects = keys.select("doc_id", _TEXT_HASH, F.posexplode("keys").alias("at", "key"))
    return (
        suspects.join(repeated, "key")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", _TEXT_HASH)
        .agg(F.collect_set("at").alias("dropped"))
    )


_DROPPED = "_dropped_lines"


def with_dropped_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with the positions of the lines that go; null where all stay."""
    repeated = checkpointed(repeated_keys(references(docs, min_length), min_documents))
    dropped = lines_to_drop(docs, repeated, min_length).withColumnRenamed("dropped", _DROPPED)
    return docs.withColumn(_TEXT_HASH, _text_hash()).join(dropped, ["doc_id", _TEXT_HASH], "left")


def _kept(all_lines: Column) -> Column:
    return F.filter(all_lines, lambda line, i: ~F.array_contains(_DROPPED, i))


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with repeated lines taken out of their texts; texts without any stay as they are."""
    text = F.when(F.col(_DROPPED).isNull(), F.col("text")).otherwise(F.array_join(_kept(lines(F.col("text"))), "\n"))
    return with_dropped_lines(docs, min_length, min_documents).withColumn("text", text).select(docs.columns)


def document_line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, how many go as repeated, and a digest of the text that stays."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    n_dropped = F.when(F.col(_DROPPED).isNull(), 0).otherwise(F.size(_DROPPED))
    text = F.coalesce("text", F.lit(""))
    kept = F.when(F.col(_DROPPED).isNull(), text).otherwise(F.array_join(_kept(lines(text)), "\n"))
    return with_dropped_lines(docs).select(
        "doc_id",
        F.size(lines(text)).cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
        F.sha2(kept, 256).alias("kept_sha256"),
    )
