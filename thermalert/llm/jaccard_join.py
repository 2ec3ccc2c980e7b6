"""Join documents whose sets of word shingles are nearly equal, exactly.

Two sets link when their intersection holds at least 75 % of their union.
Equal sets are treated as one from the start.  Any two sets that link share a
shingle among the first quarter of each, in whatever order shingles are put,
so only those first shingles are compared.  The order puts shingles that are
frequent in the corpus last (by a sketch of counts of fixed size over all
documents), which keeps passages that many documents share out of the way.

Sets that share a first shingle form a tile, divided into bands of similar
size.  The further back a set has the shingle, the fewer others can follow that
it shares with the other set; this gives the largest size of a set it can still link with
by this tile, its reach.  Tiles whose sets are all out of reach are dropped.

First every set is tried against the set it shares most tiles with, of
those whose shingles are the most frequent of a tile.  That is the text the others were copied
from, or one near to it, so large groups of copies are joined without
comparing all their pairs.  Then all pairs within reach that are still apart are tried.
Each trial bounds the overlap from above by counting bits of hashed bitmaps,
and intersects the sorted arrays of shingles only where that bound allows a
link.

Null and empty texts have an empty set and link with nothing.  Extra columns
are ignored; rows that share a ``doc_id`` keep a row each.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermalert.llm.components import connected_components
from thermalert.llm.shingles import WORDS, mix, shingle_set
from thermalert.llm.tables import corpus_table
from thermalert.session import checkpointed

PERCENT = 75
SKETCH_BITS = 22
# The most that one task counts in a hash range.
MOST_COUNTED = 65_535
SLICES = 16
# Up to this many document ids (16 MB) are broadcast to pick documents without a shuffle of their texts.
BROADCAST_IDS = 1_000_000


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and shingle set of each text in the second column."""
    for i, text in enumerate(batch.column(1)):
        yield i, shingle_set(np.frombuffer(text.as_buffer(), np.uint8), words) if text.is_valid else np.zeros(0, np.uint64)


def _set_id(shingles: np.ndarray) -> np.int64:
    """A number for a set; equal sets have the same."""
    return mix(np.array([np.bitwise_xor.reduce(mix(shingles + np.uint64(1))) + np.uint64(len(shingles))])).view(np.int64)[0]


def _read_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document ``size`` and ``set``; besides, with null ``doc_id``, each task's counts of hashed shingles in slices."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        names = ["doc_id", "size", "set", "slice", "counts"]
        for batch in batches:
            sizes, ids, hashed = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64), []
            for i, own in _sets(batch, words):
                if len(own):
                    sizes[i], ids[i] = len(own), _set_id(own)
                    hashed.append((own >> np.uint64(64 - SKETCH_BITS)).astype(np.int32))
            if hashed:
                counts += np.bincount(np.concatenate(hashed), minlength=len(counts))
            none = pa.nulls(len(batch), pa.int32()), pa.nulls(len(batch), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(ids), *none], names)
        parts = [part.tobytes() for part in np.split(np.minimum(counts, MOST_COUNTED).astype(np.uint16), SLICES)]
        none = [pa.nulls(SLICES, pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*none, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names)

    read = docs.select(F.col("doc_id").cast("long"), "text")
    return read.mapInArrow(run, "doc_id long, size long, set long, slice int, counts binary")


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint16).astype(np.int64)
    if sums:
        values = pa.array([s.astype(np.float32).tobytes() for s in sums.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), values], ["slice", "counts"])


def frequency_levels(sketch: DataFrame) -> np.ndarray:
    """How frequent the shingles of each hash range are, in half powers of two.

    Rare shingles fill all ranges about equally.  What lies further above the mean than chance
    explains, twice its square root, is due to frequent ones; the others have level 0.
    """
    rows = sketch.repartition(SLICES, "slice").mapInArrow(_add_counts, "slice int, counts binary").collect()
    counts = np.zeros((SLICES, (1 << SKETCH_BITS) // SLICES), np.float32)
    for row in rows:
        counts[row.slice] += np.frombuffer(row.counts, np.float32)
    counts = counts.ravel()
    mean = max(float(counts.mean(dtype=float)), 1.0)
    excess = (counts - mean) / (2 * np.sqrt(mean))
    return np.where(excess > 1, 1 + 2 * np.log2(np.maximum(excess, 1)), 0).astype(np.uint8)


def _first_shingles(docs: DataFrame, levels: np.ndarray, words: int, percent: int) -> DataFrame:
    """The shingles of each set that a linked set must share one of, with the set's reach and how frequent its shingles are.

    Copies within a task count once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            firsts, ids, sizes, reaches, common = [], [], [], [], []
            for _, own in _sets(batch, words):
                if len(own) and (set_id := _set_id(own)) not in seen:
                    seen.add(set_id)
                    n = len(own) - -(-percent * len(own) // 100) + 1
                    frequent = shared.value[own >> np.uint64(64 - SKETCH_BITS)]
                    order = np.lexsort((own, frequent))[:n]
                    common.append(1000 * int(frequent.sum()) // len(own))
                    firsts.append(own[order].view(np.int64))
                    ids.append(set_id)
                    sizes.append(len(own))
                    reaches.append((len(own) - np.arange(n)) * (100 + percent) // percent - len(own))
            if firsts:
                n = [len(f) for f in firsts]
                per_set = [np.repeat(c, n).astype(np.int32) for c in (sizes, common)]
                columns = [np.concatenate(firsts), np.repeat(ids, n), *per_set, np.concatenate(reaches).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "set", "size", "common", "reach"])

    return docs.select("doc_id", "text").mapInArrow(run, "shingle long, set long, size int, common int, reach int")


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle by its hash, in about twice as many bits as there are shingles."""
    bits = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[shingles & np.uint64(bits - 1)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def most_in_common(a: bytes, n_a: int, b: bytes, n_b: int) -> int:
    """An upper bound of the overlap: every bit that only one bitmap has stands for a shingle that only one set has."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    y = np.bitwise_or.reduce(y.reshape(-1, len(x)), axis=0)
    only_x, only_y = int(np.bitwise_count(x & ~y).sum()), int(np.bitwise_count(y & ~x).sum())
    small, large = (n_a, n_b) if len(a) <= len(b) else (n_b, n_a)
    return min(small - only_x, large - only_y)


def links(overlap: int, n_a: int, n_b: int, percent: int = PERCENT) -> bool:
    return 100 * overlap >= percent * (n_a + n_b - overlap)


def _encoded_sets(docs: DataFrame, wanted: DataFrame, words: int, encode: Callable[[np.ndarray], bytes]) -> DataFrame:
    """``set``, ``size`` and ``data``, the encoded shingles, of the documents in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s for _, s in _sets(batch, words)]
            columns = [
                pa.array([_set_id(s) for s in own], pa.int64()),
                pa.array([len(s) for s in own], pa.int32()),
                pa.array([encode(s) for s in own], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["set", "size", "data"])

    ids = checkpointed(wanted.select("doc_id"))
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    chosen = docs.join(ids, "doc_id", "left_semi").select("doc_id", "text")
    return chosen.mapInArrow(run, "set long, size int, data binary")


def _linked_pairs(pairs: DataFrame, bitmaps: DataFrame, docs: DataFrame, first_doc: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs of sets (``a``, ``b``) that link.

    Only sets whose bitmaps allow a link are read again as whole arrays.
    """

    @F.pandas_udf("boolean")
    def may_link(a: pd.Series, n_a: pd.Series, b: pd.Series, n_b: pd.Series) -> pd.Series:
        rows = zip(a, n_a, b, n_b, strict=True)
        return pd.Series([links(most_in_common(p, n, q, m), n, m, percent) for p, n, q, m in rows], dtype=bool)

    @F.pandas_udf("boolean")
    def do_link(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for p, q in zip(a, b, strict=True):
            x, y = np.frombuffer(p, np.uint64), np.frombuffer(q, np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            out.append(links(int((both[1:] == both[:-1]).sum()), len(x), len(y), percent))
        return pd.Series(out, dtype=bool)

    def side(sets: DataFrame, name: str) -> DataFrame:
        return sets.select(F.col("set").alias(name), F.col("size").alias(f"size_{name}"), F.col("data").alias(f"data_{name}"))

    likely = checkpointed(
        pairs.join(side(bitmaps, "a"), "a")
        .join(side(bitmaps, "b"), "b")
        .where(may_link("data_a", "size_a", "data_b", "size_b"))
        .select("a", "b")
    )
    if not likely.take(1):
        return likely
    either = likely.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    arrays = _encoded_sets(docs, first_doc.join(either, "set", "left_semi"), words, np.ndarray.tobytes)
    return likely.join(side(arrays, "a"), "a").join(side(arrays, "b"), "b").where(do_link("data_a", "data_b")).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to."""
    read = checkpointed(_read_sets(docs, words))
    levels = frequency_levels(read.where("slice is not null").select("slice", "counts"))
    sets = read.where("slice is null").select("doc_id", "size", "set")

    # Of two sets that link by a tile, the smaller one reaches beyond its own size.
    tile = Window.partitionBy("shingle")
    most_common = F.max(F.struct("common", "set")).over(tile)["set"]
    tiles = checkpointed(
        _first_shingles(docs, levels, words, percent)
        .withColumns({
            "first": F.min("set").over(tile), "last": F.max("set").over(tile),
            "centre": most_common, "reaches": F.max(F.expr("reach >= size")).over(tile),
        })
        .where("first < last and reaches")
        .select("shingle", "set", "size", "reach", "centre")
        .distinct()
    )

    wanted = tiles.select("set").distinct()
    first_doc = sets.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id")).join(wanted, "set", "left_semi")
    first_doc = checkpointed(first_doc)
    bitmaps = checkpointed(_encoded_sets(docs, first_doc, words, bitmap))

    shared = tiles.where("centre != set").groupBy("set", "centre").agg(F.count("*").alias("n"))
    one_each = shared.groupBy(F.col("set").alias("a")).agg(F.max_by("centre", F.struct("n", "centre")).alias("b"))
    found = checkpointed(_linked_pairs(one_each, bitmaps, docs, first_doc, words, percent))
    parts = connected_components(found)

    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent))).alias("band")
    grouped = (
        tiles.select("shingle", "set", "size", "reach", band)
        .join(parts.withColumnRenamed("node", "set"), "set", "left")
        .withColumn("component", F.coalesce("component", "set"))
    )
    # Tiles of the same sets are one: long copies share hundreds of shingles.
    members = F.struct(F.bit_xor("set"), F.count("*")).alias("tile")
    apart = grouped.groupBy("shingle").agg(members, F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    grouped = (
        grouped.join(apart.select("shingle", "tile"), "shingle")
        .groupBy("tile", "set", "size", "band", "component")
        .agg(F.max("reach").alias("reach"))
    )
    larger = grouped.select(
        "tile",
        F.col("set").alias("b"),
        F.col("size").alias("size_b"),
        F.col("reach").alias("reach_b"),
        F.col("component").alias("component_b"),
        F.explode(F.array(F.col("band") - 1, F.col("band"))).alias("band"),
    )
    rest = (
        grouped.where("reach >= size")
        .withColumnRenamed("set", "a")
        .join(larger, ["tile", "band"])
        .where("size < size_b or (size = size_b and a < b)")
        .where("size <= reach_b and size_b <= reach and component != component_b")
        .select("a", "b")
        .distinct()
    )
    parts = connected_components(found.unionByName(_linked_pairs(rest, bitmaps, docs, first_doc, words, percent)))

    group = F.when(F.col("size") > 0, F.coalesce("component", "set"))
    labelled = sets.join(parts.withColumnRenamed("node", "set"), "set", "left").select("doc_id", "size", group.alias("group"))
    smallest = labelled.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``; rows with a null ``doc_id`` all stay."""
    stays = F.max(F.col("doc_id") == F.col("component_id"))
    gone = near_duplicates(docs, words, percent).groupBy("doc_id").agg(stays.alias("stays")).where("not stays")
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of near copies it belongs to."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))
