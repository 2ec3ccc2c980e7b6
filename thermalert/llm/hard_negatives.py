"""Mine hard negatives: for an anchor and each of its positives, the nearest rows of other labels that are safely less alike.

The best negatives for a positive lie in a window of scores below the
positive's own score.  The windows of one anchor overlap, so they are not
searched one by one: their upper limits split the scores into disjoint slots,
each row counts for one slot, and every task keeps only the best few rows of a
slot.  What tasks kept is merged by slot, and joining the slots from a window's
upper limit downwards answers each window.

Anchors and vectors are dealt into a grid of cells, about two for each task slot.
A cell compares its strip of anchors with its share of the vectors, read batch
by batch, so its memory does not grow with the table.  All pairs are compared
exactly; only a few rows per anchor and cell are written out.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermalert.llm.whole_vectors import as_matrix, inner_products, is_finite_vector, whole_components
from thermalert.session import checkpointed

POSITIVES, NEGATIVES = 5, 3
# Share of the positive's score, in hundredths, that a negative's score has at least and at most.
LEAST, MOST = 50, 95
# Anchors of a cell, and how many anchors and vectors are compared at once.
STRIP, ANCHORS_AT_ONCE, VECTORS_AT_ONCE = 32_768, 2_048, 512
HIGHEST = np.iinfo(np.int64).max
LOWEST = -HIGHEST
BEST = "anchor_id long, slot int, best array<struct<descending: long, vec_id: long>>"


class SlotBests:
    """The best ``k`` rows in every slot of some anchors.

    ``limits`` has each anchor's upper limits in ascending order; a slot holds
    the scores above the limit before and up to its own.  Rows come in
    ascending order of ids, so a later row with the same score never wins.
    """

    def __init__(self, anchors: pa.RecordBatch, k: int, same_label: bool):
        self.ids, self.labels, self.floors = (anchors[c].to_numpy() for c in ("vec_id", "label", "floor"))
        self.vectors = as_matrix(anchors["vector"])
        self.same_label = same_label
        n_slots = anchors["limits"].value_lengths().to_numpy()
        # Unused slots of anchors with fewer limits repeat the last one and so stay empty.
        places = np.minimum(np.arange(n_slots.max()), n_slots[:, None] - 1) + (np.cumsum(n_slots) - n_slots)[:, None]
        self.limits = anchors["limits"].flatten().to_numpy()[places]
        self.scores = np.full((*self.limits.shape, k), LOWEST)
        self.rows = np.zeros_like(self.scores)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        for first in range(0, len(self.ids), ANCHORS_AT_ONCE):
            part = slice(first, first + ANCHORS_AT_ONCE)
            scores = inner_products(self.vectors[part], vectors)
            slots = sum((scores > limit[:, None]).astype(np.int8) for limit in self.limits[part].T)
            worst = np.append(self.scores[part, :, -1], np.full((len(scores), 1), HIGHEST), axis=1)
            better = scores > np.take_along_axis(worst, slots, axis=1)
            better &= (scores >= self.floors[part, None]) & ((self.labels[part, None] == labels) == self.same_label)
            better &= self.ids[part, None] != ids
            anchor, row = np.nonzero(better)
            self._keep((anchor + first) * self.limits.shape[1] + slots[anchor, row], scores[anchor, row], ids[row])

    def _keep(self, places: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        """Merge new rows into the best ones of their places, an anchor's slot each."""
        k = self.scores.shape[2]
        best_scores, best_rows = self.scores.reshape(-1, k), self.rows.reshape(-1, k)
        changed = np.unique(places)
        places = np.concatenate([np.repeat(changed, k), places])
        scores = np.concatenate([best_scores[changed].ravel(), scores])
        rows = np.concatenate([best_rows[changed].ravel(), rows])
        order = np.lexsort((rows, -scores, places))
        places = places[order]
        rank = np.arange(len(places)) - np.searchsorted(places, places)
        kept = rank < k
        best_scores[places[kept], rank[kept]] = scores[order][kept]
        best_rows[places[kept], rank[kept]] = rows[order][kept]

    def found(self) -> Iterator[dict]:
        for anchor, slot in zip(*np.nonzero(self.scores[:, :, 0] > LOWEST), strict=True):
            best = zip(self.scores[anchor, slot].tolist(), self.rows[anchor, slot].tolist(), strict=True)
            pairs = [{"descending": -score, "vec_id": row} for score, row in best if score > LOWEST]
            yield {"anchor_id": int(self.ids[anchor]), "slot": int(slot), "best": pairs}


def _best_of_cell(k: int, same_label: bool):
    """Search one cell, whose anchors come before its vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, bests = [], None
        for batch in batches:
            n_anchors = len(batch) - batch["limits"].null_count
            if n_anchors:
                anchors.append(batch.slice(0, n_anchors))
            others = batch.slice(n_anchors)
            if not anchors or not len(others):
                continue
            if bests is None:
                bests = SlotBests(pa.Table.from_batches(anchors).combine_chunks().to_batches()[0], k, same_label)
            for start in range(0, len(others), VECTORS_AT_ONCE):
                part = others.slice(start, VECTORS_AT_ONCE)
                bests.add(part["vec_id"].to_numpy(), part["label"].to_numpy(), as_matrix(part["vector"]))
        if bests is not None:
            schema = pa.schema(
                {"anchor_id": pa.int64(), "slot": pa.int32(), "best": pa.list_(pa.struct({"descending": pa.int64(), "vec_id": pa.int64()}))}
            )
            yield from pa.Table.from_pylist(list(bests.found()), schema).to_batches()

    return search


def best_in_slots(anchors: DataFrame, vectors: DataFrame, n_anchors: int, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` vectors in every slot of every anchor, with the negated score first.

    ``anchors`` have ``vec_id``, ``label``, ``vector``, their ``limits`` and a
    ``floor`` below which scores don't matter; ``vectors`` the first three.
    """
    slots = vectors.sparkSession.sparkContext.defaultParallelism
    strips = max(1, -(-n_anchors // STRIP))
    shares = -(-2 * slots // strips)
    strip, share = F.pmod(F.xxhash64("vec_id"), F.lit(strips)), F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    every_share, every_strip = (F.sequence(F.lit(0), F.lit(n - 1)) for n in (shares, strips))
    dealt_anchors = anchors.withColumn("cell", F.explode(F.transform(every_share, lambda i: strip * shares + i)))
    dealt_vectors = vectors.withColumn("cell", F.explode(F.transform(every_strip, lambda i: i * shares + share)))
    cells = (
        dealt_anchors.unionByName(dealt_vectors, allowMissingColumns=True)
        .repartitionById(strips * shares, F.col("cell").cast("int"))
        .sortWithinPartitions(F.col("limits").isNull(), "vec_id")
    )
    found = cells.mapInArrow(_best_of_cell(k, same_label), BEST)
    # At most k rows come from each share.
    best = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k)
    return found.groupBy("anchor_id", "slot").agg(best.alias("best"))


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, least: int = LEAST, most: int = MOST
) -> DataFrame:
    """The best negatives for each anchor and each of its positives, ranked from 1.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; more columns are
    ignored.  The score of two rows is the inner product of their vectors
    in whole numbers; higher scores come first, then smaller ids.  An anchor's
    positives are its first ``positives`` other rows with its label.  Their
    negatives have another label and at least ``least`` and at most ``most`` hundredths of the
    positive's score.  Pairs without any have no row.

    Rows without id or label, and those whose vector is null or holds null or
    non-finite components, take no part.  Vectors of different length are compared
    over the components both have.  Of anchors with the same id one counts; other
    repeated rows count each, but never as positives of their own id.
    """
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite_vector(F.col("embedding")))
    label = F.col("label").cast("long").alias("label")
    rows = usable.withColumn("is_anchor", is_anchor).select(
        F.col("vec_id").cast("long").alias("vec_id"), label, whole_components(F.col("embedding")).alias("vector"), "is_anchor"
    )
    vectors = rows.drop("is_anchor")
    one_row = rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = checkpointed(one_row.select("vec_id", "row.*"))
    n_anchors = anchors.count()

    anywhere = anchors.withColumns({"limits": F.array(F.lit(int(HIGHEST))), "floor": F.lit(int(LOWEST))})
    nearest = best_in_slots(anywhere, vectors, n_anchors, positives, same_label=True).select("anchor_id", F.inline("best"))
    scored = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), (-F.col("descending")).alias("positive_score"))
    windows = scored.where("positive_score >= 0").withColumns(
        {"lower": F.expr(f"(positive_score * {least} + 99) div 100"), "upper": F.expr(f"positive_score * {most} div 100")}
    )
    windows = checkpointed(windows.where("lower <= upper"))

    limits = windows.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_set("upper")).alias("limits"), F.min("lower").alias("floor")
    )
    slots = best_in_slots(anchors.join(limits, "vec_id"), vectors, n_anchors, negatives, same_label=False)
    # From the highest slot down, so that the best of every window follow one another.
    downwards = F.array_sort(F.collect_list(F.struct((-F.col("slot")).alias("order"), "best")))
    merged = slots.groupBy("anchor_id").agg(F.flatten(F.transform(downwards, lambda slot: slot.best)).alias("best"))
    in_window = F.filter("best", lambda row: (-row.descending).between(F.col("lower"), F.col("upper")))
    ranked = windows.join(merged, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(in_window, 1, negatives)).alias("place", "row")
    )
    return ranked.select(
        "anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"),
        "positive_score", (-F.col("row.descending")).alias("negative_score"),
    )
