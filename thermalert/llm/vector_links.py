"""Link nearly equal embedding vectors: by full comparison where they lie dense, through a graph elsewhere.

Vectors close to their nearest cluster centre are dense.  They are packed into
blocks, and all pairs of blocks that are near enough to hold a link are compared
in full, each pair on its own, so a large group of near copies is spread over
many tasks and loses no link.  Other vectors are compared with the blocks in
their reach in the same way.

What is left are links between vectors far from any centre.  These vectors go
to the shards of their three nearest centres, so shards overlap.  In each shard every vector is joined to near ones that do not lie
behind one another (robust pruning), and the neighbour lists of all shards are
united.  Every vector then searches each of its shards: it walks greedily from
the shard's medoid, and from where it ends expands over all neighbours within
range.  Each pair found is verified by its cosine in double precision, then
counted and joined to its group within the shard; pairs are not written out.

Only this search is approximate: pairs may be missed, none is wrong.  How many are found is
measured on a sample of the vectors, each compared with all others.  Equal vectors
count as one node, so copies are not expanded into pairs.  Vectors that are
null, zero, or hold null or non-finite components link with nothing.  Extra
columns are ignored.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermalert.llm.components import connected_components
from thermalert.llm.tables import corpus_table
from thermalert.session import checkpointed

COSINE = 0.95
SHARD_ROWS = 1_000
SAMPLE_ROWS = 20_000
OVERLAP = 3
NEAREST, DEGREE, ALPHA = 48, 16, 1.2
# Expansion passes through vectors this much beyond the range.
SLACK = 0.05
BLOCK = 1_024
# Vectors within this many times the range of their centre are dense.
DENSE = 1.5
# Blocks of dense vectors grow with the table up to this size, so that each vector takes part in fewer pairs of blocks.
LARGEST_BLOCK = 8_192


# Vectors compared with all others to measure how many links are found, and the least share of links.
AUDIT_ROWS, LEAST_RECALL = 256, 0.9


def bounded_sample(nodes: DataFrame, n: int, rows: int) -> np.ndarray:
    """About ``rows`` of the ``n`` vectors, picked by their hash where they lie, so no more than these reach the driver."""
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(min(1.0, rows / n) * (1 << 30))
    picked = nodes.where(share).select("vector").toPandas().vector
    return np.stack(picked) if len(picked) else np.stack(nodes.limit(1).toPandas().vector)


def cluster_centres(sample: np.ndarray, k: int, turns: int = 5) -> np.ndarray:
    centres = sample[np.random.default_rng(0).choice(len(sample), min(k, len(sample)), replace=False)]
    for _ in range(turns):
        nearest = np.concatenate([np.argmax(part @ centres.T, axis=1) for part in np.array_split(sample, -(-len(sample) // BLOCK))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-12), centres)
    return centres


def robust_neighbours(vectors: np.ndarray) -> list[np.ndarray]:
    """For each vector up to ``DEGREE`` near ones, without those much nearer to one already chosen."""
    out = []
    for start in range(0, len(vectors), BLOCK):
        cosines = vectors[start : start + BLOCK] @ vectors.T
        cosines[np.arange(len(cosines)), np.arange(start, start + len(cosines))] = -2
        n = min(NEAREST, len(vectors) - 1)
        near = np.argpartition(-cosines, n - 1, axis=1)[:, :n] if n else np.zeros((len(cosines), 0), int)
        for own, row in zip(near, cosines, strict=True):
            left = own[np.argsort(-row[own])]
            between = 1 - vectors[left] @ vectors[left].T
            away = 1 - row[left]
            alive, chosen = np.ones(len(left), bool), []
            for i in range(len(left)):
                if alive[i]:
                    chosen.append(left[i])
                    if len(chosen) == DEGREE:
                        break
                    alive &= ALPHA * between[i] > away
            out.append(np.array(chosen, int))
    return out


def search_shard(vectors: np.ndarray, neighbours: list[np.ndarray], cosine: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each vector, the others within range that the graph leads to."""
    n = len(vectors)
    start, end = np.repeat(np.arange(n), [len(own) for own in neighbours]), np.concatenate(neighbours)
    edges = np.unique(np.concatenate([start * n + end, end * n + start]))
    graph = np.split(edges % n, np.searchsorted(edges, np.arange(1, n) * n))
    medoid = int(np.argmax(vectors @ vectors.mean(axis=0)))
    seen = np.zeros(n, bool)
    for query in range(n):
        v, at = vectors[query], medoid
        here = float(vectors[at] @ v)
        while len(graph[at]):
            near = vectors[graph[at]] @ v
            if near.max() <= here:
                break
            at, here = int(graph[at][near.argmax()]), float(near.max())
        front = np.unique([at, query])
        visited, found = [front], [np.array([at] if at != query and here >= cosine else [], int)]
        while len(front):
            seen[visited[-1]] = True
            around = np.unique(np.concatenate([graph[i] for i in front]))
            around = around[~seen[around]]
            visited.append(around)
            near = vectors[around] @ v
            front = around[near >= cosine - SLACK]
            found.append(around[near >= cosine])
        seen[np.concatenate(visited)] = False
        yield query, np.concatenate(found)


def _roots(parent: np.ndarray, items: np.ndarray) -> np.ndarray:
    while not np.array_equal(above := parent[items], items):
        items = above
    return items


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


class DenseBlocks:
    """Blocks of dense vectors, and which of them may hold links with one another.

    ``cells`` has, by the number of its centre, how many dense vectors a cell
    holds and the largest angle between them and the centre.  Small neighbouring cells share a block, and large
    ones are divided into several.
    """

    def __init__(self, cells: dict[int, tuple[int, float]], centres: np.ndarray, angle: float, block_rows: int):
        self.place = {cell: i for i, cell in enumerate(cells)}
        self.centres = centres[list(cells)]
        sizes = np.array([n for n, _ in cells.values()], int)
        self.radius = np.array([r for _, r in cells.values()], float)
        # A little more than the angle, for rounding.
        self.reach = self.radius + angle + 1e-6
        self.first, self.parts = np.full(len(cells), -1), np.maximum(1, -(-sizes // block_rows))
        self.n = 0
        for start in range(len(cells)):
            if self.first[start] >= 0:
                continue
            self.first[start], rows = self.n, sizes[start]
            for i in self._near(start) if self.parts[start] == 1 else ():
                if self.first[i] < 0 and rows + sizes[i] <= block_rows:
                    self.first[i], rows = self.n, rows + sizes[i]
            self.n += self.parts[start]
        partners = [set() for _ in range(self.n)]
        for i in range(len(cells)):
            others = self.blocks(self._near(i))
            for block in self.blocks([i]):
                partners[block].update(others)
        self.partners = [sorted(p) for p in partners]

    def _near(self, i: int) -> np.ndarray:
        """Cells that may link with a cell, nearest first."""
        angles = _angles(self.centres @ self.centres[i])
        near = np.flatnonzero(angles <= self.reach[i] + self.radius)
        return near[np.argsort(angles[near])]

    def blocks(self, cells) -> list[int]:
        return sorted({int(self.first[i]) + part for i in cells for part in range(self.parts[i])})

    def _task(self, a: int, b: int) -> int:
        return min(a, b) * self.n + max(a, b)

    def tasks_of_dense(self, cell: int, salt: int) -> list[tuple[int, int]]:
        """Every pair of blocks that a dense vector takes part in, with its own block."""
        i = self.place[cell]
        block = int(self.first[i]) + salt % int(self.parts[i])
        return [(self._task(block, other), block) for other in self.partners[block]]

    def tasks_of_other(self, vector: np.ndarray, salt: int) -> list[tuple[int, int]]:
        """For each block in reach of any other vector one of the pairs with that block, and the block as ``-1 - block``."""
        near = self.blocks(np.flatnonzero(_angles(self.centres @ vector) <= self.reach))
        return [(self._task(b, self.partners[b][salt % len(self.partners[b])]), -1 - b) for b in near]


def compare_blocks(rows: pd.DataFrame, n_blocks: int, cosine: float) -> pd.DataFrame:
    """Links between the two blocks of a task, and of the other vectors with the block they came for."""
    ids, copies, vectors = rows.node.to_numpy(), rows.copies.to_numpy(float), np.stack(rows.vector)
    a, b = divmod(int(rows.task.iat[0]), n_blocks)
    at = {block: np.flatnonzero(rows.block == block) for block in {a, b, -1 - a, -1 - b}}
    parent, others = np.arange(len(ids)), np.zeros(len(ids))
    for left, right in {(a, b), (-1 - a, a), (-1 - b, b)}:
        theirs = at[right]
        for start in range(0, len(at[left]) if len(theirs) else 0, BLOCK):
            ours = at[left][start : start + BLOCK]
            hit = vectors[ours] @ vectors[theirs].T >= cosine
            if left == right:
                hit[np.arange(len(ours)), np.arange(start, start + len(ours))] = False
            else:
                others[theirs] += copies[ours] @ hit
            others[ours] += hit @ copies[theirs]
            for i in np.flatnonzero(hit.any(axis=1)):
                roots = np.unique(_roots(parent, np.append(theirs[hit[i]], ours[i])))
                parent[roots] = roots[0]
    linked = others > 0
    roots = ids[_roots(parent, np.arange(len(ids)))]
    return pd.DataFrame({"node": ids[linked], "others": others[linked].astype(np.int64), "root": roots[linked]})


def _dense_links(placed: DataFrame, centres: np.ndarray, n: int, cosine: float) -> DataFrame:
    """All links that a dense vector has a part in."""
    cells = placed.where("dense").groupBy("home").agg(F.count("*").alias("n"), F.max("away").alias("away")).orderBy("home")
    block_rows = min(max(BLOCK, n // 64), LARGEST_BLOCK)
    blocks = DenseBlocks({r.home: (r.n, r.away) for r in cells.collect()}, centres, float(_angles(cosine)), block_rows)
    shared, n_blocks = placed.sparkSession.sparkContext.broadcast(blocks), blocks.n

    @F.pandas_udf("array<struct<task: long, block: int>>")
    def tasks(homes: pd.Series, dense: pd.Series, salts: pd.Series, vectors: pd.Series) -> pd.Series:
        own = shared.value
        found = [
            own.tasks_of_dense(home, salt) if near else own.tasks_of_other(vector, salt)
            for home, near, salt, vector in zip(homes, dense, salts, vectors, strict=True)
        ]
        return pd.Series([[{"task": t, "block": b} for t, b in f] for f in found], dtype=object)

    salt = F.pmod(F.xxhash64("node"), F.lit(1 << 30))
    sent = placed.select("node", "vector", "copies", F.inline(tasks("home", "dense", salt, "vector")))
    # The work follows the pairs of blocks, not the bytes, so the number of partitions is given.
    n_tasks = min(max(1, sum(map(len, blocks.partners))), 16 * placed.sparkSession.sparkContext.defaultParallelism)
    return (
        sent.repartition(n_tasks, "task")
        .groupBy("task")
        .applyInPandas(lambda rows: compare_blocks(rows, n_blocks, cosine), "node long, others long, root long")
    )


def count_links(nodes: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of each ``node`` by its unit ``vector``, a row for every shard or pair of blocks it has links in.

    ``others`` sums the ``copies`` of the nodes it links with, each pair in
    only one of the places that both are in.  ``root`` is a node that links
    lead to, the same for all that are linked within that place; so pairs are
    never listed.
    """
    n = nodes.count()
    if n < 2:
        return nodes.select("node", F.lit(0).cast("long").alias("others"), F.col("node").alias("root"))
    centres = cluster_centres(bounded_sample(nodes, n, SAMPLE_ROWS), -(-OVERLAP * n // SHARD_ROWS))
    shared = nodes.sparkSession.sparkContext.broadcast(centres)

    @F.pandas_udf("shards array<int>, away double")
    def place(vectors: pd.Series) -> pd.DataFrame:
        shards, away = [], []
        for start in range(0, len(vectors), BLOCK):
            cosines = np.stack(vectors.iloc[start : start + BLOCK]) @ shared.value.T
            shards += list(np.argsort(-cosines, axis=1)[:, :OVERLAP].astype(np.int32))
            away += list(_angles(cosines.max(axis=1)))
        return pd.DataFrame({"shards": shards, "away": away})

    placed = nodes.select("node", "vector", "copies", place("vector").alias("place")).select("node", "vector", "copies", "place.*")
    dense = F.col("away") <= DENSE * float(_angles(cosine))
    placed = checkpointed(placed.withColumns({"home": F.get("shards", F.lit(0)), "dense": dense}))
    return _dense_links(placed, centres, n, cosine).unionByName(_graph_links(placed.where("not dense"), cosine))


def _graph_links(nodes: DataFrame, cosine: float) -> DataFrame:
    """Links that the graphs of the shards lead to."""
    placed = checkpointed(nodes.select("node", "vector", "copies", "shards", F.explode("shards").alias("shard")))

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard.node.to_numpy()
        near = [ids[own] for own in robust_neighbours(np.stack(shard.vector))]
        return pd.DataFrame({"node": ids, "near": near})

    graph = (
        placed.groupBy("shard").applyInPandas(build, "node long, near array<long>")
        .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    )

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        ids, copies, shards = shard.node.to_numpy(), shard.copies.to_numpy(), np.stack(shard.shards)
        place = {int(x): i for i, x in enumerate(ids)}
        near = [np.array([place[int(x)] for x in own if int(x) in place], int) for own in shard.near]
        parent, others = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for query, found in search_shard(np.stack(shard.vector), near, cosine):
            both = np.isin(shards[found], shards[query])
            first = np.where(both, shards[found], np.iinfo(np.int32).max).min(axis=1)
            others[query] = copies[found[first == shard.shard.iat[0]]].sum()
            roots = np.unique(_roots(parent, np.append(found, query)))
            parent[roots] = roots[0]
        return pd.DataFrame({"node": ids, "others": others, "root": ids[_roots(parent, np.arange(len(ids)))]})

    return placed.join(graph, "node").groupBy("shard").applyInPandas(search, "node long, others long, root long")


def unit_vector(embedding: Column) -> Column:
    """The vector with length 1; null where it is null, zero or not finite."""
    values = embedding.cast("array<double>")
    size = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    return F.when((size > 0) & (size < float("inf")), F.transform(values, lambda x: x / size))


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector: how many others it links with, its group and whether it stands for the group."""
    vectors = checkpointed(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), unit_vector(F.col("embedding")).alias("vector")))
    nodes = checkpointed(
        vectors.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    found = checkpointed(count_links(nodes, cosine))
    linked = found.groupBy("node").agg(F.sum("others").alias("others"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = nodes.join(linked, "node", "left").join(components, "node", "left")
    component = F.coalesce("component", "node", "vec_id")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("others", F.lit(0)), F.lit(0))
    return vectors.join(known, "vector", "left").select(
        "vec_id", n_links.alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def link_recall(embeddings: DataFrame, links: DataFrame, cosine: float = COSINE, rows: int = AUDIT_ROWS) -> float:
    """The share of links that ``links`` counts, for about ``rows`` vectors compared with all others."""
    vectors = embeddings.select(F.col("vec_id").alias("node"), unit_vector(F.col("embedding")).alias("vector")).where("vector is not null")
    share = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(min(1.0, rows / max(1, vectors.count())) * (1 << 30))
    sample = vectors.where(share).toPandas()
    if not len(sample):
        return 1.0
    ids, chosen = sample.node.to_numpy(), np.stack(sample.vector)

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(len(ids), np.int64)
        for part in parts:
            for start in range(0, len(part), BLOCK):
                found += (chosen @ np.stack(part.vector.iloc[start : start + BLOCK]).T >= cosine).sum(axis=1)
        yield pd.DataFrame({"vec_id": ids, "links": found})

    # Each vector also meets itself.
    true = vectors.select("vector").mapInPandas(count, "vec_id long, links long").groupBy("vec_id").agg((F.sum("links") - 1).alias("links"))
    found, whole = true.join(links, "vec_id").agg(F.sum(F.least("links", "n_links")), F.sum("links")).first()
    return found / whole if whole else 1.0


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per embedding: its links, its group of near copies and whether it is kept; warns if a sample shows many links missed."""
    embeddings = corpus_table(spark, base_dir, "embeddings")
    links = checkpointed(near_vectors(embeddings))
    recall = link_recall(embeddings, links)
    logging.getLogger(__name__).log(logging.INFO if recall >= LEAST_RECALL else logging.WARNING, "%.3f of the sampled links were found", recall)
    return links
