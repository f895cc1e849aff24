"""Group near-duplicate vectors with spherical k-means cells and blocked cosine products.

Cell centres are fitted on a bounded sample. Centres that would link with each
other share one cell, so a large group of near copies, which draws many centres,
stays together. Every vector is then placed in its ``PROBES`` nearest cells, so
that two close vectors on either side of a border still meet. Within a cell all vectors are compared as blocks
of a bounded size, each pair of blocks in a group of its own, which spreads a
crowded cell over many tasks. A block pair reports link counts and one row per
linked vector, never the links themselves.

Equal vectors are folded into one with a count before anything is compared.

Defined results: vectors that are NULL, empty or zero, or hold NULL or
non-finite components, link with nothing. Vectors of different lengths don't
link. Rows that repeat a ``vec_id`` count as vectors of their own. Further
columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, settle
from tidemark.llm.components import components

PROBES = 5
BLOCK_VECTORS = 1024
#: The centres are fitted on at most so many vectors, and so many numbers in all.
SAMPLE_VECTORS, SAMPLE_NUMBERS = 40_000, 4_000_000
MOST_CELLS = 4096


def unit(rows: list) -> np.ndarray:
    """Vectors of equal length scaled to length 1 in double precision."""
    values = np.array(rows, np.float64)
    values /= np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def cell_centres(sample: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means: centres are the directions of their members' sums."""
    centres = sample[np.random.default_rng(0).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        home = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def merged_cells(centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The centres ordered by cell, and where each cell begins; chains of centres at ``least`` or above are one cell."""
    size = np.linalg.norm(centres, axis=1, keepdims=True)
    near = (centres / size) @ (centres / size).T >= least
    np.fill_diagonal(near, True)
    cell = np.arange(len(centres))
    while True:
        low = np.array([cell[row].min() for row in near])
        before, cell = cell, low[low]
        if (cell == before).all():
            break
    order = np.argsort(cell, kind="stable")
    return centres[order], np.unique(cell[order], return_index=True)[1]


def fit_cells(distinct: DataFrame, least: float) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Cells for each length of vector; the number of centres grows with the square root of the table."""
    sizes = distinct.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("rows")).collect()
    cells = {}
    for length, rows in sizes:
        most = max(1, min(SAMPLE_VECTORS, SAMPLE_NUMBERS // length))
        sample = (distinct.filter(F.size("embedding") == length).select("id", "embedding")
                  .orderBy(F.xxhash64("id"), "id").limit(most).collect())
        centres = cell_centres(unit([r.embedding for r in sample]), min(MOST_CELLS, int(2 * rows**0.5) + 1))
        cells[length] = merged_cells(centres, least)
    return cells


def _place(fitted):
    def place(batches):
        for batch in batches:
            vectors = batch["embedding"].to_pylist()
            nearest: list = [None] * len(vectors)
            for length in set(map(len, vectors)):
                rows = [i for i, v in enumerate(vectors) if len(v) == length]
                centres, starts = fitted.value[length]
                close = np.maximum.reduceat(unit([vectors[i] for i in rows]) @ centres.T, starts, axis=1)
                probes = min(PROBES, close.shape[1])
                for i, cells in zip(rows, np.argpartition(-close, probes - 1, axis=1)[:, :probes].tolist(), strict=True):
                    nearest[i] = sorted(cells)
            yield batch.append_column("cells", pa.array(nearest, pa.list_(pa.int32())))
    return place


def _compare(least: float):
    def compare(group: pa.Table) -> pa.Table:
        """Links between the blocks of one group, or within its only block."""
        cell, left, right = (group[c][0].as_py() for c in ("cell", "left", "right"))
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        vectors, cells, block = unit(group["embedding"].to_pylist()), np.array(group["cells"].to_pylist()), group["block"].to_numpy()
        a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
        near = vectors[a] @ vectors[b].T >= least
        if left == right:
            near = np.triu(near, 1)
        rows, columns = near.any(1), near.any(0)
        near, a, b = near[rows][:, columns], a[rows], b[columns]
        # vectors that share several cells are linked in the first of them
        for one in np.where(cells[a] < cell, cells[a], -1).T:
            for other in np.where(cells[b] < cell, cells[b], -2).T:
                near &= one[:, None] != other
        links = np.zeros(len(ids))
        links[a] += near @ copies[b].astype(float)
        links[b] += copies[a].astype(float) @ near
        root, none = ids.copy(), np.iinfo(np.int64).max
        while True:
            before = root.copy()
            root[a] = np.minimum(root[a], np.where(near, root[b], none).min(1, initial=none))
            root[b] = np.minimum(root[b], np.where(near, root[a][:, None], none).min(0, initial=none))
            if (root == before).all():
                break
        linked = links > 0
        return pa.table({"id": pa.array(ids[linked], pa.int64()), "links": pa.array(links[linked].astype(np.int64)),
                         "root": pa.array(root[linked], pa.int64())})
    return compare


def group_vectors(embeddings: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Per vector ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other vectors at ``least_cosine`` or above,
    ``component_id`` is the smallest ``vec_id`` that links lead to.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & F.coalesce(~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    keyed = rows.select("vec_id", "embedding", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")).alias("hash"),
                        F.xxhash64(F.lit(1), "embedding").alias("check"))
    distinct = settle(keyed.filter(F.col("hash").isNotNull()).groupBy("hash", "check").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))

    fitted = spark.sparkContext.broadcast(fit_cells(distinct, least_cosine))
    placed = settle(map_batches(distinct.select("id", "copies", "embedding"), _place(fitted),
                                "id long, copies long, embedding array<double>, cells array<int>"))
    members = placed.select("*", F.size("embedding").alias("length"), F.explode("cells").alias("cell"))
    blocks = members.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    dealt = members.join(F.broadcast(blocks), ["length", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    paired = (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")}))
    found = settle(paired.select("length", "cell", "left", "right", "block", "id", "copies", "embedding", "cells")
                   .groupBy("length", "cell", "left", "right").applyInArrow(_compare(least_cosine), "id long, links long, root long"))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.filter(F.col("id") != F.col("root")).select(F.col("id").alias("a"), F.col("root").alias("b")))
    firsts = (distinct.select("hash", "check", "id", "copies").join(links, "id", "left")
              .join(groups, F.col("id") == F.col("node"), "left")
              .select("hash", "check", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                      F.coalesce("root", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "hash", "check").join(settle(firsts), ["hash", "check"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
