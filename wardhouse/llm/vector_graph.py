"""Near-duplicate vectors by search in a robust-pruned flat graph.

Vectors are dealt to the shards of their two nearest centres.  Each shard
links its vectors by robust pruning: a neighbour is kept unless one that was
kept already is much nearer to it.  A vector's lists from both shards are put
together, and the graph is searched for every vector: greedily from the
medoids of the nearest shards, and once inside the wanted range, through all
neighbours that lie in it, into other shards too.  A vector whose only partner
lies beyond its two centres has no links that lead there, so each one is also
compared with all vectors of the next nearest centres.  Links are verified in
double precision, and an audit against brute force adds centres until enough
is found or every pair has been compared.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.materialize import materialize
from .components import connected_components

log = logging.getLogger(__name__)

SHARD_VECTORS = 1_000
MAX_CENTRES = 4_096
# Vectors that the centres are fitted on; all are indexed.
CENTRE_SAMPLE = 20_000
DEGREE, CANDIDATES, SPREAD = 20, 60, 1.2
BEAM = 32
# Nearest centres that a vector is compared with before the first audit.
REACH = 8
AUDITED, ENOUGH = 4_000, 0.99
_GRAPH = "id long, neighbours array<long>, medoid boolean"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, scaled to length 1."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # tiny and huge components survive squaring
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Centres by a few rounds of k-means over a bounded sample."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(CENTRE_SAMPLE).select("vector").toArrow()
    points = _matrix(sample["vector"])
    centres = points[: min(count, MAX_CENTRES)]
    for _ in range(5):
        near = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def _placed(vectors: DataFrame, centres: np.ndarray, ranks: list[int]) -> DataFrame:
    """Each vector with its centres of these ``ranks`` (0 is the nearest): ``id``, ``vector``, ``centre`` and ``home`` (rank 0)."""
    known = vectors.sparkSession.sparkContext.broadcast(centres)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            near = np.argsort(-(_matrix(batch["vector"]) @ known.value.T), axis=1)
            for k in (k for k in ranks if k < near.shape[1]):
                columns = [batch["id"], batch["vector"], pa.array(near[:, k].astype(np.int32)), pa.array(np.full(len(batch), k == 0))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "centre", "home"])

    kinds = f"id long, vector {vectors.schema['vector'].dataType.simpleString()}, centre int, home boolean"
    return vectors.select("id", "vector").mapInArrow(place, kinds)


def _link_shard(table: pa.Table) -> pa.Table:
    """A shard's graph by robust pruning, with links both ways."""
    ids, points = table["id"].to_numpy(), _matrix(table["vector"])
    n = len(ids)
    alike = points @ points.T
    np.fill_diagonal(alike, -2)
    away = 2 - 2 * alike  # squared distances
    near = np.argsort(-alike, axis=1)[:, : min(CANDIDATES, n - 1)]
    linked = np.zeros((n, n), dtype=bool)
    kept, counts, rows = np.full((n, DEGREE), -1), np.zeros(n, dtype=int), np.arange(n)
    for k in range(near.shape[1]):
        one = near[:, k]
        # Squared distances: the factor is squared as well.
        closer = (kept >= 0) & (SPREAD**2 * away[one[:, None], kept] <= away[rows, one][:, None])
        take = np.flatnonzero((counts < DEGREE) & ~closer.any(axis=1))
        kept[take, counts[take]] = one[take]
        counts[take] += 1
        linked[take, one[take]] = True
    linked |= linked.T
    medoid = np.zeros(n, dtype=bool)
    medoid[np.argmax(points @ points.mean(axis=0))] = True
    return pa.table({"id": ids, "neighbours": pa.array([ids[row] for row in linked], pa.list_(pa.int64())), "medoid": medoid})


def _search(queries: pa.Table, nodes: pa.Table, least: float, beam: int) -> pa.Table:
    """What a shard's vectors hold for each query: links (``found``), and neighbours of links that live elsewhere."""
    out = {"query": [], "node": [], "found": []}
    if len(queries) and len(nodes):
        nodes = nodes.sort_by("id")
        ids, points = nodes["id"].to_numpy(), _matrix(nodes["vector"])
        lists = nodes["neighbours"].combine_chunks()
        far, edges = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        place = np.minimum(np.searchsorted(ids, far), len(ids) - 1)
        here = ids[place] == far
        medoids = np.flatnonzero(nodes["medoid"].to_numpy(zero_copy_only=False))
        medoids = medoids if len(medoids) else np.array([0])
        near = [place[a:b][here[a:b]] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        away = [far[a:b][~here[a:b]] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        vectors = _matrix(queries["vector"])
        for query, vector, starts in zip(queries["id"].to_pylist(), vectors, queries["starts"].to_pylist(), strict=True):
            new = np.unique(np.append(medoids, np.searchsorted(ids, starts or []))).astype(np.int64)
            alike, opened = np.full(len(ids), -2.0), np.zeros(len(ids), dtype=bool)
            while len(new):
                alike[new] = points[new] @ vector
                seen = np.flatnonzero(alike > -2)
                best = seen if len(seen) <= beam else seen[np.argpartition(-alike[seen], beam - 1)[:beam]]
                # All that lie in the range, and else the best few of the beam.
                todo = np.union1d(seen[alike[seen] >= least], best)
                todo = todo[~opened[todo]]
                todo = todo[np.argsort(-alike[todo])]
                todo = todo[: max(8, np.count_nonzero(alike[todo] >= least))]
                opened[todo] = True
                new = np.unique(np.concatenate([near[k] for k in todo])) if len(todo) else todo
                new = new[alike[new] == -2]
                if not len(new) and len(todo):
                    new = todo[:1]  # nothing new here: go on with the rest of the beam
            links = np.flatnonzero(alike >= least)
            rest = np.unique(np.concatenate([away[k] for k in links])) if len(links) else np.zeros(0, np.int64)
            links = ids[links][ids[links] != query]
            for part, found in ((links, True), (rest, False)):
                out["query"].append(np.full(len(part), query))
                out["node"].append(part)
                out["found"].append(np.full(len(part), found))
    kinds = {"query": np.int64, "node": np.int64, "found": bool}
    return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *v]).astype(kinds[c]) for c, v in out.items()})


def _searcher(least: float, beam: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        return _search(queries, nodes, least, beam)

    return search


def _comparer(least: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(queries: pa.Table, nodes: pa.Table) -> pa.Table:
        """All links between the queries and a shard's vectors."""
        low, high = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(queries) and len(nodes):
            ids, points = nodes["id"].to_numpy(), _matrix(nodes["vector"])
            for begin in range(0, len(queries), 500):
                part = queries.slice(begin, 500)
                x, y = np.nonzero(_matrix(part["vector"]) @ points.T >= least)
                x, y = part["id"].to_numpy()[x], ids[y]
                low.append(np.minimum(x, y)[x != y])
                high.append(np.maximum(x, y)[x != y])
        return pa.table({"a": np.concatenate(low), "b": np.concatenate(high)})

    return compare


def _met(asked: DataFrame, nodes: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], kinds: str) -> DataFrame:
    """What ``work`` makes of the queries for each shard, in blocks of bounded size, and the shard's vectors."""
    key = ["centre", "shard", "block"]
    loads = asked.groupBy("centre", "shard").agg(F.ceil(F.count("*") / (4 * SHARD_VECTORS)).cast("int").alias("blocks"))
    asked = asked.join(loads, ["centre", "shard"]).withColumn("block", F.pmod(F.xxhash64("id", F.lit(2)), F.col("blocks")))
    copies = nodes.join(loads, ["centre", "shard"]).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return materialize(asked.drop("blocks").groupBy(*key).cogroup(copies.drop("blocks").groupBy(*key)).applyInArrow(work, kinds))


def _true_links(vectors: DataFrame, least: float) -> DataFrame:
    """All links of a random sample of vectors, compared with all others: ``id`` (the sampled one), ``a`` and ``b``."""
    sample = vectors.orderBy(F.xxhash64("id", F.lit(1))).limit(AUDITED).select("id", "vector").toArrow()
    known = vectors.sparkSession.sparkContext.broadcast((sample["id"].to_numpy(), _matrix(sample["vector"])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = known.value
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch.slice(begin, 500)
                x, y = np.nonzero(_matrix(part["vector"]) @ points.T >= least)
                x, y = part["id"].to_numpy()[x], ids[y]
                x, y = x[x != y], y[x != y]
                yield pa.RecordBatch.from_arrays([pa.array(y), pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], ["id", "a", "b"])

    return materialize(vectors.select("id", "vector").mapInArrow(compare, "id long, a long, b long"))


def _recall(true: DataFrame, links: DataFrame) -> float:
    """The share of its links that was found for a sampled vector, on average over those that have any."""
    found = true.join(links.withColumn("found", F.lit(1)), ["a", "b"], "left")
    shares = found.groupBy("id").agg(F.avg(F.coalesce("found", F.lit(0))).alias("share"))
    return shares.agg(F.coalesce(F.avg("share"), F.lit(1.0))).first()[0]


def _graph_links(placed: DataFrame, vectors: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """The links that a search of the graph finds, and the vectors with their home shards."""
    graph = materialize(placed.select("centre", "shard", "id", "vector").groupBy("centre", "shard").applyInArrow(_link_shard, _GRAPH))
    lists = graph.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"), F.max("medoid").alias("medoid")
    )
    homes = placed.where("home").select("centre", "shard", "id", "vector")
    nodes = materialize(homes.join(lists, "id").select("centre", "shard", "id", "vector", "neighbours", "medoid"))
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    asked = placed.select("centre", every.alias("shard"), "id", "vector", F.lit(None).cast("array<long>").alias("starts"))
    asked, found = materialize(asked), None
    visited = asked.select("id", "centre", "shard")
    while asked.limit(1).count():
        some = _met(asked, nodes, _searcher(least, BEAM), "query long, node long, found boolean")
        links = some.where("found").select(F.least("query", "node").alias("a"), F.greatest("query", "node").alias("b"))
        found = links if found is None else found.unionAll(links)
        # Links lead on into shards that a vector hasn't been compared with.
        onward = some.where("not found").join(nodes.select(F.col("id").alias("node"), "centre", "shard"), "node")
        onward = onward.groupBy(F.col("query").alias("id"), "centre", "shard").agg(F.collect_set("node").alias("starts"))
        onward = onward.join(visited, ["id", "centre", "shard"], "left_anti").join(vectors.select("id", "vector"), "id")
        asked = materialize(onward.select("centre", "shard", "id", "vector", "starts"))
        visited = visited.unionAll(asked.select("id", "centre", "shard"))
    return found, nodes.select("centre", "shard", "id", "vector")


def _links(vectors: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``vectors`` (``id``, ``vector``) with a cosine of ``least`` or more."""
    total = vectors.count()
    if total < 2:
        return vectors.sparkSession.createDataFrame([], "a long, b long")
    centres = _centres(vectors, -(-total // SHARD_VECTORS))
    placed = materialize(_placed(vectors, centres, [0, 1]))
    # A crowded centre has several shards, and the queries for a shard come in blocks of the same size.
    sizes = placed.groupBy("centre").agg(F.ceil(F.count("*") / (2 * SHARD_VECTORS)).cast("int").alias("shards"))
    sizes = F.broadcast(materialize(sizes))  # a row for each centre: MAX_CENTRES at most
    placed = placed.join(sizes, "centre").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    found, homes = _graph_links(placed, vectors, least)

    true = _true_links(vectors, least)
    every = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    compared, ranks = set(), range(2, REACH)
    while True:
        ranks = [k for k in ranks if k < len(centres) and k not in compared]
        if ranks:
            asked = _placed(vectors, centres, ranks).join(sizes, "centre")
            asked = materialize(asked.select("centre", every.alias("shard"), "id", "vector"))
            found = found.unionAll(_met(asked, homes, _comparer(least), "a long, b long"))
            compared.update(ranks)
        found = materialize(found.distinct())
        if len(compared) == len(centres):
            return found  # every pair has been compared
        recall = _recall(true, found)
        log.info("found %.4f of the audited links after %d of %d centres", recall, len(compared), len(centres))
        if recall >= ENOUGH:
            return found
        ranks = range(max(REACH, 2 * len(compared)))


def near_duplicate_vectors(table: DataFrame, least: float = 0.9) -> DataFrame:
    """Each row's links and group: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``table`` has ``vec_id`` and ``embedding``; usable vectors of different lengths are an error.  Two vectors are linked when the
    cosine between them is ``least`` or more; ``component_id`` is the smallest
    ``vec_id`` reachable by links and ``kept`` marks that row.  Null, empty and zero vectors, and
    those with a component that is null or not finite, link with nothing, and so do rows without a ``vec_id``.
    Equal vectors are searched once and linked with each other.  Repeated rows are one vector, returned each time.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = table.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    rows = materialize(usable.select("vec_id", F.col("embedding").alias("vector")).distinct())
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"vectors of {shortest} to {longest} components can't be compared")
    groups = materialize(rows.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")))
    links = _links(groups.select("id", "vector"), least)
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(groups.select(F.col("id").alias("b"), "copies"), "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    counts = groups.join(others, "id", "left").select("id", "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    members = materialize(rows.join(counts, "vector").select("vec_id", "id", "n_links"))
    groups = connected_components(links.unionAll(members.select(F.col("vec_id").alias("a"), F.col("id").alias("b"))))
    members = members.groupBy("vec_id").agg(F.max("n_links").alias("n_links")).join(groups, F.col("vec_id") == F.col("id"), "left")
    found = table.select("vec_id").join(members.select(F.col("vec_id").alias("_id"), "n_links", "component"), F.col("vec_id") == F.col("_id"), "left")
    group = F.coalesce("component", "vec_id")
    return found.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), group.alias("component_id"), F.coalesce(group == F.col("vec_id"), F.lit(True)).alias("kept")
    )
