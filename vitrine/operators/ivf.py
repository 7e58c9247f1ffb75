"""Inverted-file (IVF) index over vectors and approximate nearest-neighbour search.

Building: vectors are normalised and clustered into ``L`` lists by spherical
k-means. MLlib's cosine ``KMeans`` gives the starting centroids; Lloyd
iterations written as DataFrame passes then run to a fixed point, so every
vector belongs to its nearest centroid (ties to the lower list id) and every
centroid is the mean direction of its members. A list that runs empty is
re-seeded with the vector farthest from its centroid. Only the ``L``
centroids (``L x dim`` numbers) ever reach the driver.

Searching: each query probes the ``n_probe`` lists whose centroids are
nearest, and exact distances are computed only against those lists' items by
the blocked search of :mod:`vitrine.operators.neighbours`, grouped by list, so
a list holding a third of all items is split into blocks like any other.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.vectors import is_zero_vector
from vitrine.operators import neighbours as N

LISTS = 10
MAX_ITER = 100
SEED = 7
# Largest cosine distance of a centroid from the mean direction of its list.
CENTROID_TOLERANCE = 1e-4


def unit(vec: Column) -> Column:
    v = vec.cast("array<double>")
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    return F.transform(v, lambda x: x / norm)


def _centroid_literal(centroids: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centroids])


def centroid_distances(u: Column, centroids: list[list[float]]) -> Column:
    """Cosine distance from unit vector ``u`` to each centroid, in list order."""
    lit = _centroid_literal(centroids)
    return F.transform(lit, lambda c: F.lit(1.0) - F.aggregate(
        F.zip_with(u, c, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
        / F.sqrt(F.aggregate(c, F.lit(0.0), lambda s, x: s + x * x)))


def nearest_list(u: Column, centroids: list[list[float]]) -> Column:
    """Index of the nearest centroid; the lowest index among equals."""
    d = centroid_distances(u, centroids)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _mean_directions(assigned: DataFrame) -> dict[int, list[float]]:
    """The unit vector of each list's summed members; one row per list reaches the driver."""
    sums = assigned.groupBy("list_id").agg(Summarizer.sum(array_to_vector("u")).alias("s")).collect()
    out: dict[int, list[float]] = {}
    for row in sums:
        vec = [float(x) for x in row["s"]]
        norm = sum(x * x for x in vec) ** 0.5
        out[row["list_id"]] = [x / norm for x in vec] if norm > 0 else vec
    return out


def _check_settled(assigned: DataFrame, centroids: list[list[float]]) -> None:
    """Raise unless every centroid is close to the mean direction of its list."""
    for i, mean in _mean_directions(assigned).items():
        norm = sum(x * x for x in centroids[i]) ** 0.5
        gap = 1 - sum(a * b for a, b in zip(mean, centroids[i])) / norm
        if gap >= CENTROID_TOLERANCE:
            raise RuntimeError(f"list {i} has not settled: its centroid is {gap:.2g} away from its members' mean")


def build_lists(vectors: DataFrame, lists: int = LISTS, max_iter: int = MAX_ITER,
                seed: int = SEED) -> tuple[DataFrame, list[list[float]]]:
    """Cluster ``(id, embedding)`` into ``lists`` cosine lists.

    Returns ``(assignment, centroids)``: every id with its ``list_id`` (null for
    zero vectors) and the centroids as unit vectors, indexed by list id. Raises if the
    lists have not settled after ``max_iter`` passes.
    """
    nonzero = vectors.where(~is_zero_vector(F.col("embedding"))).select(
        "id", unit(F.col("embedding")).alias("u")).checkpoint(eager=True)
    k = min(lists, nonzero.select(F.count_distinct("u")).first()[0])
    model = KMeans(k=k, distanceMeasure="cosine", seed=seed, maxIter=max_iter, tol=1e-12,
                   featuresCol="f").fit(
        nonzero.select(array_to_vector("u").alias("f")))
    centroids = [[float(x) for x in c] for c in model.clusterCenters()]
    while len(centroids) < lists:  # fewer distinct directions than lists: repeat the last
        centroids.append(list(centroids[-1]))
    for _ in range(max_iter):
        assigned = nonzero.withColumn("list_id", nearest_list(F.col("u"), centroids))
        means = _mean_directions(assigned)
        empty = [i for i in range(lists) if i not in means]
        if empty and k >= lists:
            # Re-seed each empty list with the vector farthest from its own centroid.
            far = (assigned.withColumn("d", F.element_at(centroid_distances(F.col("u"), centroids),
                                                         F.col("list_id") + 1))
                   .orderBy(F.col("d").desc(), F.col("id")).limit(len(empty)).collect())
            for i, row in zip(empty, far):
                means[i] = list(row["u"])
        new = [means.get(i, centroids[i]) for i in range(lists)]
        shift = max(abs(a - b) for c0, c1 in zip(centroids, new) for a, b in zip(c0, c1))
        centroids = new
        # Assignments are a function of the centroids: unchanged centroids mean a fixed point.
        if shift < 1e-12 and not empty:
            break
    final = nonzero.withColumn("list_id", nearest_list(F.col("u"), centroids))
    _check_settled(final, centroids)
    zero = vectors.where(is_zero_vector(F.col("embedding"))).select(
        "id", F.lit(None).cast("array<double>").alias("u"), F.lit(None).cast("int").alias("list_id"))
    return final.unionByName(zero), centroids


def with_centroids(assignment: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """``assignment`` with the centroid of each row's list; null for rows without one."""
    table = assignment.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centroids)], "list_id int, centroid array<double>")
    return assignment.join(F.broadcast(table), "list_id", "left")


def probe_table(queries: DataFrame, centroids: list[list[float]], n_probe: int) -> DataFrame:
    """The ``n_probe`` nearest lists per query: ``qid, list_id, probe_rank`` (1 = nearest).

    The centroids are the item side of the blocked search, so probing runs in
    the same vectorised path as the search itself.
    """
    spark = queries.sparkSession
    cents = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centroids)],
                                  "iid int, vec array<double>")
    top = N.nearest_any(queries, cents, n_probe)
    return top.select("qid", F.col("iid").alias("list_id"), F.col("rank").alias("probe_rank"))


def ivf_search(queries: DataFrame, items: DataFrame, item_lists: DataFrame,
               centroids: list[list[float]], k: int, n_probe: int, *,
               exclude_same_id: bool = False) -> DataFrame:
    """Approximate top ``k`` per query over the ``n_probe`` nearest lists.

    ``queries``: ``qid, vec``; ``items``: ``iid, vec``; ``item_lists``: ``iid, list_id``.
    """
    N.check_k(k)
    queries = queries.where(~is_zero_vector(F.col("vec")))
    probes = queries.join(probe_table(queries, centroids, n_probe).drop("probe_rank"), "qid")
    listed = items.join(item_lists, "iid")
    return N.nearest(probes, listed, k, exclude_same_id=exclude_same_id, group="list_id")


def per_list_candidates(queries: DataFrame, items: DataFrame, item_lists: DataFrame,
                        centroids: list[list[float]], k: int, *,
                        exclude_same_id: bool = False) -> DataFrame:
    """Top ``k`` per query within every list, with that list's probe rank for the query."""
    queries = queries.where(~is_zero_vector(F.col("vec")))
    ranks = probe_table(queries, centroids, len(centroids))
    listed = items.join(item_lists, "iid")
    cand = N.nearest_per_group(queries.join(ranks.drop("probe_rank"), "qid"), listed, k,
                               exclude_same_id=exclude_same_id, group="list_id")
    return cand.join(ranks, ["qid", "list_id"])


def recall_by_probes(per_list: DataFrame, exact: DataFrame, seeds: DataFrame, lists: int,
                     k: int = 5) -> DataFrame:
    """Recall at ``k`` of the approximate search against ``exact`` for ``n_probe`` 1..lists."""
    # A candidate found in the list probed r-th is seen by every n_probe >= r.
    approx = (per_list.withColumn("n_probe", F.explode(F.sequence(F.col("probe_rank"), F.lit(lists))))
              .withColumn("r", F.row_number().over(
                  Window.partitionBy("n_probe", "qid").orderBy("distance", "iid")))
              .where(F.col("r") <= k).select("n_probe", "qid", "iid"))
    exact_sets = exact.groupBy("qid").agg(F.count(F.lit(1)).alias("n_exact"))
    hits = (approx.join(exact.select("qid", "iid"), ["qid", "iid"])
            .groupBy("n_probe", "qid").agg(F.count(F.lit(1)).alias("hits")))
    grid = seeds.select("qid", F.explode(F.sequence(F.lit(1), F.lit(lists))).alias("n_probe"))
    per_seed = (grid.join(exact_sets, "qid", "left").join(hits, ["n_probe", "qid"], "left")
                .withColumn("share", F.when(F.coalesce("n_exact", F.lit(0)) == 0, F.lit(1.0))
                            .otherwise(F.coalesce("hits", F.lit(0)) / F.col("n_exact"))))
    return per_seed.groupBy("n_probe").agg(F.count(F.lit(1)).alias("seeds"),
                                           F.avg("share").alias("recall"))
