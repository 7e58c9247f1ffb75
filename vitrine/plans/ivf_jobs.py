"""Inverted-file index jobs: build the item and user indexes, search them, measure recall.

An index is one stored version per state of its input files. Searches open the newest
version for the files they are given, and build it only if there is none yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import ivf as IVF
from vitrine.plans.vector_jobs import TOP_K, customer_assignment, item_vectors, similar_items, user_vectors
from vitrine.session import shared_dir
from vitrine.sources.datasets import committed_versions, publish_parquet
from vitrine.sources.tables import read_table

INDEX_SCHEMA = "id {id}, embedding array<float>, centroid array<double>, list_id int"
KINDS = {"item": ("item_vector_rows", item_vectors, "string"), "user": ("user_vector_rows", user_vectors, "bigint")}


def _index_dir(spark: SparkSession, base_dir: str, kind: str, root: str | None) -> str:
    """The folder of the index versions for the present state of the input files."""
    file = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = read_table(spark, base_dir, KINDS[kind][0]).select(file.alias("f")).distinct()
    state = files.select(F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("f"))), 256)).first()[0]
    return f"{root or shared_dir(spark) + '/vitrine/ivf_index'}/{kind}/{state[:16]}"


def _table_name(kind: str, path: str) -> str:
    return f"ivf_{kind}_{path.rsplit('-', 1)[-1]}"


def build_index(spark: SparkSession, base_dir: str, kind: str, lists: int = IVF.LISTS,
                root: str | None = None) -> str:
    """Cluster one vector table, store it by list with the centroids, and gather its statistics."""
    vectors = KINDS[kind][1](spark, base_dir)
    assignment, centroids = IVF.build_lists(vectors, lists)
    listed = IVF.with_centroids(assignment.select("id", "list_id"), centroids)
    rows = vectors.join(listed, "id").select("id", "embedding", "centroid", "list_id")
    path = publish_parquet(rows.hint("rebalance", "list_id"), _index_dir(spark, base_dir, kind, root), ["list_id"])
    name = _table_name(kind, path)
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    return path


def open_index(spark: SparkSession, base_dir: str, kind: str, root: str | None = None) -> DataFrame:
    """The newest stored index of the input: ``id``, ``embedding``, ``centroid``, ``list_id``."""
    stored = committed_versions(spark, _index_dir(spark, base_dir, kind, root))
    path = stored[-1] if stored else build_index(spark, base_dir, kind, root=root)
    name = _table_name(kind, path)
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.read.schema(INDEX_SCHEMA.format(id=KINDS[kind][2])).parquet(path)


def _parts(index: DataFrame) -> tuple[DataFrame, DataFrame, list[list[float]]]:
    """Item vectors, their lists, and the centroids in list order (one row per list)."""
    listed = index.where(F.col("list_id").isNotNull())
    centroids = {r.list_id: list(r.c) for r in listed.groupBy("list_id").agg(F.first("centroid").alias("c")).collect()}
    # Equal vectors may leave lists empty; the numbers of the others are closed up.
    order = sorted(centroids)
    number = F.array_position(F.array(*[F.lit(i) for i in order]), F.col("list_id")) - 1
    return (index.select(F.col("id").alias("iid"), F.col("embedding").alias("vec")),
            listed.select(F.col("id").alias("iid"), number.cast("int").alias("list_id")),
            [centroids[i] for i in order])


def ivf_index_build(spark: SparkSession, base_dir: str, lists: int = IVF.LISTS,
                    out_dir: str | None = None) -> DataFrame:
    """Build and store both indexes; one row per vector with its list and centroid."""
    rows = None
    for kind in KINDS:
        build_index(spark, base_dir, kind, lists, out_dir)
        part = open_index(spark, base_dir, kind, out_dir).select(
            F.lit(kind).alias("kind"), F.col("id").cast("string").alias("id"), "list_id", "centroid")
        rows = part if rows is None else rows.unionByName(part)
    return rows


def similar_items_ivf(spark: SparkSession, base_dir: str, n_probe: int = 1, k: int = TOP_K) -> DataFrame:
    vec, lists, centroids = _parts(open_index(spark, base_dir, "item"))
    top = IVF.ivf_search(vec.withColumnRenamed("iid", "qid"), vec, lists, centroids, k, n_probe, exclude_same_id=True)
    return top.select(F.col("qid").alias("item_id"), "rank", F.col("iid").alias("similar_id"),
                      "distance", "score")


def user_recommendations_ivf(spark: SparkSession, base_dir: str, n_probe: int = 1,
                             k: int = TOP_K) -> DataFrame:
    vec, lists, centroids = _parts(open_index(spark, base_dir, "item"))
    users = user_vectors(spark, base_dir)
    assigned = customer_assignment(spark, base_dir, users)
    needed = (assigned.select(F.col("user_embedding_id").alias("qid")).distinct()
              .join(users.select(F.col("id").alias("qid"), F.col("embedding").alias("vec")), "qid"))
    top = IVF.ivf_search(needed, vec, lists, centroids, k, n_probe)
    return assigned.join(top, assigned["user_embedding_id"] == top["qid"]).select(
        "customerNumber", "user_embedding_id", "rank", F.col("iid").alias("item_id"), "distance", "score")


def index_recall(index: DataFrame, exact: DataFrame, k: int = TOP_K) -> DataFrame:
    """Recall at ``k`` of searches in ``index`` for every probe count.

    ``exact`` holds the true neighbours (``item_id``, ``similar_id``) from outside the index,
    so items that the index lacks count as missed.
    """
    vec, lists, centroids = _parts(index)
    per_list = IVF.per_list_candidates(vec.withColumnRenamed("iid", "qid"), vec, lists, centroids, k,
                                       exclude_same_id=True).checkpoint(eager=True)
    truth = exact.select(F.col("item_id").alias("qid"), F.col("similar_id").alias("iid")).checkpoint(eager=True)
    seeds = lists.select(F.col("iid").alias("qid")).union(truth.select("qid")).distinct()
    return IVF.recall_by_probes(per_list, truth, seeds, IVF.LISTS, k).select(
        F.col("n_probe").cast("int"), F.col("seeds").cast("bigint"), "recall")


def ivf_recall_report(spark: SparkSession, base_dir: str, k: int = TOP_K) -> DataFrame:
    """Recall of the stored item index against exact search."""
    return index_recall(open_index(spark, base_dir, "item"), similar_items(spark, base_dir, k), k)
