"""Connector option building and versioned publishing (no database or broker is started)."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from vitrine.plans import training_jobs as TJ
from vitrine.plans import vector_jobs as VJ
from vitrine.sources import datasets as DS
from vitrine.sources import jdbc as J
from vitrine.sources.tables import read_embedding_csv, read_table


def test_jdbc_options():
    opts = J.jdbc_options("jdbc:mysql://db/shop", table="customers", user="u", password="p")
    assert opts["dbtable"] == "customers" and opts["user"] == "u" and "query" not in opts
    with pytest.raises(ValueError):
        J.jdbc_options("jdbc:x", table="a", query="select 1")
    assert J.range_options("customerNumber", 100, 500, 4) == {
        "partitionColumn": "customerNumber", "lowerBound": "100", "upperBound": "500", "numPartitions": "4"}
    with pytest.raises(ValueError):
        J.range_options("c", 5, 1, 4)


def test_object_store_settings():
    conf = J.object_store_conf("http://store:9000", "key", "secret")
    assert conf["spark.hadoop.fs.s3a.path.style.access"] == "true"


def test_publish_keeps_versions_and_reads_the_latest(spark, tmp_path):
    root = str(tmp_path / "ds")
    first = DS.publish_parquet(spark.range(3), root)
    second = DS.publish_parquet(spark.range(5), root)
    assert DS.committed_versions(spark, root)[-1].endswith(second.split("/")[-1])
    assert spark.read.parquet(DS.latest_version(spark, root)).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_embedding_csv_lines_are_numbered_per_file(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    vec = '"[' + ",".join(["0.5"] * 32) + ']"'
    for name, ids in (("a.csv", ["S1", "S2", "S3"]), ("b.csv", ["S4"])):
        (folder / name).write_text("id,embedding\n" + "".join(f"{i},{vec}\n" for i in ids))
    rows = {(r["source_file"].split("/")[-1], r["line_number"], r["id"])
            for r in read_embedding_csv(spark, str(folder)).collect()}
    assert rows == {("a.csv", 2, "S1"), ("a.csv", 3, "S2"), ("a.csv", 4, "S3"), ("b.csv", 2, "S4")}


def _as_read(spark, table, **types):
    """A table as another reader delivers it: other column types and order, one more column."""
    df = read_table(spark, data_dir("odd"), table)
    return df.withColumns({c: df[c].cast(t) for c, t in types.items()}).select(F.lit(1).alias("extra"), *df.columns[::-1])


def test_jobs_take_tables_of_any_reader(spark, monkeypatch, tmp_path):
    tables = {"customers": _as_read(spark, "shop_customers", customerNumber="int"),
              "products": _as_read(spark, "shop_products", MSRP="double"),
              "ratings": _as_read(spark, "product_ratings", customerNumber="int")}
    asked = []

    def read(_, options):  # stands in for a database, which would need a server
        asked.append(options)
        if "query" in options:
            table = tables[options["query"].rsplit(" ", 1)[1]]
            return table.agg(F.min("customerNumber").alias("lo"), F.max("customerNumber").alias("hi"))
        return tables[options["dbtable"]]

    monkeypatch.setattr(J, "read_jdbc", read)
    source = J.shop_tables(spark, "jdbc:mysql://db/shop", ["shop_customers", "shop_products", "product_ratings"],
                           partitions=4, user="u")
    assert {o["dbtable"]: o.get("numPartitions") for o in asked if "dbtable" in o} == {
        "customers": "4", "products": None, "ratings": "4"}
    for job in (TJ.training_set_bucketed, TJ.table_profile, TJ.product_catalog):
        got, want = job(spark, source), job(spark, data_dir("odd"))
        assert got.schema == want.schema and got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_vectors_load_from_csv_files(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    lines = [f'{i},"[{",".join([v] * 32)}]"' for i, v in (("S1", "0.5"), ("S2", "x"), ("S1", "0.25"))]
    (folder / "a.csv").write_text("\n".join(["id,embedding", *lines]))
    source = {"item_vector_rows": read_embedding_csv(spark, str(folder))}
    table = VJ.item_vector_refresh(spark, source, str(tmp_path / "out")).collect()
    assert [(r["id"], set(r["embedding"])) for r in table] == [("S1", {0.25})]
    rejects = spark.read.parquet(DS.latest_version(spark, str(tmp_path / "out" / "quarantine")))
    assert [(r["line_number"], r["id"]) for r in rejects.collect()] == [(3, "S2")]
