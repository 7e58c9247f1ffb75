"""Training set, catalog, pool and sales roll-ups against cross-check SQL; rating parsing rules."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck
from vitrine.operators import sales as S
from vitrine.operators.decode import DECODED_CTES
from vitrine.plans import sales_jobs as SJ
from vitrine.plans import training_jobs as TJ


@pytest.fixture(scope="module")
def odd_con():
    return duck(data_dir("odd"))


def test_bucketed_training_set_keeps_customers_together(spark, tmp_path):
    out = TJ.training_set_bucketed(spark, data_dir("odd"), out_dir=str(tmp_path / "b"))
    per_customer = out.groupBy("customerNumber").agg(F.countDistinct("bucket").alias("n"))
    assert per_customer.where("n > 1").count() == 0
    assert out.where((F.col("bucket") < 0) | (F.col("bucket") >= 64)).count() == 0
    again = TJ.training_set_bucketed(spark, data_dir("odd"), out_dir=str(tmp_path / "b2"))
    assert out.select("customerNumber", "bucket").distinct().exceptAll(
        again.select("customerNumber", "bucket").distinct()).count() == 0


def test_sales_match_sql(spark, odd_con):
    base = data_dir("odd")
    assert_same(SJ.sales_rollup_line_country(spark, base), odd_con, S.SALES_ROLLUP_SQL)
    assert_same(SJ.daily_sales_by_line_country(spark, base), odd_con, S.DAILY_SALES_SQL)
    assert_same(SJ.hourly_purchases_by_country(spark, base), odd_con, S.hourly_purchases_sql(DECODED_CTES))
    assert_same(SJ.regional_demand_rising(spark, base), odd_con, S.regional_rising_sql(DECODED_CTES))


def test_rising_runs_by_hand(spark):
    import datetime as dt
    t0 = dt.datetime(2026, 5, 1)
    counts = [1, 2, 3, 3, 5, 6, 7]  # rises at hours 1, 2, 4, 5, 6
    rows = [(t0 + dt.timedelta(hours=i), "X", n) for i, n in enumerate(counts)]
    hourly = spark.createDataFrame(rows, "hour_start timestamp, country string, purchases bigint")
    got = sorted((r["hour_start"].hour, r["run_hours"]) for r in S.rising_runs(hourly).collect())
    assert got == [(2, 2), (5, 2), (6, 3)]


def test_scans_read_only_needed_columns_and_push_the_date_range(spark):
    plan = SJ.sales_rollup_line_country(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line]
    assert scans and not any("comments" in s or "productDescription" in s for s in scans)
    assert any("orderDate" in s and ">=" in s for s in scans)


def test_training_output_has_one_folder_per_customer(spark, tmp_path):
    from vitrine.sources.datasets import latest_version
    out = str(tmp_path / "layout")
    rows = TJ.training_set_etl(spark, data_dir("sf0.001"), out_dir=out)
    path = latest_version(spark, out)
    folders = {p.name for p in __import__("pathlib").Path(path.replace("file:", "")).iterdir() if p.is_dir()}
    customers = {f"customerNumber={r[0]}" for r in rows.select("customerNumber").distinct().collect()}
    assert folders == customers
    back = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_folders_hold_all_rows_of_busy_and_quiet_customers(spark, tmp_path):
    from vitrine.sources.datasets import latest_version, publish_folders
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, out = spark.conf.get(batch), str(tmp_path / "folders")
    rows = spark.range(3000).select(F.when(F.col("id") < 1000, -7).otherwise(F.col("id")).alias("customer"),
                                    F.when(F.col("id") % 3 > 0, F.col("id").cast("string")).alias("text"))
    spark.conf.set(batch, "64")
    try:
        publish_folders(rows, out, "customer")
    finally:
        spark.conf.set(batch, before)
    path = latest_version(spark, out)
    back = spark.read.schema(rows.schema).parquet(path).select(*rows.columns)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0
    files = [p for p in __import__("pathlib").Path(path.replace("file:", "")).glob("customer=*/*")]
    assert len({p.parent for p in files}) == 2001 and all(p.name.startswith("part-") for p in files)
