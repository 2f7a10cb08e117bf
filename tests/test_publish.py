import datetime as dt
import os

from pyspark.sql import functions as F

from starweave.operators.merge import scd2_changes
from starweave.plans import publish
from starweave.sources.warehouse import Warehouse


def test_dedupe_and_route(spark, sf001, scratch):
    n = publish.write_deduplicated(spark, sf001, os.path.join(scratch, "dedup"))
    fact = Warehouse(spark, sf001).fact_reseller_sales
    assert n == fact.distinct().count()
    written = spark.read.parquet(os.path.join(scratch, "dedup"))
    assert written.agg(F.sum("copies")).first()[0] == fact.count()
    counts = publish.route_order_lines(spark, sf001, os.path.join(scratch, "clean"),
                                       os.path.join(scratch, "quarantine")).first()
    assert counts.checked == counts.passed + counts.quarantined == n
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == counts.quarantined


def test_scd2_commit(spark, sf001, scratch):
    dim_path = os.path.join(scratch, "product")
    Warehouse(spark, sf001).dim_product.write.parquet(dim_path)
    dim = spark.read.parquet(dim_path)
    changes = dim.where("Status = 'Current'").select("ProductKey", F.lit(1).cast("decimal(19,4)").alias("_c"))
    versions = scd2_changes(dim, changes, "ProductKey", {"StandardCost": F.col("_c")}, dt.date(2024, 2, 5))
    n_changed = changes.count()
    rows = publish.commit_scd2(spark, dim_path, versions, "ProductKey", os.path.join(scratch, "product_v2"))
    assert rows == dim.count() + n_changed
    v2 = spark.read.parquet(os.path.join(scratch, "product_v2"))
    assert v2.where("Status = 'Current'").count() == n_changed
