"""Analyst SQL over the enriched rows and dimensions."""

import pytest

from newsprism.plans import warehouse_jobs


def test_site_shares_of_each_category_add_up(spark, data_root):
    rows = warehouse_jobs.warehouse_sql(spark, f"{data_root}/odd").collect()
    named = spark.sql("SELECT category, count(*) AS n, count(news_site) AS named FROM enriched GROUP BY category").collect()
    ids = {r["category"]: r["category_id"] for r in spark.table("dim_category").collect()}
    for category in named:
        own = [r for r in rows if r["category_id"] == ids[category["category"]]]
        assert sum(r["author_rows"] for r in own) == category["named"]
        assert sum(r["share"] for r in own) == pytest.approx(category["named"] / category["n"])


def test_own_query_reads_the_views(spark, data_root):
    rows = warehouse_jobs.warehouse_sql(spark, f"{data_root}/odd", "SELECT count(*) AS n FROM dim_site").collect()
    assert rows[0]["n"] > 0
