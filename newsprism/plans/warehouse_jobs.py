"""Star-schema jobs: dimensions, keyed rows, fact tables and their JDBC loads.

Jobs that load a warehouse take a :class:`Connection`; when none is given
they use a private in-memory Derby database inside the Spark JVM, which
needs no server and is visible only to this application.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism import tables
from newsprism.operators import warehouse, warehouse_runs
from newsprism.operators.topics import with_topic
from newsprism.plans import inputs
from newsprism.session import materialize, path_exists, run_folder
from newsprism.sinks.warehouse_jdbc import Connection, read_table, replace_run, replace_runs, save_rows, write_dimensions

DIMENSION_TABLES = {"author": "DIM_AUTHOR", "site": "DIM_SITE", "category": "DIM_CATEGORY"}
FACT_TABLE = "FACT_ARTICLES"


def private_connection(name: str = "warehouse") -> Connection:
    """A fresh in-memory Derby database in this JVM (local runs and tests)."""
    return Connection(url=f"jdbc:derby:memory:newsprism_{name}_{uuid.uuid4().hex[:10]};create=true")


def keyed_source(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched rows' id and dimension values, checkpointed once.

    The dimensions and the star join all read these four columns; the
    checkpoint spares them from enriching the articles once per consumer.
    """
    return materialize(inputs.enriched(spark, folder, "id", "author_name", "news_site", "category"), "keyed")


def _dims(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    rows = keyed_source(spark, folder)
    return rows, warehouse.build_dimensions(rows)


def dim_author(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return warehouse.build_dimension(inputs.enriched(spark, folder, "author_name"), "author_name", "author_id")


def dim_site(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return warehouse.build_dimension(inputs.enriched(spark, folder, "news_site"), "news_site", "site_id")


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return warehouse.build_dimension(inputs.enriched(spark, folder, "category"), "category", "category_id")


def distinct_members(spark: SparkSession, folder: str, column: str = "author_name") -> DataFrame:
    inputs.start(spark)
    return warehouse.distinct_members(inputs.enriched(spark, folder, column), column)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    enriched, dims = _dims(spark, folder)
    return warehouse.star_join(enriched, dims)


def dimension_join(spark: SparkSession, folder: str, dimension: str = "site") -> DataFrame:
    inputs.start(spark)
    col, key = warehouse.DIMENSIONS[dimension]
    rows = keyed_source(spark, folder)
    dim = warehouse.build_dimension(rows, col, key)
    return warehouse.dimension_join(rows, dim, col, key)


def _fact(spark: SparkSession, folder: str, totals: str = "groups") -> DataFrame:
    enriched, dims = _dims(spark, folder)
    return warehouse.fact_articles(warehouse.star_join(enriched, dims), totals)


def fact_articles(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return _fact(spark, folder)


def fact_articles_row_totals(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return _fact(spark, folder, "rows")


def fact_category_count(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return _fact(spark, folder).select("author_id", "site_id", "category_id", "category_count")


def fact_site_count(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return _fact(spark, folder).select("author_id", "site_id", "category_id", "site_count")


def jdbc_fact_sink(
    spark: SparkSession, folder: str, conn: Connection | None = None, table: str = FACT_TABLE, mode: str = "append"
) -> DataFrame:
    """Write the fact rows with the given save mode and read the table back."""
    inputs.start(spark)
    conn = conn or private_connection("fact")
    save_rows(_fact(spark, folder), conn, table, mode)
    return read_table(spark, conn, table).select(*[F.col(c).cast("long") for c in warehouse.FACT_COLUMNS])


def _dimension_rows(dims: dict[str, DataFrame]) -> DataFrame:
    parts = [
        dims[name].select(F.lit(name).alias("dimension"), F.col(col).alias("member"), F.col(key).alias("member_id"))
        for name, (col, key) in warehouse.DIMENSIONS.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def jdbc_dimension_sink(
    spark: SparkSession, folder: str, conn: Connection | None = None, mode: str = "append"
) -> DataFrame:
    """Save the three dimensions to their tables and read them back as (dimension, member, member_id)."""
    inputs.start(spark)
    conn = conn or private_connection("dims")
    _, dims = _dims(spark, folder)
    write_dimensions(dims, conn, DIMENSION_TABLES, mode)
    back = {name: read_table(spark, conn, DIMENSION_TABLES[name]) for name in warehouse.DIMENSIONS}
    return _dimension_rows(back).select("dimension", "member", F.col("member_id").cast("long"))


def star_schema_load(
    spark: SparkSession, folder: str, conn: Connection | None = None, dimension_mode: str = "overwrite"
) -> DataFrame:
    """Build dimensions and fact, save the dimensions and append the fact; return the fact rows."""
    inputs.start(spark)
    conn = conn or private_connection("star")
    enriched, dims = _dims(spark, folder)
    fact = materialize(warehouse.fact_articles(warehouse.star_join(enriched, dims)), "fact")
    write_dimensions(dims, conn, DIMENSION_TABLES, dimension_mode)
    save_rows(fact, conn, FACT_TABLE, "append")
    return fact


def fact_load_with_run_id(
    spark: SparkSession, folder: str, run_id: str = "run-1", conn: Connection | None = None, table: str = FACT_TABLE
) -> DataFrame:
    """Load one run's fact twice into an empty table and read it back: the run's rows appear once."""
    inputs.start(spark)
    conn = conn or private_connection("runs")
    fact = materialize(_fact(spark, folder), "fact")
    replace_run(spark, fact, run_id, conn, table)
    replace_run(spark, fact, run_id, conn, table)
    back = read_table(spark, conn, table)
    return back.select("run_id", *[F.col(c).cast("long") for c in warehouse.FACT_COLUMNS])


def warehouse_incremental_load(
    spark: SparkSession, folder: str, conn: Connection | None = None, table: str = "FACT_ARTICLES_BY_RUN", dimensions: str | None = None
) -> DataFrame:
    """Load each landed batch's new articles as a run of its own; return the fact table as loaded.

    New members are appended to the dimensions saved in the folder ``dimensions``;
    without such a folder, one is started from the input's saved dimensions.
    A run that is loaded again replaces its own rows and finds no new members.
    """
    inputs.start(spark)
    conn = conn or private_connection("by_run")
    articles = inputs.written_articles(spark, folder, "id", "summary", "news_site", "authors", "batch_id")
    topics = with_topic(articles, inputs.terms(spark, folder).lexicon)
    rows = topics.select("batch_id", "news_site", "category", F.explode("authors.name").alias("author_name"))
    rows = materialize(rows, "rows")
    target = dimensions or run_folder(spark, "dimensions")
    if not path_exists(spark, target):
        tables.prior_dimensions(spark, folder).select("dimension", "member", "member_id").write.parquet(target)
    added = materialize(warehouse_runs.new_members(spark.read.parquet(target), rows), "members")
    added.write.mode("append").parquet(target)
    extended = spark.read.parquet(target)
    facts = materialize(warehouse_runs.run_facts(rows, extended), "facts")
    replace_runs(spark, facts, "batch_id", conn, table)
    return read_table(spark, conn, table).select(*[F.col(c).cast("long").alias(c) for c in warehouse_runs.RUN_FACT_COLUMNS])


def dimension_upsert(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Extend the saved dimensions with this data's members and save them; return the saved rows."""
    inputs.start(spark)
    prior = tables.prior_dimensions(spark, folder)
    extended = warehouse.upsert_dimensions(prior, inputs.enriched(spark, folder, "author_name", "news_site", "category"))
    path = output or run_folder(spark, "dimensions")
    extended.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("dimension", "member", "member_id")


def warehouse_sql(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """Register the enriched rows and dimensions as views and run analyst SQL over them.

    Without a query, reports each site's share of every category's rows.
    """
    inputs.start(spark)
    enriched = materialize(inputs.enriched(spark, folder), "enriched")
    dims = warehouse.build_dimensions(enriched)
    register_views(enriched, dims)
    return spark.sql(query or SITE_SHARES_SQL)


def register_views(enriched: DataFrame, dims: dict[str, DataFrame]) -> None:
    enriched.createOrReplaceTempView("enriched")
    dims["author"].createOrReplaceTempView("dim_author")
    dims["site"].createOrReplaceTempView("dim_site")
    dims["category"].createOrReplaceTempView("dim_category")


# How the rows of each category divide among the sites, for members that the dimensions name.
SITE_SHARES_SQL = """
WITH counted AS (
  SELECT news_site, category, count(*) AS author_rows
  FROM enriched
  GROUP BY news_site, category
),
totals AS (
  SELECT category, sum(author_rows) AS category_rows
  FROM counted
  GROUP BY category
)
SELECT dim_category.category_id, dim_site.site_id, author_rows, author_rows / category_rows AS share
FROM counted
INNER JOIN totals USING (category)
INNER JOIN dim_category USING (category)
INNER JOIN dim_site USING (news_site)
"""
