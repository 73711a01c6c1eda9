"""newsprism: Spark-native batch and streaming jobs for news-article feeds.

The library turns saved feed responses into a deduplicated raw zone, enriches
article summaries with entities, keywords and a topic, archives the result as
year-partitioned Parquet, builds a star schema that can be loaded over JDBC,
and reports topic trends and source rankings.  Every step is a function of
DataFrames; paths, term tables and connections are arguments.
"""

__all__ = ["session", "tables"]
