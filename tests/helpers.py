"""Shared test helpers: building article lines and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

ARTICLES_RAW_DDL = (
    "id BIGINT, title STRING, url STRING, image_url STRING, news_site STRING, summary STRING, "
    "published_at STRING, updated_at STRING, featured BOOLEAN, "
    "launches ARRAY<STRUCT<launch_id: STRING, provider: STRING>>, "
    "events ARRAY<STRUCT<event_id: BIGINT, provider: STRING>>, "
    "authors ARRAY<STRUCT<name: STRING, socials: STRUCT<x: STRING, linkedin: STRING>>>, "
    "type STRING, batch_id BIGINT, line_no INT, landed_at TIMESTAMP"
)

TABLES = ("articles_raw", "feed_pages", "topic_lexicon", "gazetteer", "word_classes", "prior_dimensions")


def line(id_, summary, site="A", published="2024-01-01T00:00:00Z", authors=("Ann",), batch=1, line_no=0,
         updated=None, title=None, landed="2024-06-01 00:00:00"):
    """One articles_raw line; authors are names (None for a NULL entry) or None for a NULL list."""
    auth = None if authors is None else [None if a is None else {"name": a, "socials": None} for a in authors]
    return {
        "id": id_, "title": title or f"Story {id_}", "url": None, "image_url": None, "news_site": site,
        "summary": summary, "published_at": published, "updated_at": updated or published, "featured": False,
        "launches": [], "events": [], "authors": auth, "type": "article", "batch_id": batch, "line_no": line_no,
        "landed_at": dt.datetime.fromisoformat(landed),
    }


def lines_df(spark, rows):
    return spark.createDataFrame(rows, ARTICLES_RAW_DDL)


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=_key)
