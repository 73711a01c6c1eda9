"""The paged news feed as a Spark data source, for batch reads and streams: ``format("newsfeed")``.

A batch read plans one input partition per page (offset, page size) between
``offset`` and ``offset + limit``; when no limit is given the driver asks the
feed for its record count with one small request.  A stream starts at
``offset`` and goes on, in each micro-batch, from the last position read to the
present record count; Spark saves the positions with the stream's checkpoint
and repeats a micro-batch with the same ones after a stop.  This needs a feed
that adds new records at its end.

Executors fetch their pages, so no record passes through the driver.  Each
fetch is retried a bounded number of times: a throttled response (HTTP 429)
waits ``throttle_seconds``; a failed connection, any other status or a response
without a ``results`` list waits with exponential backoff from
``backoff_seconds``.  A page that still fails, also one that does not exist
(HTTP 404), fails the task, so no page of the range is lost unnoticed.

Rows carry the record's feed ``position`` (page offset plus index) and the
typed raw-zone columns; records that are not objects with an integer id are
skipped.

Options: ``url`` (feed root, ``http(s)://...``), ``kind``
(``articles``, ``blogs`` or ``reports``), ``offset`` (default 0), ``limit``
(batch reads only), ``page_size`` (default 100), ``max_partitions`` (caps
concurrent requests by grouping pages), ``max_attempts`` (default 3),
``backoff_seconds`` (default 2), ``throttle_seconds`` (default 60),
``timeout_seconds`` (default 30), and ``pages`` (``offset:limit`` pairs
separated by commas, batch reads only) to fetch exactly those requests, as when
re-fetching the pages of an earlier run.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

FEED_SCHEMA = (
    "position BIGINT, id BIGINT, title STRING, url STRING, image_url STRING, news_site STRING, summary STRING, "
    "published_at STRING, updated_at STRING, featured BOOLEAN, authors ARRAY<STRUCT<name: STRING>>, type STRING"
)
_TEXT_FIELDS = ("title", "url", "image_url", "news_site", "summary", "published_at", "updated_at")


@dataclass
class PageRange(InputPartition):
    pages: list  # (offset, limit) pairs fetched by one task


class FeedError(RuntimeError):
    pass


def _text(v):
    return v if isinstance(v, str) else None


def record_row(position: int, rec, kind: str):
    """A typed row for one results element, or None when it is not a record."""
    if not isinstance(rec, dict):
        return None
    rid = rec.get("id")
    if not isinstance(rid, int) or isinstance(rid, bool) or not -(2**63) <= rid < 2**63:
        return None
    authors = rec.get("authors")
    if isinstance(authors, list):
        authors = [{"name": _text(a.get("name"))} if isinstance(a, dict) else None for a in authors]
    else:
        authors = None
    featured = rec.get("featured")
    return (
        position,
        rid,
        *[_text(rec.get(f)) for f in _TEXT_FIELDS],
        featured if isinstance(featured, bool) else None,
        authors,
        kind[:-1] if kind.endswith("s") else kind,
    )


class HttpTransport:
    """Fetches pages over HTTP; a failed connection counts as status 0."""

    def __init__(self, root: str, timeout: float):
        self.root = root.rstrip("/")
        self.timeout = timeout

    def fetch(self, kind: str, offset: int, limit: int, attempt: int) -> tuple[int, str | None]:
        url = f"{self.root}/{kind}/?limit={limit}&offset={offset}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (OSError, http.client.HTTPException):
            return 0, None


def transport_for(url: str, timeout: float) -> HttpTransport:
    if url.startswith(("http://", "https://")):
        return HttpTransport(url, timeout)
    raise ValueError(f"unsupported feed url {url!r}")


class FeedClient:
    """Reads pages of one feed with bounded retries."""

    def __init__(self, options: dict, transport=None):
        self.kind = options.get("kind", "articles")
        self.page_size = int(options.get("page_size", 100))
        self.max_partitions = int(options.get("max_partitions", 64))
        self.max_attempts = int(options.get("max_attempts", 3))
        self.backoff = float(options.get("backoff_seconds", 2))
        self.throttle = float(options.get("throttle_seconds", 60))
        self.transport = transport or transport_for(options["url"], float(options.get("timeout_seconds", 30)))

    def page(self, offset: int, limit: int) -> dict:
        for attempt in range(1, self.max_attempts + 1):
            status, body = self.transport.fetch(self.kind, offset, limit, attempt)
            if status == 200:
                try:
                    page = json.loads(body)
                except (TypeError, ValueError):
                    page = None
                if isinstance(page, dict) and isinstance(page.get("results"), list):
                    return page
            if attempt < self.max_attempts:
                time.sleep(self.throttle if status == 429 else self.backoff * 2 ** (attempt - 1))
        reason = {0: "no connection", 200: "no results"}.get(status, f"HTTP {status}")
        raise FeedError(f"{self.kind} offset {offset}: {reason} after {self.max_attempts} attempts")

    def count(self) -> int:
        """How many records the feed has now."""
        count = self.page(0, 1).get("count")
        if not isinstance(count, int):
            raise FeedError(f"{self.kind}: the feed does not state its record count")
        return count

    def partitions(self, start: int, end: int) -> list[PageRange]:
        """The pages from one position up to another, dealt over at most ``max_partitions`` tasks."""
        return self.grouped([(o, min(self.page_size, end - o)) for o in range(start, end, self.page_size)])

    def grouped(self, pages: list[tuple[int, int]]) -> list[PageRange]:
        groups = min(self.max_partitions, len(pages))
        return [PageRange(pages[i::groups]) for i in range(groups)]

    def rows(self, partition: PageRange) -> Iterator[tuple]:
        for offset, limit in partition.pages:
            # A feed may return more records than asked for; those belong to the next page.
            for i, rec in enumerate(self.page(offset, limit)["results"][:limit]):
                row = record_row(offset + i, rec, self.kind)
                if row is not None:
                    yield row


class FeedReader(DataSourceReader):
    """Reads a range of positions, or the pages named by the options."""

    def __init__(self, options: dict, client: FeedClient):
        self.client = client
        self.offset = int(options.get("offset", 0))
        self.limit = int(options["limit"]) if "limit" in options else None
        pairs = (p.split(":") for p in options.get("pages", "").split(",") if p)
        self.pages = [(int(offset), int(limit)) for offset, limit in pairs]

    def partitions(self) -> list[PageRange]:
        if self.pages:
            return self.client.grouped(self.pages)
        end = self.client.count() if self.limit is None else self.offset + self.limit
        return self.client.partitions(self.offset, end)

    def read(self, partition: PageRange) -> Iterator[tuple]:
        return self.client.rows(partition)


class FeedStreamReader(DataSourceStreamReader):
    """Reads what the feed added since the last position; the position is the stream's offset."""

    def __init__(self, options: dict, client: FeedClient):
        self.client = client
        self.first = int(options.get("offset", 0))
        self.last = self.first

    def initialOffset(self) -> dict:
        return {"position": self.first}

    def latestOffset(self) -> dict:
        # A feed that shrank must not send the stream back over records already read.
        self.last = max(self.last, self.client.count())
        return {"position": self.last}

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        self.last = max(self.last, end["position"])
        return self.client.partitions(start["position"], end["position"])

    def read(self, partition: PageRange) -> Iterator[tuple]:
        return self.client.rows(partition)

    def commit(self, end: dict) -> None:
        """Nothing to release: the feed keeps its records, and Spark saves the position."""


class FeedSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "newsfeed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def client(self) -> FeedClient:
        return FeedClient(dict(self.options))

    def reader(self, schema) -> FeedReader:
        return FeedReader(dict(self.options), self.client())

    def streamReader(self, schema) -> FeedStreamReader:
        return FeedStreamReader(dict(self.options), self.client())


def register(spark) -> None:
    """Register the ``newsfeed`` format with a session (and ship this package to the workers)."""
    from newsprism.session import ship_package

    ship_package(spark)
    spark.dataSource.register(FeedSource)
