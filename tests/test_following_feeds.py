"""The live feed source over a stub transport: batch reads, retries, and a stream that is stopped and restarted."""

import json
import os

import pytest

from newsprism.session import ship_package
from newsprism.sources import live_feed
from newsprism.streaming import feed_streams


class Scripted:
    """Answers each fetch with the next of some made-up responses."""

    def __init__(self, *answers):
        self.answers = list(answers)

    def fetch(self, kind, offset, limit, attempt):
        return self.answers.pop(0)


def client(*answers):
    return live_feed.FeedClient({"backoff_seconds": "0", "throttle_seconds": "0"}, Scripted(*answers))


def test_failed_attempts_are_repeated():
    good = (200, '{"results": [{"id": 7}], "count": 1}')
    assert client((0, None), (429, None), good).page(0, 10)["results"] == [{"id": 7}]
    for last in ((404, None), (0, None), (200, "{}"), (200, "not json")):
        with pytest.raises(live_feed.FeedError):
            client((500, None), (500, None), last, good).page(0, 10)


def test_unreachable_address_counts_as_failed_connection(monkeypatch):
    def refuse(url, timeout):
        raise ConnectionResetError

    monkeypatch.setattr(live_feed.urllib.request, "urlopen", refuse)
    assert live_feed.HttpTransport("http://feed.example", 1).fetch("articles", 0, 1, 1) == (0, None)


@pytest.fixture
def growing_feed(spark, tmp_path):
    """Registers a feed whose record count stands in a file; returns the function that sets it."""
    path = str(tmp_path / "count")

    # Defined here so that workers get the classes by value.
    class Transport:
        def fetch(self, kind, offset, limit, attempt):
            if offset % 20 == 10 and attempt == 1:
                return 503, None
            with open(path) as f:
                count = int(f.read())
            return 200, json.dumps({"count": count, "results": [{"id": 1000 + i} for i in range(offset, min(offset + limit, count))]})

    class Source(live_feed.FeedSource):
        @classmethod
        def name(cls):
            return "growingfeed"

        def client(self):
            return live_feed.FeedClient(dict(self.options), Transport())

    def grow(count):
        with open(path, "w") as f:
            f.write(str(count))

    ship_package(spark)
    spark.dataSource.register(Source)
    return grow


OPTIONS = {"page_size": "10", "backoff_seconds": "0"}


def test_batch_read(spark, growing_feed):
    growing_feed(35)
    read = spark.read.format("growingfeed").options(**OPTIONS)
    assert sorted((r["position"], r["id"]) for r in read.load().collect()) == [(i, 1000 + i) for i in range(35)]
    assert sorted(r["position"] for r in read.option("offset", 8).option("limit", 5).load().collect()) == list(range(8, 13))


def test_stream_hands_on_each_record_once(spark, growing_feed, tmp_path):
    output, checkpoint = f"{tmp_path}/records", f"{tmp_path}/checkpoint"

    def follow():
        records = spark.readStream.format("growingfeed").options(**OPTIONS).load()
        feed_streams.start_following(records, output, checkpoint, available_now=True).awaitTermination()
        return sorted((r["position"], r["id"]) for r in feed_streams.read_followed(spark, output, records.schema).collect())

    for count in (25, 25, 61):
        growing_feed(count)
        assert follow() == [(i, 1000 + i) for i in range(count)]
    # A stop after the last micro-batch was written but before that was recorded.
    last = max(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    os.remove(f"{checkpoint}/commits/{last}")
    os.remove(f"{checkpoint}/commits/.{last}.crc")
    growing_feed(70)
    # The first run after it only repeats that micro-batch, as it was.
    for count in (61, 70):
        assert follow() == [(i, 1000 + i) for i in range(count)]
