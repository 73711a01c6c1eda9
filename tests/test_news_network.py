"""Influence of news sites against the solution of its equations."""

import numpy as np
import pytest

from newsprism.operators.influence import source_influence
from newsprism.plans import reference_sql as ref
from newsprism.plans import report_jobs
from tests.helpers import duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_solves_its_equations(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {site: (influence, led) for site, influence, led in rows_of(report_jobs.source_influence_rank(spark, folder))}
    assert abs(sum(r for r, _ in got.values()) - 1) < 1e-6
    sites = {site: i for i, site in enumerate(got)}
    # A site's row with itself counts what it leads; it gives no link there.
    _, links = duck_rows(folder, ref.SOURCE_LINKS)
    led = {leader: n for follower, leader, n in links if follower == leader}
    given = np.zeros((len(sites), len(sites)))
    for follower, leader, n in links:
        if follower != leader:
            given[sites[follower], sites[leader]] = n
    out = given.sum(axis=1, keepdims=True)
    flow = np.where(out > 0, given / np.maximum(out, 1), 1 / len(sites))
    want = np.linalg.solve(np.eye(len(sites)) - 0.85 * flow.T, np.full(len(sites), 0.15 / len(sites)))
    for site, (influence, n_led) in got.items():
        assert influence == pytest.approx(want[sites[site]], rel=1e-3)
        assert n_led == led.get(site, 0)


def test_leader_without_followers_and_silent_sites(spark):
    """Two sites name an entity at the same time, a third later; a fourth names nothing."""
    ddl = "id long, news_site string, published_at string, entities array<struct<label:string,phrase:string>>"
    entity = [("ORG", "Helix")]
    rows = [(1, "a", "2024-01-01", entity), (2, "b", "2024-01-01", entity), (3, "c", "2024-01-02", entity), (4, "d", "2024-01-01", [])]
    articles = spark.createDataFrame(rows, ddl)
    got = {r["news_site"]: (r["influence"], r["led"]) for r in source_influence(articles, articles).collect()}
    assert [got[s][1] for s in "abcd"] == [1, 1, 0, 0]
    assert got["a"][0] == pytest.approx(got["b"][0]) and got["a"][0] > got["c"][0] == pytest.approx(got["d"][0])
    assert source_influence(articles.limit(0), articles.limit(0)).count() == 0
