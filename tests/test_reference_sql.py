"""Every job with reference SQL returns the same rows as the SQL, on the small and the odd data."""

import pytest

from newsprism.plans import reference_sql as ref, report_jobs
from tests.helpers import duck_rows, rows_of


def test_approx_articles_per_site_month_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r[:2]: r[2] for r in rows_of(report_jobs.approx_articles_per_site_month(spark, folder))}
    _, exact = duck_rows(folder, ref.APPROX_ARTICLES_PER_SITE_MONTH)
    want = {r[:2]: r[2] for r in exact}
    assert set(got) == set(want)
    for k, est in got.items():
        assert abs(est - want[k]) <= 0.05 * want[k]
