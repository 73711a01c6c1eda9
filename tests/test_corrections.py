"""Edits reach the saved history, and stories end where their headline rests."""

import datetime as dt
from newsprism.operators.dedup import dedup_keep_first
from newsprism.operators.stories import republished_stories
from tests.helpers import line, lines_df, rows_of


def test_stories_end_after_the_days(spark):
    start = dt.datetime(2024, 1, 1)
    # (id, site, title, seconds after the start); a day has 86,400.
    rows = [(1, "a", "Lift-off!", 0), (2, "b", "lift OFF", 86_400), (3, "c", "Lift off", 2 * 86_400 + 1), (4, "c", "Lift off", 3 * 86_400), (5, "", "LIFT OFF", 3 * 86_400), (6, None, "Lift off", 1), (7, "a", "?!", 1), (8, "b", "?!", 1)]
    lines = [line(i, "", site=s, title=t, line_no=i, published=(start + dt.timedelta(seconds=at)).isoformat() + "Z") for i, s, t, at in rows]
    got = republished_stories(lines_df(spark, lines), days=1).select("first_id", "headline", "first_site", "articles", "sites")
    assert rows_of(got) == [(1, "Lift-off!", "a", 2, 2), (3, "Lift off", "c", 3, 2)]
