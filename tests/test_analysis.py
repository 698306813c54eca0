"""Test the analysis queries on inputs small enough to verify by hand."""

from datetime import date

import numpy as np

from tests import builders as b
from tests.compare import assert_rows_equal
from viewtide.analysis import audience, metadata, publication


def readings(spark, views_by_day: dict):
    facts = [b.fact("a", day, views) for day, views in views_by_day.items()]
    return b.table(spark, "fact_video_stats", facts)


def test_trend_break_matches_four_term_least_squares_fit(spark):
    t = np.arange(-11, 9)
    counts = np.random.default_rng(23).integers(0, 9, len(t))
    months = [
        date(2022 + (11 + offset) // 12, (11 + offset) % 12 + 1, 15) for offset in t
    ]
    rows = [("IA", month) for month, count in zip(months, counts) for _ in range(count)]
    # Excluded from the fit: one video before the start date and one in the incomplete last month.
    rows += [("IA", date(2021, 12, 31)), ("IA", date(2023, 9, 1))]
    design_matrix = np.column_stack([np.ones(len(t)), t, t >= 0, t * (t >= 0)])

    published = b.make_df(spark, "topic string, pub_date date", rows)
    fit = publication.trend_break(published, start=b.at("2022-01-01"))
    assert_rows_equal(fit, [("IA", len(t), *np.linalg.lstsq(design_matrix, counts)[0])])


def test_view_concentration_for_uniform_skewed_and_zero_views(spark):
    views_by_topic = {
        "equal": [5, 5, 5, 5],
        "lopsided": [0, 0, 0, 8, -1, None],
        "unseen": [0],
    }
    rows = [
        (topic, "after", views)
        for topic, view_counts in views_by_topic.items()
        for views in view_counts
    ]
    report_df = b.make_df(spark, "topic string, period string, view_count long", rows)
    assert_rows_equal(
        audience.view_concentration(report_df).drop("period"),
        [
            ("equal", 4, 5.0, 0.25, 0.0),
            ("lopsided", 4, 2.0, 1.0, 0.75),
            ("unseen", 1, 0.0, None, None),
        ],
    )


def test_reverting_to_earlier_title_starts_new_version(spark):
    titles = {4: "old", 1: "old", 2: "old", 3: "new"}
    items = [
        b.item(9 - n, 1, "a", day_number=n, title=title) for n, title in titles.items()
    ]
    day_1, day_3, day_4 = (b.at(f"{b.day(day)} 06:00") for day in (1, 3, 4))
    versions = metadata.versions(b.table(spark, "video_items", items * 2))
    assert_rows_equal(
        versions.drop("video_id", "channel_title"),
        [
            (1, "old", day_1, day_3, 2),
            (2, "new", day_3, day_4, 1),
            (3, "old", day_4, None, 1),
        ],
    )
