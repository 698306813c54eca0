"""Test that each injected data quality error produces exactly the expected violations."""

import pytest

from tests import builders as b
from tests.brute_force import group_by_key
from tests.compare import assert_rows_equal, collect_rows
from viewtide.operators import gate, quality
from viewtide.operators.batches import RECORD_TABLES, Batches

LONG_ID = "x" * 21

# Each case holds overrides for a valid catalog record, fact and link, then the expected violations.
CASES = {
    "clean": ({}, {}, {}, []),
    "hidden counters": (
        {"duration_sec": None},
        {"views": 0, "like_count": None},
        {},
        [],
    ),
    "at the limits": ({"duration_sec": 2**31 - 1, "definition": "🛰🛰"}, {}, {}, []),
    "no views": ({}, {"views": None}, {}, ["views_missing view_count"]),
    "negative counters": (
        {},
        {"like_count": -8, "comment_count": -1},
        {},
        ["negative like_count", "negative comment_count"],
    ),
    "negative duration": ({"duration_sec": -1}, {}, {}, ["negative duration_sec"]),
    "huge duration": ({"duration_sec": 2**31}, {}, {}, ["overflow duration_sec"]),
    "empty time": (
        {"published_at": ""},
        {},
        {},
        ["required published_at", "unreadable published_at"],
    ),
    "no time": (
        {"published_at": None},
        {},
        {},
        ["required published_at", "not_null published_at"],
    ),
    "unreal day": (
        {},
        {"snapshot_date": "2026-06-31"},
        {},
        ["unreadable snapshot_date"],
    ),
    "padded value": ({"definition": "hd "}, {}, {}, ["too_long definition"]),
    "other topic": ({}, {}, {"topic": "ia"}, ["topic topic"]),
    "no topic": ({}, {}, {"topic": None}, ["topic topic", "not_null topic"]),
    "fact of a stored video": ({}, {"video_id": "stored"}, {}, ["orphan video_id"]),
    "link of an unknown video": (
        {},
        {},
        {"video_id": LONG_ID},
        ["orphan video_id", "unknown_video video_id", "too_long video_id"],
    ),
    "null ids match each other": (
        *[{"video_id": None}] * 3,
        ["required video_id", "not_null video_id"],
    ),
}


def staged(spark, *records: list[dict]) -> Batches:
    return Batches.by_stamp(
        *(
            b.table(spark, *name_and_rows)
            for name_and_rows in zip(RECORD_TABLES, records)
        )
    )


@pytest.fixture(scope="module")
def found(spark):
    """Validate all cases together, one batch per case, and return the violations by case name."""
    records = [
        [
            build(1, name, **{"video_id": "a"} | case[index])
            for name, case in CASES.items()
        ]
        for index, build in enumerate([b.staged_video, b.staged_fact, b.staged_link])
    ]
    catalog_df = b.table(spark, "dim_video", [b.video("stored")])
    violations = quality.find_all_violations(
        staged(spark, *records), catalog_df
    ).collect()
    return group_by_key((row.batch, f"{row.rule} {row.field}") for row in violations)


@pytest.mark.parametrize("case", CASES)
def test_injected_error_produces_expected_violations(found, case):
    assert found[case] == set(CASES[case][-1])


def test_duplicate_keys_in_batch_are_flagged_after_first_occurrence(spark):
    facts = [b.staged_fact(row_id, "one", "a") for row_id in (3, 1, 2)] + [
        b.staged_fact(4, "two", "a")
    ]
    facts += [b.staged_fact(row_id, "one", None, None) for row_id in (5, 6)]
    duplicates_df = quality.find_duplicate_snapshots(staged(spark, [], facts, []))
    assert_rows_equal(
        duplicates_df.select("row_id", "value"),
        [(2, "2026-06-01"), (3, "2026-06-01"), (6, None)],
    )


def test_supports_custom_rules(spark):
    rule = quality.Rule("shouting", ("title",), lambda title: title.endswith("!"))
    batch = staged(spark, [b.staged_video(1, "s", "a", title="Look!")], [], [])
    expected = [("s", "staged_dim", 1, "shouting", "title", "a", "Look!")]
    assert_rows_equal(quality.find_rule_violations(batch, [rule]), expected)


def test_evaluate_batches_counts_all_violations_but_truncates_examples(spark):
    facts = [
        b.staged_fact(row_id, "bad", "a", f"2026-06-{row_id}", views=-row_id)
        for row_id in range(10, 22)
    ]
    batches = staged(
        spark, [b.staged_video(1, stamp, "a") for stamp in ("bad", "good")], facts, []
    )
    expected_batches_df = b.make_df(
        spark, "batch string", [("bad",), ("empty",), ("good",)]
    )
    violations_df = quality.quality_violations(batches)
    results_df = gate.evaluate_batches(
        expected_batches_df, batches, violations_df
    ).orderBy("batch")

    assert collect_rows(
        results_df.select("dim_rows", "fact_rows", "violations", "passed")
    ) == [
        (1, 12, 12, False),
        (0, 0, 0, True),
        (1, 0, 0, True),
    ]
    report = gate.describe_violations(
        "bad", 12, results_df.first().examples
    ).splitlines()
    assert (
        report[1] == "  - negative: view_count = -10 for video a (staged_facts, row 10)"
    )
    assert (report[0], len(report), report[-1]) == (
        "bad: 12 violation(s)",
        12,
        "  and 2 more",
    )
