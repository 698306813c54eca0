"""Test item flattening, raw response parsing, hit ranking and catalog search."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.compare import assert_rows_equal, collect_rows
from viewtide.operators import discovery, quality, responses, search
from viewtide.operators.batches import Batches, flatten_discovered_items
from viewtide.plans import ingest
from viewtide.sources.editions import get_latest_version


def make_discovery_batches(spark, items, topics_by_video: dict) -> Batches:
    requested_rows = [
        (1, video_id, topics) for video_id, topics in topics_by_video.items()
    ]
    discovered_df = flatten_discovered_items(
        b.table(spark, "video_items", items),
        b.make_df(
            spark, "run_id long, video_id string, topics array<string>", requested_rows
        ),
        F.col("run_id"),
        region="FR",
    )
    return Batches.of_discoveries(discovered_df)


def test_flattens_items_into_catalog_fact_and_link_records(spark):
    with_audio_lang = b.item(
        1, 1, "a", "4200", defaultAudioLanguage="fr", title="Cartes", tags=["x", "y"]
    )
    no_audio_lang = b.item(
        2, 1, "b", "9", defaultAudioLanguage="", likeCount=None, tags=None
    )
    topics = {"a": ["DATA", "IA"], "b": ["IA"], "unanswered": ["IA"]}
    batch = make_discovery_batches(
        spark,
        [with_audio_lang, with_audio_lang, no_audio_lang, b.item(3, 1, "unasked")],
        topics,
    )

    assert_rows_equal(
        batch.catalog.select(
            "video_id", "title", "duration_sec", "default_language", "region", "tags"
        ),
        [
            ("a", "Cartes", 60, "fr", "FR", ["x", "y"]),
            ("b", "title in run 1", 60, "en", "FR", []),
        ],
    )
    assert_rows_equal(
        batch.facts,
        [(1, 1, "a", "2026-06-01", 4200, 1, 0), (1, 2, "b", "2026-06-01", 9, None, 0)],
    )
    assert_rows_equal(
        batch.links, [(1, 1, "a", "DATA"), (1, 1, "a", "IA"), (1, 2, "b", "IA")]
    )
    assert quality.quality_violations(batch).isEmpty()


def test_id_only_item_is_flagged_by_quality_checks(spark):
    id_only_item = b.item(
        1, 1, "a", snippet=None, content_details=None, statistics=None
    )
    violations_df = quality.quality_violations(
        make_discovery_batches(spark, [id_only_item], {"a": ["IA"]})
    )
    expected = [("required", "published_at"), ("views_missing", "view_count")]
    assert_rows_equal(violations_df.select("rule", "field"), expected)


class TestResponses:
    # All response bodies are synthetic, and the malformed ones are intentional.
    WHOLE = '{"items": [{"id": "a"}]}'

    def parsed(self, spark, bodies):
        pages = [b.detail_page(page_id, 1, body) for page_id, body in enumerate(bodies)]
        duplicated_df = b.table(spark, "detail_pages", pages * 2)
        return responses.parse_pages(responses.deduplicate_pages(duplicated_df))

    def test_body_that_is_not_a_single_json_object_is_quarantined_once(self, spark):
        truncated = [self.WHOLE[:length] for length in range(len(self.WHOLE))]
        trailing_data = [
            self.WHOLE + suffix
            for suffix in (" x", "}", "]}", self.WHOLE, f",{self.WHOLE}")
        ]
        other_invalid = [
            None,
            "null",
            "7",
            f"[{self.WHOLE}]",
            "<p>",
            "{'items': []}",
            '{"items": [nope]}',
        ]
        spoofed_sentinels = [
            self.WHOLE + suffix
            for suffix in (',{"_end_of_body":true}', ',{"_end":true}]}')
        ]
        bodies = truncated + trailing_data + spoofed_sentinels + other_invalid
        parsed_df = self.parsed(spark, bodies)
        assert_rows_equal(
            responses.unreadable_pages(parsed_df).select("page_id", "body"),
            enumerate(bodies),
        )
        assert responses.explode_page_items(parsed_df).isEmpty()

    def test_rescan_does_not_duplicate_quarantined_pages(self, spark, tmp_path):
        data_dir = b.write_tables(
            tmp_path / "in", detail_pages=[b.detail_page(7, 1, "<p>")]
        )
        for _ in range(2):
            ingest.scan_detail_pages(spark, data_dir, aside_dir=tmp_path / "aside")
        quarantined_df = get_latest_version(spark, tmp_path / "aside").read(
            "unreadable_pages"
        )
        assert_rows_equal(quarantined_df.select("page_id", "body"), [(7, "<p>")])

    def test_objects_without_items_are_valid_and_produce_no_rows(self, spark):
        parsed_df = self.parsed(
            spark, ["{}", '{"items": null}', ' {"items": []}\n', '{"error": {}}']
        )
        assert responses.unreadable_pages(parsed_df).isEmpty()
        assert responses.explode_page_items(parsed_df).isEmpty()

    def test_item_with_type_mismatch_keeps_position_and_does_not_affect_others(
        self, spark
    ):
        last_item = (
            '{"statistics": {"viewCount": 12345678901}, "id": "\\u00e9", "more": [1]}'
        )
        items_df = responses.explode_page_items(
            self.parsed(spark, [f'{{"items": [7, null, {last_item}]}}'])
        )
        assert_rows_equal(
            items_df.select("item_no", "id", "statistics.viewCount"),
            [(1, None, None), (2, None, None), (3, "é", "12345678901")],
        )


class TestSearchPages:
    def test_hits_are_ranked_by_page_number_not_arrival_order(self, spark):
        second_page = b.search_page(1, 1, 1, ["c", "a"], page_no=2)
        pages = [second_page, second_page, b.search_page(2, 1, 1, ["a", None, "", "b"])]
        hits_df = discovery.rank_hits(b.table(spark, "search_pages", pages))
        assert_rows_equal(
            hits_df.select("hit_rank", "video_id"), enumerate("abca", start=1)
        )

    def test_duplicate_hits_count_toward_limit_but_empty_pages_do_not(self, spark):
        pages = [b.search_page(n, 1, 1, [], page_no=n) for n in range(1, 6)]
        pages += [b.search_page(9, 1, 1, ["a", "a", "b", "c"], page_no=9)]
        pages += [b.search_page(10, 1, 2, ["a"]), b.search_page(11, 1, 3, ["a"])]
        terms_df = b.table(
            spark, "search_terms", [b.term(1, "IA"), b.term(2, "IA"), b.term(3, "DATA")]
        )
        requested_df = discovery.aggregate_requested_videos(
            b.table(spark, "search_pages", pages), terms_df, limit=3
        )
        assert_rows_equal(
            requested_df, [(1, "a", ["DATA", "IA"], 3, 1), (1, "b", ["IA"], 1, 3)]
        )

    @pytest.mark.usefixtures("many_partitions")
    @pytest.mark.parametrize("videos", [0, 100, 1234])
    def test_all_request_batches_except_last_are_full(self, spark, videos):
        ids_df = spark.range(videos).select(
            F.col("id").cast("string").alias("video_id")
        )
        rows = collect_rows(discovery.build_detail_requests(ids_df))
        assert Counter(row[0] for row in rows) == Counter(map(str, range(videos)))
        num_requests = -(-videos // 50)
        expected = [(i // 50 + 1, i % 50 + 1, num_requests) for i in range(videos)]
        assert sorted(row[1:] for row in rows) == expected


class TestCatalogSearch:
    @pytest.fixture
    def found(self, spark):
        videos = [
            b.video(
                "a", title="data DATA", region="FR", published_at=b.at("2020-01-01")
            ),
            b.video(
                "b", title=None, tags=["Data-Science"], published_at=b.at("2021-01-01")
            ),
            b.video(
                "c",
                title="science",
                default_language="en",
                published_at=b.at("2022-01-01"),
            ),
            b.video("d", title="database", tags=None),
        ]
        catalog_df = b.table(spark, "dim_video", videos)
        return lambda *query, **filters: [
            (row.video_id, row.score)
            for row in search.search(catalog_df, *query, **filters).collect()
        ]

    def test_score_counts_distinct_whole_word_matches(self, found):
        assert found("Science, data; data") == [("b", 2), ("a", 1), ("c", 1)]
        assert found("data science", limit=2) == [("b", 2), ("a", 1)]
        assert found("?!") == []

    def test_filters_are_optional_and_bounds_inclusive(self, found):
        assert found("data science", language="en") == [("c", 1)]
        assert found("data science", region="FR") == [("a", 1)]
        bound = b.at("2021-01-01")
        assert found("data science", published_after=bound, published_before=bound) == [
            ("b", 2)
        ]

    def test_open_ended_windows_match_videos_with_extreme_dates(self, spark):
        years = {"old": "1900", "now": "2020", "far": "2300"}
        videos = [
            b.video(video_id, published_at=b.at(f"{year}-01-01"))
            for video_id, year in years.items()
        ]
        windows = [
            {"window_id": 1, "published_before": b.at("1950-01-01")},
            {"window_id": 2, "published_after": b.at("1950-01-01")},
        ]
        joined_df = search.join_publication_windows(
            b.table(spark, "dim_video", videos),
            b.table(spark, "publication_windows", windows),
        )
        assert_rows_equal(
            joined_df.select("window_id", "video_id"),
            [(1, "old"), (2, "now"), (2, "far")],
        )
