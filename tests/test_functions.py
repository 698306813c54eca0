from datetime import date

import pandas as pd
from pyspark.sql import functions as F

from tests.builders import at, make_df
from tests.compare import collect_rows
from viewtide.functions import dates, parsing, text


def assert_maps_values(spark, column_fn, cases: dict, data_type: str = "string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert (
        dict(collect_rows(input_df.select("value", column_fn(F.col("value"))))) == cases
    )


def test_parse_duration_converts_supported_format_to_seconds(spark):
    cases = {
        "PT7M41S": 461,
        "PT2H3M4S": 7384,
        "PT59S": 59,
        "PT3H": 10800,
        "PT3H9S": 10809,
        "P2DT5M": 173100,
        "P1DT": 86400,
        "PT90M": 5400,
        "PT007S": 7,
        "PT0S": 0,
        "PT": 0,
        f"PT{2**63 - 1}S": 2**63 - 1,
    }
    assert_maps_values(spark, parsing.parse_duration, cases)


def test_parse_duration_returns_null_for_malformed_or_overflowing_input(spark):
    malformed = [
        None,
        "",
        "long",
        "461",
        "P0D",
        "P1W",
        "PT1.5S",
        "pt1s",
        "-PT1S",
        "PT1S\n",
        "PT1S1M",
    ]
    overflowing = [f"PT{2**63}S", f"PT1M{2**63 - 1}S", f"P{2**62}DT"]
    assert_maps_values(
        spark, parsing.parse_duration, dict.fromkeys([*malformed, "PT١S", *overflowing])
    )


def test_parse_counter_accepts_only_integers_with_optional_padding_and_sign(spark):
    valid = {
        "4200": 4200,
        "0": 0,
        " 12\t\n": 12,
        "+12": 12,
        "012": 12,
        "-5": -5,
        "0" * 30: 0,
    }
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    invalid = [
        None,
        "",
        " ",
        "+",
        "many",
        "12.0",
        "1e3",
        "1 204",
        "1_000",
        "0x10",
        "١٢",
        "\x0012",
    ]
    assert_maps_values(
        spark, parsing.parse_counter, valid | boundaries | dict.fromkeys(invalid)
    )


def test_parse_instant_requires_valid_timestamp_with_offset(spark):
    valid = {
        "2022-11-30T00:30:00+01:00": at("2022-11-29 23:30"),
        "2024-02-29T23:59:59.123456789Z": at("2024-02-29 23:59:59.123456"),
    }
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2023-01-01T24:00:00Z",
        "2023-01-01T00:00:60Z",
        "0000-01-01T00:00:00Z",
        "2023-01-01T00:00:00+25:00",
    ]
    malformed = [
        None,
        "",
        "2023-01-01T00:00:00",
        "2023-01-01 00:00:00Z",
        " 2023-01-01T00:00:00Z",
    ]
    assert_maps_values(
        spark, parsing.parse_instant, valid | dict.fromkeys(out_of_range + malformed)
    )


def test_parse_date_requires_valid_date_in_strict_format(spark):
    invalid = [
        None,
        "",
        "2026-06-31",
        "2026-6-1",
        "2026-06-01 ",
        "2026-06-01T00:00:00Z",
        "2026",
    ]
    assert_maps_values(
        spark,
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_cutoff_timestamp_belongs_to_after_period(spark):
    cases = {at("2022-11-29 23:59:59.999999"): "before", at("2022-11-30"): "after"}
    assert_maps_values(spark, dates.period, cases, "timestamp")


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = map(
        at, ["2021-12-31 23:59:59.9", "2022-01-01", "1969-12-31 23:59:59.5"]
    )
    assert_maps_values(
        spark, dates.utc_date, {ts: ts.date() for ts in timestamps}, "timestamp"
    )


def test_minutes_rounds_half_to_even_like_pandas(spark):
    minutes_df = spark.range(100_000).select(
        dates.minutes(F.col("id")).alias("minutes")
    )
    expected = (pd.Series(range(100_000)) / 60).round(1)
    assert minutes_df.toArrow()["minutes"].to_pylist() == list(expected)


def test_words_tokenizes_sequences_of_letters_marks_and_digits(spark):
    cases = {
        "L'IA_en 2023 🤖 ÉTÉ": ["l", "ia", "en", "2023", "été"],
        "Ge\u0301o-入門": ["ge\u0301o", "入門"],
        "": [],
        None: [],
    }
    assert_maps_values(spark, text.words, cases)


def test_clean_tags_lowercases_trims_and_deduplicates_but_keeps_tabs(spark):
    tags_df = make_df(
        spark,
        "tags array<string>",
        [([" GIS", "gis ", None, "", " ", "\tgis"],), (None,)],
    )
    assert collect_rows(tags_df.select(text.clean_tags(F.col("tags")))) == [
        (["gis", "\tgis"],),
        ([],),
    ]
