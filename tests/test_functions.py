"""Tests for date handling, rounding, fingerprints, confidence bands and p-values."""

import datetime
import math
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from presslake.functions import dates
from presslake.functions.distributions import chi_square_p_value, two_sided_t_p_value
from presslake.functions.numbers import percentage, rounded_ratio, sample_stddev
from presslake.functions.text import fingerprint, word_count
from presslake.functions.verdicts import confidence_band
from presslake.sources.tables import create_local_dataframe

DATES = {
    "Mar 5, 2017": "2017-03-05",
    "  MARCH 05, 2017 ": "2017-03-05",
    "may 31, 2016": "2016-05-31",
    "2017-3-5": "2017-03-05",
    "2/3/2017": "2017-03-02",
    "3/25/2017": "2017-03-25",
    "03-05-2017": "2017-03-05",
    "5-Mar-99": "2099-03-05",
    "29/02/2016": "2016-02-29",
    "0001-01-01": "0001-01-01",
    "29/02/2017": None,
    "February 30, 2017": None,
    "25-03-2017": None,
    "5-March-17": None,
    "Sept 5, 2017": None,
    "Mar 2017": None,
    "Mar  5, 2017": None,
    "Mar 5, 17": None,
    "Mar 5, 2017\n": None,
    "\tMar 5, 2017": None,
    "2017-03-05 10:00": None,
    "12017-03-05": None,
    "0000-01-01": None,
    "٢٠١٧-03-05": None,
    "": None,
    None: None,
}


def evaluate(spark, rows, schema, column):
    return [
        value
        for (value,) in create_local_dataframe(spark, rows, schema)
        .select(column)
        .collect()
    ]


def parse_dates(spark, date_strings):
    rows = [(date_string,) for date_string in date_strings]
    return evaluate(spark, rows, "date string", dates.parse_date("date").cast("string"))


def reference_parse_date(date_string):
    for fmt in (
        "%b %d, %Y",
        "%B %d, %Y",
        "%Y-%m-%d",
        "%d/%m/%Y",
        "%m-%d-%Y",
        "%m/%d/%Y",
        "%d-%b-'%Y",
    ):
        try:
            normalised = re.sub(
                r"(?<=[a-zA-Z]-)(\d\d)$", r"'20\1", date_string.strip(" ")
            )
            return datetime.datetime.strptime(normalised, fmt).date().isoformat()
        except ValueError:
            continue
    return None


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_date_is_consistent_across_parser_policies(
    spark, session_settings, policy
):
    session_settings({"spark.sql.legacy.timeParserPolicy": policy})
    assert dict(zip(DATES, parse_dates(spark, DATES), strict=True)) == DATES


def test_parse_date_matches_strptime_on_random_inputs(spark):
    choice = random.Random(1).choice
    parts = [
        "0",
        "1",
        "02",
        "9",
        "12",
        "13",
        "29",
        "30",
        "31",
        "32",
        "2016",
        "2017",
        "feb",
        "MAY",
        "June",
        "Sept",
    ]
    templates = ["{} {}, {}", "{}-{}-{}", "{}/{}/{}", " {}/{}/{} "]
    date_strings = [
        choice(templates).format(choice(parts), choice(parts), choice(parts))
        for _ in range(20_000)
    ]
    expected = [reference_parse_date(date_string) for date_string in date_strings]
    assert sum(date is not None for date in expected) > 150
    assert parse_dates(spark, date_strings) == expected


def test_utc_timestamps_ignore_session_time_zone_and_parser_policy(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.legacy.timeParserPolicy": "LEGACY",
        }
    )
    # 02:30 on this date falls in New York's daylight saving time gap.
    dst_gap_ts = datetime.datetime(2018, 3, 11, 2, 30, tzinfo=datetime.UTC)
    formatted = evaluate(
        spark, [(dst_gap_ts,)], "at timestamp", dates.format_iso_utc(col("at"))
    )
    midnight = evaluate(
        spark,
        [(dst_gap_ts.date(),)],
        "day date",
        dates.format_iso_utc(dates.midnight_utc(col("day"))),
    )
    assert formatted + midnight == [
        "2018-03-11T02:30:00.000000+00:00",
        "2018-03-11T00:00:00.000000+00:00",
    ]


def test_format_iso_utc_matches_datetime_isoformat(spark):
    rng = random.Random(4)
    epoch = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
    timestamps = [
        epoch + datetime.timedelta(microseconds=rng.randrange(-(10**15), 10**16))
        for _ in range(200)
    ]
    formatted = evaluate(
        spark,
        [(ts,) for ts in [*timestamps, None]],
        "at timestamp",
        dates.format_iso_utc(col("at")),
    )
    assert formatted == [
        *(ts.isoformat(timespec="microseconds") for ts in timestamps),
        None,
    ]


def test_ratios_round_half_away_from_zero_without_floating_point_error(spark):
    rows = [(201, 200), (-201, 200), (1, 3), (5, 0), (None, 2), (2**62, 2**61)]
    ratios = evaluate(
        spark, rows, "a bigint, b bigint", rounded_ratio(col("a"), col("b"), 2)
    )
    assert ratios == [1.01, -1.01, 0.33, None, None, 2.0]
    assert evaluate(
        spark, [(23, 160)], "a bigint, b bigint", percentage(col("a"), col("b"))
    ) == [14.38]


def test_sample_stddev_avoids_overflow_and_cancellation_for_large_counts(spark):
    half_count = 5 * 10**10
    rows = [
        (2 * half_count, half_count * (2999 + 3001), half_count * (2999**2 + 3001**2)),
        (1, 7, 49),
    ]
    column = sample_stddev(col("n"), col("first"), col("second"))
    assert evaluate(spark, rows, "n bigint, first bigint, second bigint", column) == [
        pytest.approx(1.0),
        None,
    ]


def test_fingerprint_distinguishes_rows_with_same_concatenation(spark):
    rows = [
        ("ab", "c"),
        ("a", "bc"),
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a|b", None),
        ("a", "b"),
    ]
    fingerprints = evaluate(
        spark, rows * 2, "a string, b string", F.hex(fingerprint("a", "b"))
    )
    assert len(set(fingerprints)) == len(rows)


def test_word_count_splits_only_on_unicode_whitespace(spark):
    rows = [
        (None,),
        (" ",),
        ("a\u00a0b\u2003c\u0085d",),
        ("zero\u200bwidth",),
        ("\n two  words\t",),
    ]
    assert evaluate(spark, rows, "text string", word_count("text")) == [0, 0, 4, 1, 2]


def test_score_at_threshold_maps_to_higher_confidence_band(spark):
    rows = [(score,) for score in (0.0, 0.1999, 0.2, 0.4, 0.5, 0.6, 0.8, 1.0)]
    bands = evaluate(spark, rows, "score double", confidence_band(col("score")))
    assert bands == [
        "fake",
        "fake",
        "likely_fake",
        "suspect",
        "neutral",
        "likely_real",
        "real",
        "real",
    ]


def test_two_sided_t_p_values_match_closed_forms(spark):
    expected = {
        (0.0, 5): 1.0,
        (-3.0, 1): 1 - 2 * math.atan(3) / math.pi,
        (2.5, 2): 1 - 2.5 / math.sqrt(2 + 2.5**2),
        (3.0, 10**10): math.erfc(3 / math.sqrt(2)),
        (100.0, 10**4): 0.0,
    }
    p_values = evaluate(
        spark,
        expected,
        "t double, dof bigint",
        two_sided_t_p_value(col("t"), col("dof")),
    )
    assert p_values == pytest.approx(list(expected.values()), rel=1e-5, abs=0)


def test_chi_square_p_values_match_closed_forms(spark):
    expected = {
        (0.0, 0): 1.0,
        (0.0, 3): 1.0,
        (3.84, 1): math.erfc(math.sqrt(1.92)),
        (1000.0, 2): math.exp(-500),
        (9.0, 4): math.exp(-4.5) * 5.5,
        (1400.0, 2): 0.0,
    }
    p_values = evaluate(
        spark,
        expected,
        "x double, dof bigint",
        chi_square_p_value(col("x"), col("dof")),
    )
    assert p_values == pytest.approx(list(expected.values()), rel=1e-9, abs=0)
