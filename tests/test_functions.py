"""Tests for column expressions, covering edge cases that affect predictions and scoring."""

from collections import Counter
from dataclasses import replace
import time
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from ripplecast.functions import counts, fields, text
from ripplecast.functions.calendar import calendar_parts
from ripplecast.functions.metric import DEFAULT_METRIC
from ripplecast.operators.scoring import score, weighted_precision
from ripplecast.schema import COUNTS, PREDICTIONS
from ripplecast.storage import create_local_df
from tests import brute_force
from tests.awkward import INT32_MAX
from tests.rows import collect_dicts


@pytest.fixture
def evaluate(spark):
    def _evaluate(function, values, data_type):
        df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
        return [row[0] for row in df.select(function(col("x"))).collect()]

    return _evaluate


def test_counts_are_rounded_half_to_even_and_clipped(evaluate):
    values = [-1.2, 0.5, 1.5, 2.5, None, 1e300]
    assert evaluate(counts.clip_round, values, "double") == [0, 0, 2, 2, 0, INT32_MAX]


@pytest.mark.parametrize("function", [counts.clip_round, counts.inverse_log_target])
def test_nan_prediction_raises(evaluate, function):
    with pytest.raises(PySparkException, match="not a number"):
        evaluate(function, [float("nan")], "double")


def test_scaling_and_blending_use_doubles(evaluate):
    assert evaluate(lambda x: counts.scale_prediction(x, 1.1), [15, 55], "int") == [
        16,
        61,
    ]
    assert evaluate(
        lambda x: counts.blend_prediction(x, lit(0), 0.35), [10], "int"
    ) == [6]


@pytest.mark.parametrize(("right_weight", "expected"), [(0.0, [0, 9]), (1.0, [4, 4])])
def test_blend_weight_of_zero_or_one_returns_one_input(
    evaluate, right_weight, expected
):
    blended = evaluate(
        lambda x: counts.blend_prediction(x, lit(4), right_weight), [0, 9], "int"
    )
    assert blended == expected


def test_log_scale_round_trip_is_capped(evaluate):
    def round_trip(count):
        return counts.clip_round(counts.inverse_log_target(counts.log_target(count)))

    assert evaluate(round_trip, [0, 1, 49_999, INT32_MAX], "int") == [
        0,
        1,
        49_999,
        50_000,
    ]
    assert evaluate(counts.inverse_log_target, [-1.0], "double") == [0.0]


def test_calendar_parts_use_wall_clock_time(spark):
    timestamps = [
        (datetime(2015, 8, 3, 23, 59),),
        (datetime(2015, 3, 8, 2, 30),),
        (None,),
    ]
    calendar_df = create_local_df(spark, timestamps, "post_time timestamp_ntz").select(
        *calendar_parts().values()
    )
    assert list(map(tuple, calendar_df.collect())) == [
        (date(2015, 8, 3), 23, 3, 8, 0, 0),
        (date(2015, 3, 8), 2, 8, 3, 6, 1),
        (None,) * 6,
    ]


@pytest.mark.parametrize(
    ("column", "content", "expected"),
    [
        ("content_len", "a😀中", 3),
        ("digit_count", "1２٣²𝟘", 4),
        ("url_count", "http://t.cn/x https:// HTTP:// txcn/", 3),
        ("mention_count", "@a b@c.d ＠", 2),
        ("hashtag_count", "#话题#", 2),
        ("bracket_emoji_count", "[a][][[b][c\nd][e", 3),
        ("exclam_count", "!！!", 3),
        ("question_count", "？?", 2),
        ("stock_tag_count", "cash100 SZ1 sz２３ sh 股票理财红包", 5),
    ],
)
def test_text_counts(evaluate, column, content, expected):
    actual = evaluate(
        lambda _: text.text_counts("x")[column], [content, "", None], "string"
    )
    assert actual == [expected, 0, 0]


def test_character_ngrams(awkward_posts):
    for row in collect_dicts(
        awkward_posts.select("content", text.char_ngrams().alias("grams"))
    ):
        assert Counter(row["grams"]) == Counter(brute_force.grams(row["content"]))


def test_parse_count_accepts_only_ascii_digits_within_int32(evaluate):
    valid = {"0": 0, "007": 7, str(INT32_MAX): INT32_MAX}
    invalid = ["", "+1", "-1", " 1", "1\n", "1.0", "３", str(INT32_MAX + 1), None]
    parsed = evaluate(fields.parse_count, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(evaluate):
    valid = {
        "20160229": datetime(2016, 2, 29),
        "2015-03-08 02:30:00": datetime(2015, 3, 8, 2, 30),
    }
    invalid = [
        "20150229",
        "2015-07-01",
        "2015-07-01 24:00:00",
        "2015-06-30 23:59:60",
        "00000101",
        None,
    ]
    parsed = evaluate(fields.parse_time, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def _make_cases_df(spark, *cases):
    schema = ", ".join(f"{name} int" for name in [*COUNTS, *PREDICTIONS])
    return create_local_df(
        spark, [(*labels, *predicted) for labels, predicted in cases], schema
    )


def test_signed_deviations_reward_underprediction(spark):
    precisions = [
        DEFAULT_METRIC.precision(),
        replace(DEFAULT_METRIC, absolute=False).precision(),
    ]
    assert _make_cases_df(spark, ((5, 0, 0), (0, 0, 0))).select(
        *precisions
    ).first() == (0.75, 1.25)


def test_precision_at_threshold_fails_and_has_zero_sign(spark):
    tie = ((0, 0, 0), (2, 0, 0))
    miss = ((9, 0, 0), (0, 0, 0))
    hit = ((500, 0, 0), (500, 0, 0))
    scores = score(_make_cases_df(spark, tie, miss, hit)).first()
    assert (scores.total_posts, scores.passed_posts, scores.tied_posts) == (3, 1, 1)
    assert (scores.indicator_precision, scores.math_sign_precision) == (
        101 / 112,
        91 / 112,
    )


def test_pass_and_tie_totals_for_all_small_count_combinations(spark):
    digit_exprs = [
        f"int(id DIV {8**i} % 8) AS {name}"
        for i, name in enumerate(COUNTS + PREDICTIONS)
    ]
    scores = score(spark.range(8**6).selectExpr(*digit_exprs)).first()
    assert (scores.passed_posts, scores.tied_posts) == (59_157, 548)


def test_empty_input_has_null_score(spark):
    scores = score(_make_cases_df(spark)).first()
    assert (scores.total_posts, scores.indicator_precision) == (0, None)


def test_unknown_sign_mode_is_rejected(spark):
    with pytest.raises(ValueError, match="sign mode"):
        weighted_precision("step")


def test_unclosed_brackets_are_counted_in_linear_time(evaluate):
    texts = [
        "[a][]x[[b]]",
        "[" * 300_000,
        "[a]" + "[" * 300_000,
        "[" * 300_000 + "]",
        "][",
    ]
    start_time = time.perf_counter()
    actual = evaluate(
        lambda _: text.signal_count("bracket_emoji", "x"), texts, "string"
    )
    assert actual == [2, 0, 1, 1, 0]
    assert time.perf_counter() - start_time < 10
