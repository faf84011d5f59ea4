"""Test queries on small synthetic inputs against hand-computed results."""

import math
from datetime import date, datetime
from itertools import product
from string import ascii_letters

import pytest
from pyspark.sql.types import StructType

from ripplecast.plans import all_queries
from ripplecast.sources.tables import TABLE_SCHEMAS
from tests.awkward import write_tables
from tests.brute_force import md5_bucket

# The hex values are the first two bytes of the MD5 digests of "ab" and "abc".
AB, ABC = 30 + 0x187E, 30 + 0x9001


def at(time):
    return time and datetime.fromisoformat(f"2015-{time}")


def post(uid, time, counts=(0, 0, 0), content=None, mid="m"):
    return uid, mid, at(time), *counts, content


def new_post(uid, mid, time="08-01", content=None):
    return uid, mid, at(time), content


def approx_rows(rows):
    return [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in rows
    ]


@pytest.fixture
def query(spark, tmp_path):
    """Provide a function that runs a query on tables given as tuples and returns sorted rows."""

    def run_query(query_name, where="true", **tables):
        columns = {
            table: StructType.fromDDL(TABLE_SCHEMAS[table]).names for table in tables
        }
        records = {
            table: [dict(zip(columns[table], row)) for row in tables[table]]
            for table in tables
        }
        result_df = all_queries()[query_name](
            spark, write_tables(records, tmp_path)
        ).filter(where)
        return sorted(map(tuple, result_df.collect()))

    return run_query


def test_file_audit_classifies_lines_by_first_error(query):
    texts = ["", "u\tm\t20150601\t1\t2\t3", "u\tm\t2015-06-03 10:00:00\t1\t2\t3\tok"]
    texts += ["u\tm\tx\tx\t2\t3\ta\tb", "u\tm\tx\t-1\t2\t3", "u\tm\t20150631\t1\t2\t3"]
    lines = [("f", "labeled.txt", *line) for line in enumerate(texts, start=1)]
    lines += [("f", "labeled.partaa", 1, "x")]
    assert query("audit_labeled_files", labeled_lines=lines) == [
        ("f", "labeled.partaa", False, 1, 0, 0, 1, 0, 0, None, None),
        ("f", "labeled.txt", True, 6, 1, 1, 1, 1, 2, at("06-01"), at("06-03 10:00")),
    ]


def test_key_audit_reports_duplicate_post_ids_across_both_tables(query):
    history = [
        post("a", "06-01", (1, 1, 1), None, "m1"),
        post("a", "06-01", mid=None),
    ] * 2
    history += [post("b", "06-02", (2, 1, 1), "", "m1"), post("a", "06-01", mid="m2")]
    unlabeled = [
        new_post(None, "m1", None, "X"),
        *(new_post("a", "m3", content=text) for text in "xX"),
    ]
    assert query(
        "audit_post_keys", labeled_posts=history, unlabeled_posts=unlabeled
    ) == [
        ("m1", 3, 1, 2, 2, 2, 2),
        ("m3", 0, 2, 1, 1, 2, 0),
    ]


def test_author_drift_skips_months_without_posts(query):
    history = [post("a", "02-28 23:59", (total, 0, 0)) for total in (0, 1, 5, 10)]
    history += [post("a", "05-01", (1, 2, 4)), post(None, "03-01"), post("a", None)]
    assert query("author_monthly_drift", labeled_posts=history) == [
        ("a", date(2015, 2, 1), 4, 4, 3, None, None, None),
        ("a", date(2015, 5, 1), 1, 7, 7, date(2015, 2, 1), 4, 4),
    ]


def test_feature_drift_is_standardized_by_fit_fold_stddev(query):
    history = [
        post("a", time) for time in ("06-01 00:00", "06-02 04:00", "07-01 08:00")
    ]
    tables = {
        "labeled_posts": history,
        "unlabeled_posts": [new_post("a", "n", "08-01 01:00")],
    }
    assert query("feature_drift", "feature IN ('hour', 'month')", **tables) == [
        ("fit", "hour", 2, 2, 2, 0, 4, 0.5, 0),
        ("fit", "month", 2, 6, 0, 6, 6, 0, None),
        ("unlabeled", "hour", 1, 1, 0, 1, 1, 0, -0.5),
        ("unlabeled", "month", 1, 8, 0, 8, 8, 0, None),
        ("validation", "hour", 1, 8, 0, 8, 8, 0, 3),
        ("validation", "month", 1, 7, 0, 7, 7, 0, None),
    ]


def test_feature_correlations_use_log_counts(query):
    samples = [((0, 3, 5), "a"), ((1, 1, 5), "aaa"), ((3, 0, 5), "aa")]
    history = [
        post("a", f"06-01 0{hour}:00", *sample) for hour, sample in enumerate(samples)
    ]
    predicate = "feature IN ('hour', 'content_len', 'day')"
    rows = query("feature_target_correlations", predicate, labeled_posts=history)
    expected = [-0.5, 0.5, None, None, None, None, -1, 1, None]
    assert [row[-1] for row in rows] == pytest.approx(expected)


def test_calendar_subtotals_use_minus_one_sentinel(query):
    history = [post("a", "06-01 09:00"), post(None, "06-08 09:59", (2, 1, 1))]
    history += [post("a", "06-07 23:00", (9, 0, 0))]
    monday = (2, 1, 1, 0.5, 0.5, 2, 0.5)
    sunday = (1, 1, 9, 0, 0, 9, 1)
    assert query("engagement_by_calendar", labeled_posts=history) == approx_rows(
        [
            (-1, -1, 3, 1, 11 / 3, 1 / 3, 1 / 3, 4, 2 / 3),
            *[(-1, 9, *monday), (-1, 23, *sunday), (0, -1, *monday), (0, 9, *monday)],
            *[(6, -1, *sunday), (6, 23, *sunday)],
        ]
    )


def test_text_signal_lift_is_relative_to_author_baseline(query):
    history = [post("a", None), post("a", None, (1, 1, 1), "@x []")]
    history += [post("b", None, (9, 0, 0), "@"), post(None, None, (50, 0, 0), "@")]
    predicate = "signal_name IN ('mention', 'bracket_emoji')"
    assert query(
        "engagement_by_text_signal", predicate, labeled_posts=history
    ) == approx_rows(
        [
            ("bracket_emoji", False, 3, 4, 2 / 3, 1.0),
            ("mention", False, 1, 0, 0, 0.5),
            ("mention", True, 2, 6, 1, math.sqrt(2)),
        ]
    )


def test_ngram_lift_requires_twenty_posts_and_counts_each_post_once(query):
    history = [post("a", None, (3, 0, 0), "abab"), post("a", None)] * 19
    history += [post("b", None, content="ab"), post(None, None, content="ba")]
    actual = query("ngram_engagement_lift", labeled_posts=history)
    assert actual == approx_rows([("ab", 20, 2, 2 ** (19 / 20))])


def test_hash_collision_ties_resolve_to_first_ngram(query):
    candidates = (
        "z" + "".join(pair)
        for pair in product(map(chr, range(0x4E00, 0x5200)), repeat=2)
    )
    colliding_ngram = next(gram for gram in candidates if 30 + md5_bucket(gram) == AB)
    history = [
        post("a", None, content=text)
        for text in ("abc ab", colliding_ngram, colliding_ngram)
    ]
    weights = [("like", index, 0.5) for index in (29, 30, AB, ABC)]
    assert query(
        "explain_model_buckets", labeled_posts=history, model_weights=weights
    ) == [
        ("like", 30, 0.5, 0, 0, None, 0),
        ("like", AB, 0.5, 2, 4, "ab", 2),
        ("like", ABC, 0.5, 1, 1, "abc", 1),
    ]


def test_linear_model_sums_intercept_numeric_and_normalized_text_terms(query):
    weights = [
        ("forward", -1, math.log(4)),
        ("comment", ABC, math.sqrt(3) * math.log(8)),
    ]
    weights += [
        ("like", 5, 10.0),
        ("like", 17, -1.0),
    ]  # 5: text length; 17: author post count.
    assert query(
        "apply_linear_model",
        labeled_posts=[
            post("a", "06-01"),
            post("a", "06-30 23:59"),
            post("a", "07-01"),
        ],
        unlabeled_posts=[new_post("a", "m1", content="abc"), new_post("a", "m2")],
        model_weights=weights,
    ) == approx_rows(
        [
            ("a", "m1", math.log(4), math.log(8), 28, 3, 7, 50_000),
            ("a", "m2", math.log(4), 0, -2, 3, 0, 0),
        ]
    )


# The fit fold ends at noon on June 30, so only the later of author a's two posts is recent.
# The quantile prediction for a (22, 16, 20) is therefore correct, with weight 59, and the
# mean prediction for b (40, 0, 0) is correct, with weight 41.
HOLD_OUT = [
    post("b", "03-01", (40, 0, 0)),
    post("a", "05-31 11:59"),
    post("a", "05-31 12:00", (20, 20, 20)),
    post("z", "06-30 12:00"),
    post("a", "07-01", (22, 16, 20)),
    post("b", "07-02", (40, 0, 0)),
    post("c", "07-03"),
    post(None, "07-03"),
]


def test_mean_scores_best_for_lapsed_authors_and_quantile_for_active(query):
    assert query("score_by_author_history", labeled_posts=HOLD_OUT) == [
        ("mean", "active", 1, 0, 0),
        ("mean", "lapsed", 1, 1, 1),
        ("mean", "unseen", 2, 2, 1),
        ("quantile", "active", 1, 1, 1),
        ("quantile", "lapsed", 1, 0, 0),
        ("quantile", "unseen", 2, 2, 1),
    ]


def test_per_author_selection_prefers_quantile_on_tie(query):
    assert query("select_candidate_per_author", labeled_posts=HOLD_OUT) == [
        ("a", 59, 0, 59, "quantile"),
        ("b", 41, 41, 0, "mean"),
        ("c", 1, 1, 1, "quantile"),
    ]


def test_monthly_backtest_skips_first_and_empty_months(query):
    assert query("backtest_monthly", labeled_posts=HOLD_OUT) == [
        (date(2015, 5, 1), "mean", 2, 1, 1 / 62, False),
        (date(2015, 5, 1), "quantile", 2, 1, 1 / 62, True),
        (date(2015, 6, 1), "mean", 1, 1, 1, False),
        (date(2015, 6, 1), "quantile", 1, 1, 1, True),
        (date(2015, 7, 1), "mean", 4, 3, 43 / 102, False),
        (date(2015, 7, 1), "quantile", 4, 3, 61 / 102, True),
    ]


def test_daily_backtest_lookback_spans_37_to_8_days_prior(query):
    boundary_times = {
        "a": "06-02 23:59",
        "b": "06-03",
        "c": "07-02 23:59",
        "d": "07-03",
    }
    history = [post(uid, time, (10, 10, 10)) for uid, time in boundary_times.items()]
    history += [post(uid, "07-10 12:00", (11, 8, 10)) for uid in boundary_times]
    assert query("backtest_daily_refresh", labeled_posts=history) == [
        (date(2015, 7, 2), 1, 1, 0, 0),
        (date(2015, 7, 3), 1, 1, 0, 0),
        (date(2015, 7, 10), 4, 2, 2, 0.5),
    ]


def test_tied_windows_rank_by_quantile_level_then_length(query):
    levels = 40, 50, 58, 65, 75
    ranked = [(level, 30, 3, 61 / 102) for level in levels]
    ranked += [
        (level, days, 2, 2 / 102) for level in levels for days in (7, 14, 60, 90)
    ]
    expected = sorted((*row, rank) for rank, row in enumerate(ranked, start=1))
    assert query("tune_quantile_window", labeled_posts=HOLD_OUT) == expected


def test_lowest_passing_scale_factors_rank_first(query):
    # Predicting (14, 14, 18) has error 8/54 + 2/84 + 2/100 = 0.19; with 16 likes it would be 0.21.
    assert query("tune_scale_factors", "place IN (1, 343)", labeled_posts=HOLD_OUT) == [
        (70, 70, 90, 3, 61 / 102, 1),
        (130, 130, 130, 2, 2 / 102, 343),
    ]


def forecast(forecaster, uid, mid, predictions):
    return forecaster, uid, mid, at("07-01"), *predictions


# The post weights are 1, 1, 101 and 6. Per-post precisions are exactly 0.8, 0.8, 1 and 0.75 for
# forecaster x, and 1, 1 and 0.6 for forecaster y.
CONTEST = {
    "labeled_posts": [
        *[post("a", None, mid="m1")] * 2,
        post("a", None, (95, 5, 0), mid="m2"),
        post("b", None, (5, 0, 0), mid="m3"),
    ],
    "outside_forecasts": [
        *[forecast("x", "a", "m1", (2, 0, 0))] * 2,
        forecast("x", "a", "m2", (95, 5, 0)),
        forecast("x", "b", "m3", (0, 0, 0)),
        forecast("y", "a", "m1", (0, 0, 0)),
        forecast("y", "a", "m2", (15, 5, 0)),
        forecast("y", "a", "unknown", (0, 0, 0)),
    ],
}


def test_precision_at_threshold_neither_passes_nor_is_penalized(query):
    rows = query("score_metric_variants", "forecaster = 'x'", **CONTEST)
    scores_by_variant = {row[1:4]: row[4:] for row in rows}
    assert len(scores_by_variant) == 18
    assert scores_by_variant["absolute", 80, 100] == (4, 1, 101 / 109, 95 / 109)
    assert scores_by_variant["signed", 80, 100] == (4, 2, 107 / 109, 107 / 109)
    assert scores_by_variant["absolute", 70, 20] == (4, 4, 1, 1)
    assert scores_by_variant["absolute", 90, 20] == (4, 1, 21 / 29, 13 / 29)


def test_engagement_band_upper_bounds_are_inclusive(query):
    assert query("score_by_engagement_band", **CONTEST) == [
        ("x", "0", 2, 0, 2, 0, 2 / 109),
        ("x", "1-5", 1, 0, 6, 0, 6 / 109),
        ("x", "51-100", 1, 1, 101, 101, 0),
        ("y", "0", 2, 2, 2, 2, 0),
        ("y", "51-100", 1, 0, 101, 0, 101 / 103),
    ]


def test_predictions_are_binned_by_powers_of_two(query):
    assert query("forecast_calibration", "target_name = 'forward'", **CONTEST) == [
        ("x", "forward", 0, 1, 0, 5, 5, 5, 0.5),
        ("x", "forward", 2, 2, 2, 0, 0, 2, 0.4),
        ("x", "forward", 64, 1, 95, 95, 95, 0, 0),
        ("y", "forward", 0, 2, 0, 0, 0, 0, 0),
        ("y", "forward", 8, 1, 15, 95, 95, 80, 0.8),
    ]


def test_head_to_head_compares_only_shared_posts(query):
    assert query("forecaster_head_to_head", **CONTEST) == [("x", "y", 3, 0, 101, 2, 0)]


def test_blend_tuning_flags_smallest_optimal_weight(query):
    # At 25% the first post's blended prediction of 1.5 still rounds to 2; at 50% the second post's
    # precision equals the threshold.
    scores = [(1, 101 / 103)] * 6 + [(3, 1)] * 4 + [(2, 2 / 103)] * 11
    assert query("tune_blend_weight", **CONTEST) == [
        ("x", "y", 5 * step, 3, *score, step == 6) for step, score in enumerate(scores)
    ]


def test_costliest_authors_truncates_ties_at_limit(query):
    authors = sorted(first + second for first in "Aa" for second in ascii_letters)
    history = [
        *(post(uid, None, (5, 0, 0)) for uid in authors),
        post("az", None, mid="n"),
    ]
    forecasts = [*(forecast("x", uid, "m", (0, 0, 0)) for uid in authors)]
    forecasts += [forecast("x", "az", "n", (9, 0, 0))]
    assert query(
        "costliest_authors", labeled_posts=history, outside_forecasts=forecasts
    ) == [
        ("x", 1, "az", 2, 2, 7, 1, 1),
        *(
            ("x", rank, uid, 1, 1, 6, 0, 1)
            for rank, uid in enumerate(authors[:99], start=2)
        ),
    ]


SUBMISSION_LINES = [
    ("r1", "a", 9, "u\tm1\t9,9,9"),
    ("r1", "b", 1, "u\tm1\t1,2,3"),
    ("r1", "b", 2, "u\tm2\t0,0,7"),
    ("r2", "a", 1, "u\tm1\t2,3,3"),
    ("r2", "a", 2, "u\tm2\t1,1"),
    ("r2", "a", 3, "u\tm3\t1,1,1"),
    ("r3", "a", 1, "u m1 1,1,1"),
]


def test_submission_comparison_uses_last_valid_line_per_post(query):
    actual = query("compare_submissions", submission_lines=SUBMISSION_LINES)
    assert actual == [("r1", "r2", 1, 1, 1, 1, 1, 1, 0)]


def test_merged_submissions_round_half_to_even(query):
    unlabeled = [new_post("u", mid) for mid in ("m1", "m1", "m2", "m4", None)]
    assert query(
        "merge_submissions",
        submission_lines=SUBMISSION_LINES,
        unlabeled_posts=unlabeled,
    ) == [
        ("u", "m1", 2, 2, 2, 3),
        ("u", "m2", 1, 0, 0, 7),
        ("u", "m4", 0, 0, 0, 0),
    ]
