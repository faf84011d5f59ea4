"""End-to-end forecast tests: model selection, outputs, reruns and interrupted runs."""

import json
from pathlib import Path

import pytest

from ripplecast import forecast
from ripplecast.__main__ import main
from ripplecast.forecast import (
    RunOptions,
    read_latest_report,
    run_forecast,
    run_forecast_from_files,
)
from ripplecast.operators.folds import EmptyFoldError, publish_folds
from ripplecast.sources.ingest import RejectedRecordsError
from ripplecast.sources.outputs import replace_outputs
from ripplecast.sources.versions import VersionedFolder
from ripplecast.storage import Storage
from tests.awkward import INT32_MAX
from tests.golden import CUTOFF, HISTORY
from tests.rows import labeled, read_result_lines, unlabeled

NEW_POSTS = [("d", "n1"), ("a", "n2"), ("c", "n3"), ("b", "n4"), (None, "n5")]
EXPECTED_LINES = [
    "d\tn1\t6,2,2",
    "a\tn2\t9,2,3",
    "c\tn3\t66,28,30",
    "b\tn4\t0,0,0",
    "\tn5\t0,0,0",
]


@pytest.fixture
def run(spark, tmp_path):
    def _run(history=HISTORY, new_posts=NEW_POSTS, cutoff=CUTOFF, **options):
        tables = labeled(spark, *history), unlabeled(spark, *new_posts)
        return run_forecast(*tables, str(tmp_path), cutoff, RunOptions(**options))

    return _run


@pytest.fixture
def files(tmp_path):
    """Write two history shards and a file of new posts; return the input and output paths."""
    lines = [
        "\t".join(map(str, [*fields, *counts, "text"])) + "\n"
        for *fields, counts in HISTORY
    ]
    labeled_dir = tmp_path / "delivery"
    labeled_dir.mkdir()
    (labeled_dir / "labeled.partaa").write_text("".join(lines[:5]))
    (labeled_dir / "labeled.partab").write_text(
        "".join(["a line made up to be broken\n", *lines[5:]])
    )
    new_lines = [f"{uid or 'NA'}\t{mid}\t20150801\ttext\n" for uid, mid in NEW_POSTS]
    (tmp_path / "new.txt").write_text("".join(new_lines))
    return [str(labeled_dir), str(tmp_path / "new.txt"), str(tmp_path / "output")]


def test_selected_quantile_model_is_refit_on_both_folds(run):
    result = run()
    report = json.loads(Path(result.report_path).read_text())
    assert sorted(read_result_lines(report.pop("submission_path"))) == sorted(
        EXPECTED_LINES
    )
    assert report.pop("notes")
    assert report == {
        "train_rows": 7,
        "validation_rows": 5,
        "predict_rows": 5,
        "capped_predictions": 0,
        "validation_start": CUTOFF,
        "selected_model": "quantile",
        "indicator_precision": 117 / 133,
        "indicator_passed_posts": 4,
        "math_sign_precision": 101 / 133,
        "math_sign_passed_posts": 4,
        "candidate_metrics": {
            "mean": {
                "indicator_precision": 116 / 133,
                "math_sign_precision": 100 / 133,
            },
            "quantile": {
                "indicator_precision": 117 / 133,
                "math_sign_precision": 101 / 133,
            },
        },
    }


def test_selected_mean_model_is_not_refit(run):
    history = [
        ("lapsed", "m1", "2015-02-01", (40, 10, 10)),
        ("other", "m2", "2015-06-30", (0, 0, 0)),
        ("lapsed", "m3", "2015-07-02", (44, 10, 10)),
    ]
    report = run(history, [("lapsed", "n")]).report
    assert report["selected_model"] == "mean"
    assert read_result_lines(report["submission_path"]) == ["lapsed\tn\t40,10,10"]


@pytest.mark.parametrize(
    ("text_model", "winner"), [(False, "quantile"), (True, "blend")]
)
def test_tie_selects_last_candidate(run, text_model, winner):
    zero_count_posts = [
        ("a", "m1", "2015-06-01", (0, 0, 0)),
        ("a", "m2", "2015-07-02", (0, 0, 0)),
    ]
    report = run(zero_count_posts, text_model=text_model).report
    assert report["selected_model"] == list(report["candidate_metrics"])[-1] == winner


@pytest.mark.parametrize("cutoff", ["2015-02-01", "2015-08-01"])
def test_empty_fold_raises_and_publishes_nothing(spark, run, tmp_path, cutoff):
    with pytest.raises(EmptyFoldError):
        run(cutoff=cutoff)
    with pytest.raises(EmptyFoldError):
        publish_folds(labeled(spark, *HISTORY), str(tmp_path), cutoff)
    assert VersionedFolder(spark, str(tmp_path)).latest() is None
    assert not (tmp_path / "result").exists()


def test_prediction_overflow_is_reported_or_raises_in_strict_mode(run):
    history = [
        ("a", "m", time, (INT32_MAX, 0, 0)) for time in ("2015-06-30", "2015-07-02")
    ]
    assert run(history).report["capped_predictions"] == 1
    with pytest.raises(OverflowError, match="1 predictions"):
        run(history, strict=True)


def test_fold_partitions_can_be_read_independently(spark, tmp_path):
    publish_folds(labeled(spark, *HISTORY, ("a", "m", None, (0, 0, 0))), str(tmp_path))
    folds_dir = VersionedFolder(spark, str(tmp_path)).current().path
    row_counts = [
        spark.read.parquet(f"{folds_dir}/fold={fold}").count()
        for fold in ("fit", "validation")
    ]
    assert row_counts == [7, 5]


def test_interrupted_run_keeps_old_outputs_and_rerun_replaces_them(
    spark, run, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    first_report = run().report
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast, "write_report", interrupt)
        run(new_posts=NEW_POSTS[:2])
    assert read_latest_report(spark, str(tmp_path)) == first_report

    run(new_posts=NEW_POSTS[:1])
    report = read_latest_report(spark, str(tmp_path))
    assert (report["predict_rows"], read_result_lines(report["submission_path"])) == (
        1,
        EXPECTED_LINES[:1],
    )
    assert (
        report["submission_path"]
        == first_report["submission_path"]
        == f"{tmp_path}/result"
    )


@pytest.mark.parametrize("renames", range(4))
def test_failure_between_renames_never_mixes_old_and_new_outputs(
    spark, tmp_path, monkeypatch, renames
):
    def publish(text):
        with replace_outputs(spark, str(tmp_path), ["result", "report"]) as staging_dir:
            Path(staging_dir).mkdir(parents=True)
            for name in ("result", "report"):
                Path(staging_dir, name).write_text(text)

    def read_outputs():
        return {path.name: path.read_text() for path in tmp_path.glob("re*")}

    publish("old")
    allowed_renames = iter([Storage.rename] * renames)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(
            Storage, "rename", lambda *args: next(allowed_renames, None)(*args)
        )
        publish("stopped")
    expected_states = [
        {"result": "old", "report": "old"},
        {"result": "old"},
        {},
        {"result": "stopped"},
    ]
    assert read_outputs() == expected_states[renames]
    publish("new")
    assert read_outputs() == {"result": "new", "report": "new"}


@pytest.mark.parametrize("single_file", [False, True])
def test_run_from_files_preserves_line_order(spark, files, configure, single_file):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    result = run_forecast_from_files(
        spark, *files, CUTOFF, RunOptions(single_file=single_file)
    )
    submission_dir = Path(result.report["submission_path"])
    assert read_result_lines(submission_dir) == EXPECTED_LINES
    assert result.report["predict_rows"] == len(EXPECTED_LINES)
    assert (len(list(submission_dir.glob("part-*"))) == 1) == single_file


def test_quoted_mode_parses_multiline_content(spark, files):
    unlabeled_path = Path(files[1])
    unlabeled_path.write_text(
        unlabeled_path.read_text().replace("text", '"see\nx\ty\t20150801\tz"')
    )
    result = run_forecast_from_files(spark, *files, CUTOFF, quoted=True)
    assert read_result_lines(result.report["submission_path"]) == EXPECTED_LINES


def test_strict_mode_raises_on_malformed_line(spark, files):
    with pytest.raises(RejectedRecordsError):
        run_forecast_from_files(spark, *files, CUTOFF, strict=True)


def test_row_limits_count_valid_lines_across_shards_before_split(spark, files):
    options = RunOptions(max_labeled_rows=8, max_unlabeled_rows=2)
    report = run_forecast_from_files(spark, *files, CUTOFF, options).report
    assert (report["train_rows"], report["validation_rows"]) == (7, 1)
    assert [
        line.split("\t")[1] for line in read_result_lines(report["submission_path"])
    ] == ["n1", "n2"]
    with pytest.raises(EmptyFoldError):
        run_forecast_from_files(spark, *files, CUTOFF, RunOptions(max_labeled_rows=7))


def test_cli_prints_report(spark, files, capsys):
    main(["forecast", *files, "--cutoff", CUTOFF])
    assert (
        read_result_lines(json.loads(capsys.readouterr().out)["submission_path"])
        == EXPECTED_LINES
    )


def test_cli_lists_queries_and_writes_query_results(
    spark, awkward_dir, tmp_path, capsys
):
    main(["list"])
    assert "time_split" in capsys.readouterr().out
    main(["query", "time_split", awkward_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
