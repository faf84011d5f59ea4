"""Tests for ingesting and exporting text files on disk. All malformed lines are synthetic."""

import csv
import gzip
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ripplecast.functions.fields import MISSING_MARKERS
from ripplecast.operators.submissions import check_submissions, get_latest_predictions
from ripplecast.schema import LABELED_COLUMNS, POST_KEY, PREDICTIONS
from ripplecast.sources.ingest import (
    RejectedRecordsError,
    load_labeled_files,
    load_unlabeled_files,
    preview_deliveries,
)
from ripplecast.sources.lines import read_deliveries, read_lines
from ripplecast.sources.positions import find_head, limit_per_group
from ripplecast.sources.results import publish_results, read_submissions
from ripplecast.sources.shards import export_shards
from ripplecast.sources.tables import TABLE_SCHEMAS, table_path
from ripplecast.sources.versions import VersionedFolder
from ripplecast.storage import create_local_df
from tests.awkward import PHRASES
from tests.rows import row_multiset, collect_dicts, forecasts, unlabeled

VALID_LINE = "u\tm\t20150601\t1\t2\t3\ttext"


def _write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode())
    return str(path)


def test_text_files_and_equivalent_line_table_load_identically(
    spark, awkward_tables, awkward_dir, tmp_path
):
    lines_by_path = defaultdict(list)
    for line in awkward_tables["labeled_lines"]:
        lines_by_path[tmp_path / "in" / line["folder"] / line["file_name"]].append(
            line["line_text"]
        )
    for path, lines in lines_by_path.items():
        _write_lines(path, *lines)
    from_files = load_labeled_files(spark, f"{tmp_path}/in/*", f"{tmp_path}/a")
    line_table = table_path(awkward_dir, "labeled_lines")
    from_table = load_labeled_files(spark, line_table, f"{tmp_path}/b")
    for actual, expected in [
        (from_files.posts, from_table.posts),
        (from_files.quarantine, from_table.quarantine),
    ]:
        assert row_multiset(actual.drop("folder")) == row_multiset(
            expected.drop("folder")
        )


@pytest.mark.parametrize(
    ("present", "read"),
    [
        (["labeled.txt", "labeled.txt.partaa", "labeled.partaa"], ["labeled.txt"]),
        (
            ["labeled.txt.partaa", "labeled.partaa", "labeled.txt.bak"],
            ["labeled.txt.partaa"],
        ),
        (
            ["labeled.partab", "labeled.partaa", "Labeled.txt"],
            ["labeled.partaa", "labeled.partab"],
        ),
    ],
)
def test_unsharded_file_takes_precedence_over_shards(spark, tmp_path, present, read):
    folder = tmp_path / "odd [name] 50%+"
    for name in present:
        _write_lines(folder / name, VALID_LINE)
    lines = row_multiset(read_deliveries(spark, f"{tmp_path}/*"), "folder", "file_name")
    assert sorted(lines.elements()) == [(f"file:{folder}", name) for name in read]


def test_read_deliveries_raises_when_no_labeled_file_exists(
    spark, awkward_dir, tmp_path
):
    _write_lines(tmp_path / "labeled.txt.bak", VALID_LINE)
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_deliveries(spark, table_path(awkward_dir, "labeled_lines"), "other.txt")


def test_line_numbers_are_contiguous_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    lines = ["" if line_no % 7 == 0 else f"行 {line_no}" for line_no in range(1, 3001)]
    _write_lines(tmp_path / "plain.txt", *lines)
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))
    expected = Counter(
        (name, line_no, line)
        for name in ("plain.txt", "packed.txt.gz")
        for line_no, line in enumerate(lines, start=1)
    )
    assert row_multiset(read_lines(spark, str(tmp_path)).drop("folder")) == expected


def test_rejected_lines_are_quarantined_with_position_and_reason(spark, tmp_path):
    bad_lines = {
        VALID_LINE + "\textra": "long",
        VALID_LINE.replace("\t3\t", "\t\t"): "bad_count",
        VALID_LINE.replace("0601", "0631"): "bad_time",
    }
    _write_lines(tmp_path / "labeled.txt", VALID_LINE, "", *bad_lines, VALID_LINE)
    result = load_labeled_files(spark, str(tmp_path), f"{tmp_path}/out")
    assert set(row_multiset(result.posts, "line_no")) == {(1,), (6,)}
    assert set(
        row_multiset(result.quarantine, "file_name", "line_no", "line_text", "reason")
    ) == {
        ("labeled.txt", line_no, *entry)
        for line_no, entry in enumerate(bad_lines.items(), start=3)
    }


def test_failed_strict_load_preserves_previous_version(spark, tmp_path):
    output = VersionedFolder(spark, f"{tmp_path}/out")
    valid_path = _write_lines(tmp_path / "good", "u\tm\t20150801", "")
    invalid_path = _write_lines(tmp_path / "bad", "u\tm")
    assert (
        load_unlabeled_files(spark, valid_path, output.root, strict=True)
        .posts.first()
        .content
        == ""
    )
    previous_version = output.current()
    with pytest.raises(RejectedRecordsError, match="1 rejected"):
        load_unlabeled_files(spark, invalid_path, output.root, strict=True)
    assert output.current() == previous_version


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_files_round_trip_through_csv_writer(
    spark, tmp_path, configure, quoting
):
    configure("spark.sql.files.maxPartitionBytes", 16_384)
    contents = [*PHRASES, 'a "b" c', '""', "".join(PHRASES) * 300, '"' * 20_000]
    with open(tmp_path / "labeled.txt", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, delimiter="\t", quoting=quoting)
        writer.writerows(
            ["u", i, "20150601", 1, 2, 3, text] for i, text in enumerate(contents)
        )
        file.write(f'u\topen\t20150601\t1\t2\t3\t"never closed\n{VALID_LINE}\n')
    result = load_labeled_files(spark, str(tmp_path), f"{tmp_path}/out", quoted=True)
    assert result.posts.columns == ["folder", "file_name", "line_no", *LABELED_COLUMNS]
    assert [
        post.content for post in result.posts.orderBy("line_no").collect()
    ] == contents
    assert list(row_multiset(result.quarantine, "file_name", "reason")) == [
        ("labeled.txt", "unclosed_quote")
    ]


@pytest.mark.parametrize("limit", [0, 4, 2500, 10**6])
@pytest.mark.parametrize("per", [(), ("folder",)])
def test_limit_selects_posts_in_file_order(spark, limit, per):
    posts = spark.range(12_000).selectExpr(
        "string(id % 2) AS folder",
        "string(id % 3) AS file_name",
        "id * 7 + 1 AS line_no",
    )
    groups = defaultdict(list)
    for post in sorted(row_multiset(posts)):
        groups[post[: len(per)]].append(post)
    expected = Counter(
        (*post, rank)
        for group in groups.values()
        for rank, post in enumerate(group[:limit], 1)
    )
    assert row_multiset(limit_per_group(posts.repartition(5), limit, per)) == expected
    if not per:
        head = find_head(posts.repartition(5), limit)
        assert head.size == expected.total()
        assert row_multiset(posts.filter(head.within)) == Counter(
            row[:3] for row in expected
        )


@pytest.mark.parametrize(
    ("max_posts", "last_line"), [(0, 0), (1, 1), (2, 31), (3, 32), (9, 33)]
)
def test_load_stops_at_max_posts(spark, tmp_path, max_posts, last_line):
    _write_lines(
        tmp_path / "labeled.txt",
        VALID_LINE,
        *["bad"] * 29,
        VALID_LINE,
        VALID_LINE,
        "bad",
    )
    result = load_labeled_files(
        spark, str(tmp_path), f"{tmp_path}/out", max_posts=max_posts
    )
    assert result.posts.count() == min(max_posts, 3)
    processed = row_multiset(result.posts, "line_no") + row_multiset(
        result.quarantine, "line_no"
    )
    assert processed == Counter((line_no,) for line_no in range(1, last_line + 1))


def test_load_skips_remaining_files_after_max_posts(spark, tmp_path):
    _write_lines(tmp_path / "labeled.partaa", VALID_LINE, "bad")
    _write_lines(tmp_path / "labeled.partab", VALID_LINE, VALID_LINE)
    _write_lines(tmp_path / "labeled.partac.gz", "not gzip, so reading it would fail")
    for max_posts in (2, 3):
        result = load_labeled_files(
            spark, str(tmp_path), f"{tmp_path}/out", max_posts=max_posts
        )
        assert result.posts.count() == max_posts


def test_preview_scans_further_only_when_too_few_lines_are_valid(spark):
    texts = {
        "clean": [VALID_LINE] * 50,
        "dirty": ["bad"] * 30 + [VALID_LINE] * 3,
        "no": ["bad"] * 4,
    }
    rows = [
        (name, "f", *line)
        for name, lines in texts.items()
        for line in enumerate(lines, start=1)
    ]
    preview = preview_deliveries(
        create_local_df(spark, rows, TABLE_SCHEMAS["labeled_lines"]), 2
    )
    expected = [("clean", 1, 1), ("clean", 2, 2), ("dirty", 1, 31), ("dirty", 2, 32)]
    assert row_multiset(preview, "folder", "post_no", "line_no") == Counter(expected)


def test_file_path_loads_file_or_shards_with_custom_time_formats(spark, tmp_path):
    def load_post_times():
        formats = ["yyyy-MM-dd", "dd.MM.yyyy, HH:mm"]
        result = load_labeled_files(
            spark, path, f"{tmp_path}/out", time_formats=formats
        )
        return [
            str(post.post_time) for post in result.posts.orderBy("line_no").collect()
        ]

    path = f"{tmp_path}/train.txt"
    times = ["2015-07-01", "08.03.2015, 02:30", "2015-02-30", "2015"]
    _write_lines(tmp_path / "train.txt.part1", VALID_LINE)
    assert load_post_times() == ["2015-06-01 00:00:00"]
    _write_lines(
        tmp_path / "train.txt",
        *(VALID_LINE.replace("20150601", time) for time in times),
    )
    assert load_post_times() == ["2015-07-01 00:00:00", "2015-03-08 02:30:00"]


def test_shard_export_round_trips_limits_size_and_overwrites(
    spark, awkward_posts, tmp_path
):
    def round_trip(posts, max_bytes):
        path = export_shards(
            posts, str(tmp_path), "h.txt", "yyyy/MM/dd HH:mm:ss", max_bytes
        )
        read_options = {
            "strict": True,
            "quoted": True,
            "time_formats": ["yyyy/MM/dd HH:mm:ss"],
        }
        return load_labeled_files(spark, path, f"{tmp_path}/out", **read_options).posts

    def null_if_missing(value):
        return None if value in MISSING_MARKERS else value

    edge_cases = [
        ("\N{BYTE ORDER MARK}u", " m\t", datetime.min, 1, 2, 3, '\r\n"\\\r'),
        ("NA", "", datetime.max, 1, 2, 3, "x" * 9000),
    ]
    posts = awkward_posts.union(
        create_local_df(spark, edge_cases, TABLE_SCHEMAS["labeled_posts"])
    )
    loaded = round_trip(posts, 8000)
    assert Counter(
        tuple(row.values()) for row in collect_dicts(loaded.select(LABELED_COLUMNS))
    ) == Counter(
        (
            null_if_missing(uid),
            null_if_missing(mid),
            time.replace(microsecond=0),
            *counts,
            null_if_missing(content) or "",
        )
        for uid, mid, time, *counts, content in map(dict.values, collect_dicts(posts))
        if time
    )
    row_counts = row_multiset(loaded, "file_name")
    sizes = {
        path.name: path.stat().st_size for path in tmp_path.glob("shards/h.txt.part*")
    }
    assert len(sizes) > 3 and all(
        sizes[name] <= 8000 or row_counts[name,] == 1 for name in sizes
    )
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine")
    assert row_multiset(quarantine) == row_multiset(posts.filter("post_time IS NULL"))
    assert round_trip(posts.limit(0), 8000).count() == 0


def test_result_files_round_trip(spark, tmp_path):
    predicted = forecasts(
        spark, ("x", '甲 "a"', "m,1", (1, 0, 30)), ("x", "b", "n", (0, 0, 0))
    )
    lines = read_submissions(spark, {"mine": publish_results(predicted, str(tmp_path))})
    columns = [*POST_KEY, *PREDICTIONS]
    assert row_multiset(get_latest_predictions(lines), *columns) == row_multiset(
        predicted, *columns
    )
    assert check_submissions(lines, predicted).summary.first().is_valid


def test_check_submissions_reports_each_problem_with_reason(spark, tmp_path):
    entries = [
        ("a", "1,1,1"),
        ("a", "01,1,1"),
        ("b", "1,1,1"),
        ("b", "2,1,1"),
        ("c", "1,1"),
    ]
    entries += [("d", "0,0,0"), ("z", "0,0,0")]
    path = _write_lines(
        tmp_path / "result", *[f"u\t{mid}\t{counts}" for mid, counts in entries]
    )
    posts = unlabeled(spark, *[("u", mid) for mid in "abcd"], (None, "e"))
    problems = check_submissions(read_submissions(spark, {"run": path}), posts).problems
    assert row_multiset(problems, "reason", "mid", "line_no") == Counter(
        [
            *[("repeated", "a", 1), ("repeated", "a", 2)],
            *[("conflicting", "b", 3), ("conflicting", "b", 4)],
            *[("malformed", None, 5), ("missing", "c", None), ("unknown", "z", 7)],
        ]
    )
