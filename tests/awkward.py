"""Small test tables covering the edge cases that the jobs must handle.

All IDs, texts and malformed lines are synthetic.
"""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ripplecast.schema import (
    COUNTS,
    LABELED_COLUMNS,
    PREDICTIONS,
    TARGETS,
    UNLABELED_COLUMNS,
)
from ripplecast.sources.tables import TABLE_SCHEMAS, table_path
from tests.brute_force import grams, md5_bucket

INT32_MAX = 2**31 - 1

# The last two sort differently by code point and by UTF-16 code unit.
AUTHORS = [*(f"u{i}" for i in range(30)), "", " u1", "U1", "NA", "～", "😀"]
FORECASTERS = ["team_a", "team_b", "～", "😀"]
PHRASES = [
    *[
        "http://t.cn/x",
        "https://a.b",
        "HTTP://",
        "@甲",
        "a@b.c",
        "#话题#",
        "[哈哈]",
        "[]",
        "[[a]",
    ],
    *[
        "[a\nb]",
        "[",
        "]",
        "!！",
        "?？",
        "sh600",
        "cash100",
        "SZ1",
        "sz２",
        "股票",
        "理财",
        "红包",
    ],
    *["1２٣", "𝟘", "²", "😀", "é", "  ", "　　", "\t", "\r\n", "\x85\xa0", "\x1c\x1f"],
    *[" ", "\x00", '"', "\\", "aaaa", "今天天气很好", "转发微博", "转发微博"],
]
# Includes the window start, the cutoff, and a time that falls in a DST gap in some time zones.
EDGE_TIMES = [
    datetime(2015, 3, 8, 2, 30),
    datetime(2015, 5, 31, 23, 59, 59, 999998),
    datetime(2015, 5, 31, 23, 59, 59, 999999),
    datetime(2015, 6, 23),
    datetime(2015, 6, 30, 23, 59, 59, 999999),
    datetime(2015, 7, 1),
    None,
]
EDGE_TIME_STRINGS = [
    *[
        "20150630",
        "20150701",
        "20150229",
        "2015-02-30 00:00:00",
        "2015-06-01 24:00:00",
        "",
    ],
    *[
        "2015-06-30 23:59:60",
        "2015-6-1 1:2:3",
        "2015-06-01",
        "2015-06-01T00:00:00",
        " 20150601",
    ],
    *[
        "２０１５０６０１",
        "2015-06-01 00:00:00.5",
        "00000101",
        "2015-03-08 02:30:00",
        "20150601\x85",
    ],
]
EDGE_COUNT_STRINGS = [
    "",
    "x",
    "1.5",
    "-1",
    "+1",
    " 1",
    "1 ",
    "1e1",
    "３",
    "NA",
    "0" * 30 + "7",
    "1 ",
]
EDGE_COUNT_STRINGS += [str(INT32_MAX), str(INT32_MAX + 1)]
EDGE_TEXTS = ["", "NA", "#N/A N/A", "na", "NULL ", '"', '"a', "-1.#QNAN"]
FILE_LAYOUTS = {
    "whole": ["labeled.txt", "labeled.txt.partaa", "labeled.partaa", "labeled.txt.bak"],
    "shards": ["labeled.txt.partab", "labeled.txt.partaa", "labeled.partaa"],
    "short names": ["labeled.partaa", "labeled.partAB", "labeled.part", "Labeled.txt"],
    "nothing": ["labeled.txt.bak", "labeledXpartaa"],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every standard table, skewed so one author has a third of the posts."""
    rng = Random(seed)
    labeled = _posts(rng, 700, datetime(2015, 2, 1), days=181)
    unlabeled = _posts(rng, 150, datetime(2015, 8, 1), days=31) + labeled[:5]
    return {
        "labeled_posts": labeled,
        "unlabeled_posts": [
            {name: post[name] for name in UNLABELED_COLUMNS} for post in unlabeled
        ],
        "labeled_lines": [
            {"folder": folder, **line}
            for folder, names in FILE_LAYOUTS.items()
            for name in names
            for line in _make_line_records(name, _lines(rng, labeled, LABELED_COLUMNS))
        ],
        "unlabeled_lines": [
            line
            for name in ("b.txt", "a.txt", "B.txt")
            for line in _make_line_records(
                name, _lines(rng, unlabeled, UNLABELED_COLUMNS)
            )
        ],
        "quoted_files": [
            {"file_name": f"archive{i}", "body": _generate_quoted_text(rng, labeled)}
            for i in range(40)
        ],
        "post_feed": _generate_feed(rng, labeled[:80] + unlabeled[:60]),
        "outside_forecasts": _generate_forecasts(rng, labeled + unlabeled),
        "submission_lines": _generate_submissions(rng, unlabeled),
        "model_weights": _weights(rng),
    }


def write_table(name: str, rows: list[dict], path: Path | str) -> None:
    """Write the rows of a standard table to a single Parquet file."""
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(rows_by_table: dict[str, list[dict]], data_dir: Path) -> str:
    """Write tables to ``data_dir`` in the layout the queries expect and return its path."""
    for name, rows in rows_by_table.items():
        write_table(name, rows, table_path(str(data_dir), name))
    return str(data_dir)


def _posts(rng: Random, num_posts: int, start: datetime, days: int) -> list[dict]:
    posts = []
    for i in range(num_posts):
        uid = "hot" if i % 3 == 0 else rng.choice([*AUTHORS, None, f"once{start}{i}"])
        post_time = start + timedelta(seconds=rng.randrange(days * 86400))
        text = "".join(rng.choices(PHRASES, k=rng.randrange(7)))
        posts.append(
            {
                "uid": uid,
                "mid": rng.choices([f"m{start:%m}{i}", "shared", None], [30, 2, 1])[0],
                "post_time": (
                    rng.choice(EDGE_TIMES) if rng.random() < 0.1 else post_time
                ),
                **dict(zip(COUNTS, _generate_counts(rng, uid))),
                "content": rng.choices([text, None, "好"], [20, 1, 1])[0],
            }
        )
    posts[1]["content"] = "".join(rng.choices(PHRASES, k=3000))
    posts[3].update(dict.fromkeys(COUNTS, INT32_MAX))
    posts += [
        dict(post) for post in rng.choices(posts, k=num_posts // 20) + 20 * [posts[6]]
    ]
    rng.shuffle(posts)
    return posts


def _generate_counts(rng: Random, uid: str | None) -> list[int]:
    scale = 6 if uid == "hot" else 1 + sum(map(ord, uid or "")) % 5 * 4
    return [int(scale * (rng.paretovariate(1.5) - 1)) for _ in COUNTS]


def _make_line_records(file_name: str, lines: list[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def _fields(rng: Random, post: dict, columns: list[str]) -> list[str]:
    """Return a post's fields as strings, occasionally with malformed, missing or extra fields."""
    fields = ["" if post[name] is None else str(post[name]) for name in columns]
    fields[2] = fields[2][:19]
    if rng.random() < 0.35:
        index = rng.randrange(len(columns))
        edge_values = {
            "post_time": EDGE_TIME_STRINGS,
            **dict.fromkeys(COUNTS, EDGE_COUNT_STRINGS),
        }
        fields[index] = rng.choice(edge_values.get(columns[index], EDGE_TEXTS))
    return rng.choices(
        [fields, fields[:-1], fields[:2], [*fields, ""], []], [30, 2, 1, 1, 1]
    )[0]


def _lines(rng: Random, posts: list[dict], columns: list[str]) -> list[str]:
    records = ("\t".join(_fields(rng, post, columns)) for post in rng.sample(posts, 90))
    return [record.replace("\r", "").replace("\n", "") for record in records]


def _generate_quoted_text(rng: Random, posts: list[dict]) -> str:
    def maybe_quote(field: str) -> str:
        quoted = '"' + field.replace('"', '""') + '"'
        return rng.choices([field, quoted, quoted + 'tail"'], [10, 10, 1])[0]

    records = [
        "\t".join(map(maybe_quote, _fields(rng, post, LABELED_COLUMNS)))
        for post in rng.sample(posts, rng.randrange(12))
    ]
    body = "".join(
        record + rng.choice(["\n", "\r", "\r\n", "\n\n"]) for record in records
    )
    return rng.choice(
        [body, body.rstrip("\r\n"), body + 'u\tm\t20150601\t1\t1\t1\t"open""\n']
    )


def _generate_feed(rng: Random, posts: list[dict]) -> list[dict]:
    reports = []
    for feed_id, post in enumerate(rng.choices(posts, k=300)):
        report = {
            **post,
            **dict(zip(COUNTS, _generate_counts(rng, post["uid"]))),
            "feed_id": feed_id,
        }
        report["counted_at"] = datetime(2015, 9, rng.randint(1, 3))
        if rng.random() < 0.2:
            report["post_time"] = rng.choice(EDGE_TIMES)
        reports.append(report)
    reports += rng.choices(reports, k=40)
    rng.shuffle(reports)
    return reports


def _get_non_null_post_keys(posts: list[dict]) -> list[tuple[str, str]]:
    post_keys = {(post["uid"], post["mid"]) for post in posts}
    return sorted(key for key in post_keys if None not in key)


def _generate_forecasts(rng: Random, posts: list[dict]) -> list[dict]:
    forecasts = [
        {
            "forecaster": forecaster,
            "uid": uid,
            "mid": mid,
            "issued_at": datetime(2015, 7, 1),
            **dict(zip(PREDICTIONS, _generate_counts(rng, uid))),
        }
        for uid, mid in [*_get_non_null_post_keys(posts), ("u1", "unknown")]
        for forecaster in FORECASTERS
        if rng.random() < 0.85
    ]
    for forecast in rng.sample(forecasts, 12):
        forecast.update(dict.fromkeys(PREDICTIONS, INT32_MAX))
    forecasts += rng.choices(forecasts, k=100)
    rng.shuffle(forecasts)
    return forecasts


def _generate_submissions(rng: Random, posts: list[dict]) -> list[dict]:
    def make_line(uid: str, mid: str) -> str:
        return f"{uid}\t{mid}\t{','.join(map(str, _generate_counts(rng, uid)))}"

    post_keys = _get_non_null_post_keys(posts)
    malformed = [
        "",
        "u\tm",
        "u\t\t1,1,1",
        "u m 1,1,1",
        "u\tm\t1,1",
        "u\tm\t1,1,1,1",
        "u\tm\t1,-1,1",
    ]
    malformed += [
        "u\tm\t1,1,1 ",
        "u\tm\t1.0,1,1",
        "u\tm\t1234567890,1,1",
        "u\tm\t1,1,1\x85",
    ]
    unmatched = ["u\tm\t1,1,1", "u\tm\t01,001,1", "u\tn\t999999999,0,0"]
    files = {
        ("clean", "all"): [make_line(*key) for key in post_keys],
        ("hopeless", "all"): malformed,
    }
    for file_key in [("messy", "b"), ("messy", "a"), ("other", "😀"), ("other", "～")]:
        files[file_key] = (
            [make_line(*key) for key in rng.choices(post_keys, k=90)]
            + malformed
            + unmatched
        )
    return [
        {"submission": submission, **record}
        for (submission, name), lines in files.items()
        for record in _make_line_records(name, lines)
    ]


def _weights(rng: Random) -> list[dict]:
    buckets = sorted(
        {0, 65535, *(md5_bucket(ngram) for ngram in grams("".join(PHRASES)))}
    )
    scales = {index: 0.05 if index < 17 else 0.001 for index in range(-1, 30)}
    scales.update({30 + bucket: 2.0 for bucket in buckets})
    return [
        {"target_name": target, "feature_index": index, "weight": rng.gauss(0, scale)}
        for target in TARGETS
        for index, scale in scales.items()
        if rng.random() < 0.8
    ]
