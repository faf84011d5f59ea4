"""Tests the quoted TSV regexes against a character-by-character parser on all short inputs."""

from itertools import product
from random import Random

from pyspark.sql.functions import transform, when

from ripplecast.functions.quoting import (
    has_unclosed_quote,
    split_fields,
    split_records,
    unquote,
)
from ripplecast.sources.lines import split_quoted_records, read_lines
from ripplecast.storage import create_local_df
from tests.rows import collect_dicts


def _parse_reference_records(body):
    """Parse records into lists of fields, using None for a field with an unclosed quote."""
    records, fields, state = [], [""], "start"
    for char in body + "\n":
        if state == "inside":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "inside"
        elif char == "\t":
            fields, state = [*fields, ""], "start"
        elif char in "\r\n":
            if (fields, state) != ([""], "start"):
                records.append(fields)
            fields, state = [""], "start"
        else:
            fields[-1] += char
            state = "plain"
    return [*records, [*fields[:-1], None]] if state == "inside" else records


def test_parser_matches_reference_on_all_inputs_up_to_seven_chars(spark):
    bodies = [
        ("".join(chars),)
        for size in range(8)
        for chars in product('"\t\r\na', repeat=size)
    ]

    def parse_fields(record):
        fields = split_fields(record)
        return transform(
            fields, lambda field: when(~has_unclosed_quote(field), unquote(field))
        )

    records = transform(split_records("body"), parse_fields)
    df = create_local_df(spark, bodies, "body string").repartition(4)
    for row in collect_dicts(df.withColumn("records", records)):
        assert row["records"] == _parse_reference_records(row["body"]), repr(
            row["body"]
        )


def test_small_input_splits_match_whole_file_parsing(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2048)
    rng = Random(5)
    # The suffix closes any quote left open by the random text.
    bodies = [(name, "".join(rng.choices('""\t\r\na', k=9000)) + 'a"') for name in "ab"]
    for name, body in bodies:
        (tmp_path / name).write_bytes(body.encode())
    expected = split_quoted_records(
        create_local_df(spark, bodies, "file_name string, body string")
    )
    actual, expected = (
        lines.orderBy("file_name", "line_no").select("file_name", "line_text").collect()
        for lines in (read_lines(spark, str(tmp_path), quoted=True), expected)
    )
    assert actual == expected and len(expected) > 1000
