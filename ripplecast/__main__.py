"""Command-line interface. See ``python -m ripplecast --help``."""

import argparse
import json
from collections.abc import Sequence

from ripplecast.forecast import RunOptions, run_forecast_from_files
from ripplecast.models.sgd import SgdSettings
from ripplecast.plans import all_queries
from ripplecast.session import build_session
from ripplecast.sources.lines import WHOLE_FILE


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="ripplecast", description="Analyze and forecast the engagement of posts."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    forecast_parser = subparsers.add_parser(
        "forecast", help="predict new posts from delivered files"
    )
    forecast_parser.set_defaults(command=_run_forecast_command)
    _add_forecast_arguments(forecast_parser)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on the standard tables"
    )
    query_parser.set_defaults(command=_run_query_command)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("tables", help="folder of the standard Parquet tables")
    query_parser.add_argument(
        "output", nargs="?", help="new Parquet folder; without it, show a few rows"
    )

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )

    args = parser.parse_args(argv)
    args.command(args)


def _add_forecast_arguments(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "labeled", help="file or delivery folder of labeled posts, or a pattern of them"
    )
    add("unlabeled", help="file, folder or pattern of the posts to predict")
    add("output", help="folder for the result, the report and quarantined lines")
    add(
        "--cutoff",
        required=True,
        help="where the validation fold starts, such as 2015-07-01",
    )
    add(
        "--whole-file",
        default=WHOLE_FILE,
        help="name of the labeled file in a delivery",
    )
    add(
        "--strict",
        action="store_true",
        help="fail on a bad line or a prediction beyond an int",
    )
    add(
        "--quoted",
        action="store_true",
        help="fields in quotes may hold tabs and line breaks",
    )
    add(
        "--time-format",
        action="append",
        default=[],
        help="a further format, such as yyyy-MM-dd",
    )
    add(
        "--text-model",
        action="store_true",
        help="also try a blend with the text regressors",
    )
    add(
        "--seed", type=int, default=SgdSettings.seed, help="seed of the text regressors"
    )
    add(
        "--shards",
        type=int,
        default=SgdSettings.shards,
        help="least number of training tasks",
    )
    add("--max-labeled-rows", type=int, help="trial run on the first labeled posts")
    add(
        "--max-unlabeled-rows", type=int, help="trial run on the first posts to predict"
    )
    add("--single-file", action="store_true", help="write the result as one part file")


def _run_forecast_command(args: argparse.Namespace) -> None:
    options = RunOptions(
        text_model=args.text_model,
        training=SgdSettings(seed=args.seed, shards=args.shards),
        max_labeled_rows=args.max_labeled_rows,
        max_unlabeled_rows=args.max_unlabeled_rows,
        single_file=args.single_file,
    )
    run = run_forecast_from_files(
        build_session(args.master),
        args.labeled,
        args.unlabeled,
        args.output,
        args.cutoff,
        options,
        strict=args.strict,
        quoted=args.quoted,
        whole_file=args.whole_file,
        time_formats=args.time_format,
    )
    print(json.dumps(run.report, ensure_ascii=False, indent=2))


def _run_query_command(args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](build_session(args.master), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


if __name__ == "__main__":
    main()
