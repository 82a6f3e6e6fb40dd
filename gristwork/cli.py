"""Command-line interface with one subcommand per job and options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import posixpath
from collections.abc import Mapping, Sequence
from typing import get_args, get_type_hints

from gristwork.catalog import JOBS, Job
from gristwork.session import build_session
from gristwork.sources.outputs import Outputs
from gristwork.sources.tables import CSV_DECIMAL_MARK, CSV_SEPARATOR

PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, write the returned DataFrame as ``result`` in its output directory, and print a preview."""
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job_name = options.pop("job")
    out_dir = options.pop("out_dir")
    data_dir = options["data_dir"]
    if out_dir and posixpath.normpath(out_dir) in map(
        posixpath.normpath, [data_dir, *data_dir.split(",")]
    ):
        parser.error(
            "--out-dir must differ from --data-dir, or outputs could replace the input"
        )
    separator = options.pop("separator")
    decimal_mark = options.pop("decimal_mark")
    spark = build_session(
        options.pop("master"),
        {CSV_SEPARATOR: separator, CSV_DECIMAL_MARK: decimal_mark},
    )
    outputs = Outputs.of(spark, out_dir, job_name)
    common = {
        "out_dir": outputs.folder,
        "separator": separator,
        "decimal_mark": decimal_mark,
    }
    options |= {
        option: common[option]
        for option in inspect.signature(jobs[job_name]).parameters
        if option in common
    }
    try:
        result_df = outputs.write("result", jobs[job_name](spark, **options))
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{job_name}: {error}\n")
    result_df.show(PREVIEW_ROWS)
    print(f"Outputs are in {outputs.folder}")


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gristwork", description="Profile, prepare, model and forecast on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.split("\n\n")[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder with the tables NAME.parquet or NAME.csv; or several, by commas",
        )
        subparser.add_argument(
            "--out-dir",
            help="folder for the outputs (default: a new one under spark.checkpoint.dir)",
        )
        subparser.add_argument(
            "--master",
            help="Spark master (default: that of spark-submit, or else local)",
        )
        subparser.add_argument(
            "--separator",
            default=",",
            help="field separator of CSV input (default: a comma)",
        )
        subparser.add_argument(
            "--decimal-mark",
            default=".",
            help="decimal mark of CSV input (default: a point)",
        )
        _add_job_arguments(subparser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name in ("spark", "data_dir", "out_dir", "separator", "decimal_mark"):
            continue
        option, (arg_type, *_) = f"--{name.replace('_', '-')}", get_args(
            hints[name]
        ) or [hints[name]]
        arg_kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        if parameter.default is parameter.empty:
            parser.add_argument(option, required=True, **arg_kwargs)
        else:
            parser.add_argument(
                option,
                default=parameter.default,
                help="default: %(default)s",
                **arg_kwargs,
            )
