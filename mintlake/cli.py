"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import json
import textwrap
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from mintlake.jobs import JOBS
from mintlake.plans.stages import STAGES
from mintlake.session import build_session
from mintlake.settings import Hosts
from mintlake.sources.jdbc import Database
from mintlake.sources.tables import Warehouse


def _json_file_loader(config_cls: type) -> Callable[[str], object]:
    return lambda path: config_cls(**json.loads(Path(path).read_text()))


def _status(text: str) -> int | None:
    return None if text == "none" else int(text)


# Keyword arguments for ``add_argument``, keyed by the job parameter's type annotation.
_ARGUMENT_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "Collection[str]": {"nargs": "+"},
    "Sequence[str]": {"nargs": "+"},
    "Collection[date]": {"nargs": "+", "type": date.fromisoformat},
    "Collection[int | None]": {"nargs": "*", "type": _status},
    "Hosts": {"type": _json_file_loader(Hosts)},
    "Database": {"type": _json_file_loader(Database)},
}

_HELP = {
    "data_dir": "folder of tables to read: an export or a warehouse",
    "out_dir": "warehouse to write to, starting from --data-dir; for a fetch list, a new folder",
    "records_dir": "Parquet file or folder with the curators' records",
    "landing_dir": "folder in which new files appear",
    "copy_dir": "warehouse with the copy of the tables that follows the change log",
    "runs_per_batch": "follow the markers in <landing-dir>/ready, this many runs at a time",
    "stages": f"the feeds to load, out of {', '.join(STAGES)}",
    "as_of": "ISO-8601 time, UTC unless it names a zone (default: now)",
    "every": "how often to look for files, such as '1 minute' (default: catch up, then stop)",
    "forgiven": "HTTP statuses that do not mark an invite as dead; 'none' is no answer",
    "hosts": "JSON file with the host names to use",
    "database": "JSON file with the JDBC 'url' and 'options'",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    groups = (
        textwrap.fill(
            f"{title}: {', '.join(job.__name__ for job in jobs)}",
            96,
            subsequent_indent="    ",
        )
        for title, jobs in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "mintlake",
        epilog="\n".join(groups),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="JOB", help="one of those below"
    )
    for jobs in JOBS.values():
        for job in jobs:
            _add_options(
                subparsers.add_parser(job.__name__, description=inspect.getdoc(job)),
                job,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Await a streaming job, or show or save a batch job's result."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark = build_session()
    if _is_streaming_job(job):
        warehouse = Warehouse(
            spark, options.pop("out_dir"), seed=options.pop("data_dir")
        )
        job(warehouse, **options).awaitTermination()
    else:
        output_options = {
            name: options.pop(name) for name in ("save", "save_format", "show")
        }
        _save_or_show(job(spark, **options), **output_options)


def _is_streaming_job(job: Callable) -> bool:
    return "warehouse" in inspect.signature(job).parameters


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        has_default = parameter.default is not parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=not has_default or name == "out_dir",
            default=(
                datetime.now(timezone.utc) if name == "as_of" else parameter.default
            ),
            help=_HELP.get(name, "default: %(default)s" if has_default else None),
            **_ARGUMENT_KWARGS_BY_TYPE[parameter.annotation.removesuffix(" | None")],
        )
    if _is_streaming_job(job):
        parser.add_argument("--out-dir", required=True, help=_HELP["out_dir"])
        parser.add_argument("--data-dir", help=_HELP["data_dir"])
    else:
        parser.add_argument("--save", help="new folder to write the whole result to")
        parser.add_argument(
            "--save-format", default="parquet", choices=("parquet", "json", "csv")
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print unless saving"
        )


def _save_or_show(df: DataFrame, save: str | None, save_format: str, show: int) -> None:
    if save:
        df.write.format(save_format).option("header", "true").save(save)
    else:
        df.show(show, truncate=60)
