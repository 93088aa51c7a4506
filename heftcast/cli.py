"""Run any job from the command line."""

from __future__ import annotations

import argparse
import functools
import inspect
import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import is_dataclass, replace
from pathlib import Path
from typing import Any

from heftcast.jobs import JOBS, Job
from heftcast.session import build_session
from heftcast.sources.workspace import Workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, then print a preview of the result and the output locations."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        overrides = json.loads(Path(args.settings).read_text()) if args.settings else {}
        settings = resolve_job_settings(job, overrides | dict(args.set))
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("heftcast").setLevel(logging.INFO)
    spark = build_session(args.master)
    workspace = Workspace(spark, args.output, catalog=args.catalog)
    if "output" in inspect.signature(job).parameters:
        settings["output"] = workspace
    result_df = job(spark, args.data, **settings)
    if args.save_as:
        result_df = workspace.replace_table(args.save_as, result_df)
    result_df.show(args.show, truncate=False)
    for artifact in workspace.written.values():
        print(f"stored {artifact.name} at {artifact.location}")


def resolve_job_settings(job: Job, overrides: Mapping[str, Any]) -> dict[str, Any]:
    """Return the job's kwargs with overrides such as `{"run.search_budget.max_trials": 9}`."""
    defaults = _get_default_settings(job)
    known_settings = dict(_flatten_settings(defaults))
    if unknown_keys := sorted(set(overrides) - set(known_settings)):
        raise ValueError(f"{job.__name__} has no setting {', '.join(unknown_keys)}")
    return _apply_overrides(defaults, overrides)


def _get_default_settings(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _flatten_settings(
    settings: Mapping[str, Any], prefix: str = ""
) -> Iterator[tuple[str, Any]]:
    for name, value in settings.items():
        if is_dataclass(value):
            yield from _flatten_settings(vars(value), f"{prefix}{name}.")
        else:
            yield prefix + name, value


def _apply_overrides(
    settings: Mapping[str, Any], overrides: Mapping[str, Any], prefix: str = ""
) -> dict[str, Any]:
    return {
        name: (
            replace(
                value, **_apply_overrides(vars(value), overrides, f"{prefix}{name}.")
            )
            if is_dataclass(value)
            else overrides.get(prefix + name, value)
        )
        for name, value in settings.items()
    }


def _assignment(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


@functools.cache
def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_arg = common_parser.add_argument
    add_arg(
        "--data", required=True, help="folder of the input tables, or catalog:NAMESPACE"
    )
    add_arg(
        "--output",
        required=True,
        help="folder for tables, models and stream checkpoints",
    )
    add_arg(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="change a setting; the value is JSON or plain text",
    )
    add_arg(
        "--settings",
        metavar="FILE",
        help="JSON object of settings; --set takes precedence",
    )
    add_arg(
        "--save-as", metavar="TABLE", help="also store the job's result under this name"
    )
    add_arg(
        "--catalog",
        action="store_true",
        help="register the stored tables in the catalog",
    )
    add_arg(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    add_arg("--master", help="Spark master, if spark-submit does not give one")

    parser = argparse.ArgumentParser(prog="heftcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        defaults = [
            f"  {key}={json.dumps(value)}"
            for key, value in _flatten_settings(_get_default_settings(job))
        ]
        subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
            epilog=(
                "\n".join(["settings and their defaults:", *defaults])
                if defaults
                else None
            ),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
    return parser
