"""Run a job from the command line: ``python -m loantrail JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame

import loantrail
from loantrail.functions.arithmetic import NAMED_RULES, Rules
from loantrail.session import build_session
from loantrail.sources.store import FeatureStore


def _rules(name: str) -> Rules:
    if name not in NAMED_RULES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(NAMED_RULES)}")
    return NAMED_RULES[name]


def _pair(text: str) -> tuple[int, int]:
    first, second = text.split(":")
    return int(first), int(second)


_RULES_OPTION = {"type": _rules, "metavar": "{" + ",".join(NAMED_RULES) + "}"}
_RULE_NAMES = {rules: name for name, rules in NAMED_RULES.items()}

# Job parameters of these types become CLI options; the rest are only available from Python.
_OPTION_BY_TYPE = {
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    int: {"type": int},
    int | None: {"type": int},
    str | None: {},
    str | FeatureStore | None: {},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[tuple[int, int]]: {"type": _pair, "nargs": "+", "metavar": "LAG:LENGTH"},
    Rules: _RULES_OPTION,
    Rules | None: _RULES_OPTION,
    bool: {"action": "store_true"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "loantrail", description=loantrail.__doc__.splitlines()[0]
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name in loantrail.__all__:
        job = getattr(loantrail, name)
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else it is shown"
        )
        _add_job_options(subparser, job)
        subparser.set_defaults(job=job)
    return parser


def _add_job_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    type_hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if type_hints[name] in _OPTION_BY_TYPE:
            subparser.add_argument(
                "--" + name.replace("_", "-"),
                default=_RULE_NAMES.get(parameter.default, parameter.default),
                help="default: %(default)s",
                **_OPTION_BY_TYPE[type_hints[name]],
            )


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    output_path = args.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(loantrail.__name__).setLevel(logging.INFO)

    result_df = job(build_session(), **args)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
