"""Command-line interface: `python -m tallyforge <job> --input DIR --output DIR`."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import get_args, get_origin

from tallyforge.plans import (
    biopsies,
    chats,
    documents,
    embeddings,
    estimators,
    instructions,
    job_ads,
    molecules,
    motifs,
    passengers,
    produce,
    questions,
    requests,
    sensors,
    statement_fields,
    survival,
)
from tallyforge.session import build_session
from tallyforge.sources.outputs import Outputs
from tallyforge.streaming.docking import start_score_keeping
from tallyforge.streaming.inbox import Inbox
from tallyforge.streaming.requests import start_scoring, start_validation

JOB_MODULES = (
    produce,
    passengers,
    survival,
    estimators,
    requests,
    biopsies,
    embeddings,
    molecules,
    motifs,
    sensors,
    job_ads,
    documents,
    questions,
    statement_fields,
    instructions,
    chats,
)
JOBS = {
    f"{module.__name__.rpartition('.')[2]}.{job.__name__}": job
    for module in JOB_MODULES
    for job in module.JOBS
}
STREAMS = {
    "stream.validate_requests": start_validation,
    "stream.score_requests": start_scoring,
    "stream.docking_scores": start_score_keeping,
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS | STREAMS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="tallyforge", description="Run a batch job or a stream on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--input",
            required=True,
            help="the folder of input tables, or of arriving files",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for results, reports and models"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        if name in STREAMS:
            subparser.add_argument(
                "--interval",
                help="keep running, looking for new files this often: '10 seconds'",
            )
        _add_job_arguments(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS | STREAMS
) -> None:
    """Run a job, write its main result to `results/<job>` in the output directory, and show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    name, input_dir, output_dir = (
        options.pop(option) for option in ("command", "input", "output")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyforge").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    if name in STREAMS:
        source = Inbox(input_dir, interval=options.pop("interval"))
        STREAMS[name](spark, source, output=output_dir, **options).awaitTermination()
        return
    if "output" in inspect.signature(jobs[name]).parameters:
        options["output"] = output_dir
    with Outputs(spark, output_dir) as writer:
        writer.store(f"results/{name}", jobs[name](spark, input_dir, **options)).show()


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, _, *params = inspect.signature(job).parameters.values()
    for param in params:
        if param.name != "output":
            required = param.default is param.empty
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                required=required,
                default=None if required else param.default,
                help=None if required else "default: %(default)s",
                **_argument_kwargs(param.annotation),
            )


def _argument_kwargs(annotation: object) -> dict:
    """Return `add_argument` kwargs for a type annotation. Callables are specified as `package.module:function`."""
    param_type = (
        get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
    )
    if param_type is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(param_type) is Sequence:
        return {"type": get_args(param_type)[0], "nargs": "+"}
    if get_origin(param_type) is Callable:
        return {"type": pkgutil.resolve_name, "metavar": "MODULE:FUNCTION"}
    return {"type": param_type}
