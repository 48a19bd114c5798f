"""Command-line interface: one subcommand per job, with its keyword-only parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from permitloom.operators.delivery import Crm
from permitloom.plans import (
    answers,
    cells,
    corrected_sheets,
    corrections,
    delivery,
    exports,
    imports,
    intake,
    ownership,
    posted_leads,
    predictions,
    repeats,
    resumable,
    sales_team,
    segmentation,
    territory_map,
    unmatched_areas,
)
from permitloom.session import session_builder
from permitloom.sources.crm_transport import http_transport
from permitloom.sources.outputs import Outputs
from permitloom.sources.schemas import MissingColumnError
from permitloom.streaming import crm_health, leads, permits

JOB_MODULES = (
    imports,
    resumable,
    corrected_sheets,
    corrections,
    delivery,
    intake,
    segmentation,
    ownership,
    cells,
    exports,
    answers,
    posted_leads,
    sales_team,
    territory_map,
    unmatched_areas,
    repeats,
    predictions,
    permits,
    crm_health,
    leads,
)
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    Sequence[str]: {"nargs": "*"},
}


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions that take ``spark, input_dir`` first, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run a job, write its result to ``<output_dir>/results/<job>`` and print the output paths."""
    jobs = discover_jobs(modules)
    parser = _build_parser(jobs)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_dir = options["output_dir"]
    job = jobs[name]
    parameters = inspect.signature(job).parameters
    if "crm" in parameters:
        options["crm"] = _crm(options)

    spark = session_builder(name).getOrCreate()
    try:
        result = job(
            spark, **{key: value for key, value in options.items() if key in parameters}
        )
    except (ConnectionError, FileNotFoundError, MissingColumnError) as error:
        parser.exit(1, f"{name}: {error}\n")
    table = Outputs(spark, output_dir).table(f"results/{name}")
    table.replace(result)
    print(*table.folders())


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "permitloom", description="Run a job and store its result."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "--input",
            dest="input_dir",
            required=True,
            help="folders of tables, comma-separated",
        )
        subparser.add_argument(
            "--output", dest="output_dir", required=True, help="folder for output"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is Crm:
                _add_crm_options(subparser)
            elif parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, **kwargs, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
    )


def _add_crm_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--crm-url", required=True, help="base address of the CRM's API"
    )
    parser.add_argument(
        "--authorization-file",
        required=True,
        help="file on every machine with the Authorization header's value; read for each call",
    )
    for parameter in inspect.signature(Crm).parameters.values():
        if parameter.name != "transport":
            _add_option(parser, parameter)


def _crm(options: dict) -> Crm:
    auth_file = Path(options["authorization_file"])
    transport = http_transport(
        options["crm_url"], lambda: auth_file.read_text().strip()
    )
    kwargs = {
        key: options[key] for key in inspect.signature(Crm).parameters if key in options
    }
    return Crm(transport, **kwargs)
