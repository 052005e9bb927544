"""Runs one job from the command line."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast import plans, streaming
from panelcast.columns import METRICS
from panelcast.errors import PanelcastError
from panelcast.models.forecasting import Learner
from panelcast.models.recurrent import RecurrentModel
from panelcast.models.regressors import CountryRegression
from panelcast.models.selection import Thresholds
from panelcast.session import build_session
from panelcast.sources import csv_files
from panelcast.streaming.runner import Pace

Job = Callable[..., DataFrame | None]


def discover_jobs() -> dict[str, Job]:
    """Return the public ``(spark, data_dir, ...)`` functions in the job packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs |= {
                name: obj
                for name, obj in vars(module).items()
                if _is_job(obj, module_info.name)
            }
    return jobs


def _is_job(obj: object, module_name: str) -> bool:
    return (
        inspect.isfunction(obj)
        and obj.__module__ == module_name
        and not obj.__name__.startswith("_")
        and list(inspect.signature(obj).parameters)[:2] == ["spark", "data_dir"]
    )


def _learner(name: str) -> Learner:
    learners = {"linear": CountryRegression.fit, "recurrent": RecurrentModel.fit}
    if name not in learners:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(learners)}")
    return learners[name]


# Job parameters that can be set from the command line.
_OPTIONS = {
    "warehouse_dir": {
        "help": "folder for stored tables (default: a new scratch folder)"
    },
    "stage": {"help": "run only this stage"},
    "run_id": {"help": "the run to start or resume (default: today's date)"},
    "features": {"nargs": "+", "help": "the features to build (default: all)"},
    "strict": {
        "action": "store_true",
        "help": "fail on a country that training has not seen",
    },
    "learner": {
        "type": _learner,
        "metavar": "{linear,recurrent}",
        "help": "the kind of model",
    },
    "target": {
        "choices": METRICS,
        "metavar": "METRIC",
        "help": "what to forecast (default: gdp)",
    },
    "window": {
        "type": int,
        "help": "the years that a forecast looks back on (default: 5)",
    },
    "targets": {
        "nargs": "+",
        "choices": METRICS,
        "metavar": "METRIC",
        "help": "what to forecast",
    },
    "windows": {"nargs": "+", "type": int, "help": "the window lengths to try"},
    "min_variances": {
        "nargs": "+",
        "type": float,
        "help": "the variance thresholds to try",
    },
    "max_correlations": {
        "nargs": "+",
        "type": float,
        "help": "the correlation thresholds to try",
    },
    "refit": {
        "action": "store_true",
        "help": "fit the model anew even if one is stored",
    },
    "panel_dir": {"help": "folder of panel CSV files (default: DATA_DIR/panel)"},
    "rates_dir": {
        "help": "folder of rate CSV files (default: DATA_DIR/exchange_rates)"
    },
}

# Job parameters that take a config object. Each listed field gets its own flag.
_OPTION_GROUPS = {
    "pace": (
        Pace,
        {
            "poll_every": {
                "help": "keep running, and look for files this often, as in '1 minute'"
            },
            "files_per_batch": {"type": int, "help": "(default: all that have landed)"},
            "buckets": {
                "type": int,
                "help": "the parts in which a new table is stored",
            },
        },
    ),
    "thresholds": (
        Thresholds,
        {
            "min_variance": {
                "type": float,
                "help": "drop features that vary no more than this",
            },
            "max_correlation": {
                "type": float,
                "help": "drop features that repeat others by more",
            },
            "min_importance": {
                "type": float,
                "help": "drop features that gain no more than this",
            },
        },
    ),
}


def _get_parameter_options(parameter: str) -> dict[str, dict]:
    if parameter in _OPTION_GROUPS:
        return _OPTION_GROUPS[parameter][1]
    return {parameter: _OPTIONS[parameter]} if parameter in _OPTIONS else {}


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="panelcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        job_doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--output", help="new folder for the result (default: show its start)"
        )
        command.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        for parameter in inspect.signature(job).parameters:
            for option_name, option_kwargs in _get_parameter_options(parameter).items():
                flag = "--" + option_name.replace("_", "-")
                command.add_argument(flag, default=argparse.SUPPRESS, **option_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Parse the arguments, run the selected job, and write or show its result."""
    jobs = jobs or discover_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    file_format = options.pop("format")
    for parameter, (config_cls, fields) in _OPTION_GROUPS.items():
        if overrides := {name: options.pop(name) for name in fields if name in options}:
            options[parameter] = config_cls(**overrides)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    except PanelcastError as error:
        raise SystemExit(f"panelcast: {error}") from error

    if result_df is None:
        return
    if not output_path:
        result_df.show()
    elif file_format == "csv":
        result_df.write.options(**csv_files.CSV_OPTIONS).csv(output_path)
    else:
        result_df.write.parquet(output_path)
