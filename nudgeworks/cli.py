"""Command-line interface with one subcommand per job and options generated from the job's signature."""

import argparse
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from nudgeworks.jobs import (
    classifiers,
    end_to_end,
    evaluate,
    networks,
    prepare,
    release,
    score,
)
from nudgeworks.operators.hooks import Hooks
from nudgeworks.session import start_session
from nudgeworks.sources import storage
from nudgeworks.streaming import approvals, ingest, learners, monitoring, serving


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query, such as evaluation.confusion_matrix, on a data directory."""
    try:
        query_fn = pkgutil.resolve_name(f"nudgeworks.plans.{name}")
    except AttributeError as error:
        raise ValueError(f"There is no query {name}") from error
    result_df = query_fn(spark, data_dir)
    return storage.write_and_reload(result_df, output) if output else result_df


JOBS = (
    end_to_end.run_end_to_end,
    end_to_end.release_and_serve,
    end_to_end.answer_as_deployed,
    prepare.check_folder,
    prepare.preprocess,
    prepare.export_csv,
    prepare.build_sequences,
    classifiers.train_classifier,
    classifiers.train_and_hold_out,
    classifiers.tune_classifier,
    classifiers.cross_validate,
    classifiers.recalibrate,
    classifiers.train_per_course,
    networks.train_housing,
    networks.descend_housing,
    networks.fit_housing_baseline,
    networks.train_lstm,
    networks.finetune_lstm,
    networks.train_softmax,
    evaluate.evaluate_classifier,
    evaluate.evaluate_housing,
    release.collect_metrics,
    release.gate_runs,
    release.register_runs,
    release.deploy_approved,
    release.deploy_registered,
    release.record_deployments,
    score.transform_files,
    score.write_responses,
    score.score_rows,
    score.score_housing,
    score.score_sequences,
    score.score_summaries,
    score.refresh_recommendations,
    serving.serve_requests,
    serving.serve_deployed,
    ingest.ingest_exports,
    ingest.retrain_on_arrival,
    monitoring.count_recommendations,
    monitoring.watch_accuracy,
    approvals.follow_approvals,
    learners.classify_learners,
    query,
)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="nudgeworks", description="Train and serve intervention recommenders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}",
                **_build_argument_kwargs(parameter),
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows if it returns a DataFrame."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nudgeworks").setLevel(logging.INFO)
    job = options.pop("job")
    result = job(start_session(f"nudgeworks {_to_kebab_case(job.__name__)}"), **options)
    if isinstance(result, DataFrame):
        result.show(truncate=60)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _pins(text: str) -> dict[str, int]:
    return {
        group: int(version)
        for group, _, version in (pin.rpartition("=") for pin in text.split(","))
    }


_CUSTOM_ARG_TYPES: dict[object, tuple[Callable, str]] = {
    Hooks: (pkgutil.resolve_name, "MODULE:NAME"),
    Mapping[str, int]: (_pins, "GROUP=VERSION,..."),
}


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        converter, metavar = _CUSTOM_ARG_TYPES.get(arg_type, (arg_type, None))
        kwargs = {"type": converter, "metavar": metavar}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}
