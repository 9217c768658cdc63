"""The command line."""

import pytest

from nudgeworks import cli
from nudgeworks.operators.hooks import Hooks

OWN_HOOKS = Hooks(respond=repr)


def parse_options(command: str) -> dict:
    return vars(cli.build_parser().parse_args(command.split()))


def test_options_take_the_types_and_defaults_of_the_jobs_parameters():
    options = parse_options(
        "train-classifier --train in --model out --c 10 --no-probability"
    )
    assert (
        options["c"],
        options["probability"],
        options["kernel"],
        options["degree"],
    ) == (10.0, False, "linear", 3)


def test_pins_and_hooks_are_given_as_text():
    assert parse_options("deploy-registered --registry r --serving s --pins a=1,b=2")[
        "pins"
    ] == {"a": 1, "b": 2}
    serving = f"serve-requests --source s --model m --output o --checkpoint c --hooks {__name__}:OWN_HOOKS"
    assert parse_options(serving)["hooks"] is OWN_HOOKS


def test_a_missing_location_is_reported(capsys):
    with pytest.raises(SystemExit):
        parse_options("preprocess --source in")
    assert "--train, --test" in capsys.readouterr().err


def test_a_query_is_shown_and_written(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "--name",
            "preparation.decode_class_codes",
            "--data-dir",
            small_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert "short_bits" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path)).count() == 16


@pytest.mark.parametrize(
    ("command", "source", "model"),
    [
        ("score-rows --version 8", "indicator_rows", "svm_pairs"),
        ("score-housing", "housing_blocks", "net_layers"),
        ("score-sequences", "sequence_samples", "net_layers"),
    ],
)
def test_scoring_commands_write_one_prediction_per_row(
    spark, awkward_dir, tmp_path, command, source, model
):
    source = f"{awkward_dir}/{source}.parquet"
    model = f"{awkward_dir}/{model}.parquet"
    cli.main(
        [
            *command.split(),
            "--source",
            source,
            "--model",
            model,
            "--output",
            str(tmp_path),
        ]
    )
    written = spark.read.parquet(str(tmp_path))
    assert (
        spark.read.parquet(source).count()
        == written.count()
        > written.filter("predicted IS NOT NULL").count()
        > 0
    )
