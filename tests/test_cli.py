"""Tests for CLI settings parsing and end-to-end command execution."""

import pytest

from payloom.cli import main, parse_settings
from payloom.operators.trimming import Limits
from payloom.sources.keyed_table import KeyedTable


def test_overrides_change_only_specified_settings():
    settings = parse_settings(
        ["limits.lower=0.99", "limits.upper=1", "recodes.whole_words=true"]
    )
    assert settings.limits == Limits(0.99, 1.0)
    assert settings.features.recodes.whole_words
    assert (settings.trees.trees, settings.search.trials) == (1000, 100)
    assert parse_settings(['parsing.stop_words=["of"]']).features.stop_words == ("of",)


@pytest.mark.parametrize(
    "assignment", ["trees.leaves=40", "trees.trees=1.5", "limits.lower=2", "k"]
)
def test_invalid_setting_is_rejected_before_spark_starts(assignment, capsys):
    with pytest.raises(SystemExit):
        main(["trim", "--converted", "in", "--output", "out", "--set", assignment])
    assert "--set:" in capsys.readouterr().err


def test_pipeline_runs_end_to_end(spark, sample, tmp_path):
    out = tmp_path
    requests_path = sample.path("score_requests")
    input_args = f"--responses {sample.path('survey_responses')} --rates {sample.path('fx_rates')}"
    for command in (
        f"clean {input_args} --output {out}/converted --file-format parquet",
        f"trim --converted {out}/converted --output {out}/trimmed --set limits.lower=0.1",
        f"features --trimmed {out}/trimmed --output {out}/features --featurizer {out}/featurizer"
        " --set clusters.restarts=1",
        f"train --features {out}/features --output {out}/training"
        " --set trees.trees=1 --set search.trials=1",
        f"publish --featurizer {out}/featurizer --regressor {out}/training/model --models {out}/m",
        f"score --models {out}/m --requests {requests_path} --output {out}/pay --quarantine {out}/bad",
    ):
        main(command.split())
    scores_df = spark.read.parquet(f"{out}/pay")
    assert scores_df.count() == sample.table("score_requests").distinct().count()
    assert (
        scores_df.where("predicted IS NULL").count()
        == spark.read.parquet(f"{out}/bad").count()
        > 0
    )


def test_stream_command_processes_available_data_and_exits(spark, sample, tmp_path):
    sample.responses.write.parquet(f"{tmp_path}/inbox")
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("inbox", "checkpoint", "output")
    ]
    main(["stream-industries", *path_args, "--set", "recodes.industries=3"])
    assert KeyedTable(spark, f"{tmp_path}/output", ["industry"]).read().count() == 3
