"""End-to-end tests that run the CLI commands in typical workflow order."""

from pathlib import Path

import pytest

from gridseer.cli import main


def test_forecast_pipeline_end_to_end(spark, tiny_folder, output, capsys):
    def table_path(name):
        return f"{tiny_folder}/{name}.parquet"

    main(
        [
            "merge",
            "--source",
            table_path("grid_observations"),
            "--output",
            output,
            "--name",
            "first",
        ]
    )
    main(["compact", "--output", output])
    common_args = [
        "--source",
        capsys.readouterr().out.strip(),
        "--regions",
        table_path("run_regions"),
        "--output",
        output,
    ]
    cells_args = ["--cells", table_path("grid_cells")]

    main(["check", *common_args, *cells_args])
    assert "placeholder_label" in capsys.readouterr().out
    main(["backfill", "20241201", *common_args])
    assert Path(output, "TrainingTables/run_date=20241201/_SUCCESS").exists()

    with pytest.raises(SystemExit, match="no models"):
        main(["forecast", "20250101", *common_args, *cells_args])
    main(
        [
            "train",
            "20250101",
            *common_args,
            "--best-of",
            "linear",
            "--folds",
            "keyed",
            "--stats-scope",
            "history",
        ]
    )
    assert "beta_model_" in capsys.readouterr().out

    main(["forecast", "20250101", *common_args, *cells_args, "--day", "20250103"])
    main(
        [
            "score",
            "20250101",
            *common_args,
            "--requests",
            table_path("scoring_requests"),
            "--name",
            "week",
        ]
    )
    main(
        [
            "serve",
            "20250101",
            *common_args,
            "--requests",
            table_path("scoring_requests"),
        ]
    )
    for subdir in ("Forecasts/stdr_de=20250103", "Scores/name=week", "Answers"):
        assert (
            spark.read.parquet(f"{output}/{subdir}")
            .filter("beta_forecast IS NOT NULL")
            .count()
            > 100
        )

    main(["train", "20241201", *common_args, "--best-of", "linear", "--folds", "keyed"])
    main(["promote", "20250101", *common_args, "--against", "20241201"])
    assert (
        spark.read.parquet(f"{output}/Serving/000001").filter("n_rows > 0").count() > 0
    )


def test_incremental_update_commands_populate_tables(spark, tiny_folder, output):
    def build_io_args(name):
        return ["--source", f"{tiny_folder}/{name}.parquet", "--output", output]

    run_args = ["20250101", "--regions", f"{tiny_folder}/run_regions.parquet"]
    main(["ingest", *run_args, *build_io_args("grid_observations")])
    main(["slide", *run_args, "--source", f"{output}/Panel", "--output", output])
    main(["correct", *build_io_args("observation_updates")])
    main(["watch", *build_io_args("past_predictions")])
    tables = [
        "Panel",
        "RunningStatistics/00000000-00000000",
        "AlphaRates",
        "CellStatistics/20250101/slots",
    ]
    for subdir in (
        *tables,
        "Observations/00000000-00000000",
        "RunningAccuracy/00000000-00000000",
    ):
        assert not spark.read.parquet(f"{output}/{subdir}").isEmpty()


def test_invalid_run_date_fails_fast(capsys):
    with pytest.raises(SystemExit):
        main(["train", "20250230", "--source", "a", "--regions", "b", "--output", "c"])
    assert "not a yyyyMMdd date" in capsys.readouterr().err
