"""Tests for the training job: model fitting, persistence, logging and resuming after a failure."""

import csv
import math
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegression

from gridseer.models.contest import (
    ModelSelection,
    cross_validate,
    selections_for_both_targets,
)
from gridseer.models.families import (
    LINEAR,
    MEAN,
    EstimatorFamily,
    LinearFamily,
    standard_families,
)
from gridseer.models.fits import FitResult, FoldedRows
from gridseer.models.linear import LinearModel
from gridseer.operators.folds import keyed_folds
from gridseer.plans.training import TrainingJob, TrainingSettings
from gridseer.queries import resampling_sql
from gridseer.queries.dataset import RUN_DATE, Dataset
from gridseer.storage.model_store import ModelStore, UnfinishedRun
from gridseer.targets import ALPHA, BETA, TARGETS, Segment
from tests.awkward_tables import REGIONS
from tests.brute_force import SEGMENT_KEY
from tests.support import assert_same_rows, run_sql, to_pandas

LINEAR_ONLY = TrainingSettings(selections_for_both_targets(LINEAR))
FAMILY_NAMES = ["linear", "forest", "gbt_depth", "gbt_leaf"]


@dataclass(frozen=True)
class AlwaysZeroFamily:
    """Custom model family, defined outside the library, that always predicts zero."""

    name: str = "zero"
    fails_in: int | None = None

    def learner(self, data):
        def fit(fold):
            if fold.segment.region == self.fails_in:
                raise ArithmeticError("this region cannot be fitted")
            model = LinearModel(0.0, (0.0,) * len(fold.segment.target.inputs))
            return FitResult(
                fold,
                self.name,
                model,
                model.squared_error(fold.train),
                model.squared_error(fold.test),
            )

        return fit


@pytest.fixture
def new_job(spark, awkward_folder, output):
    def make_job(settings=LINEAR_ONLY, regions=REGIONS, root=output):
        return TrainingJob(
            spark,
            f"{awkward_folder}/grid_observations.parquet",
            RUN_DATE,
            regions,
            root,
            settings,
        )

    return make_job


def get_trainable_segment_sizes(folder):
    sizes = (
        run_sql(folder, resampling_sql.MODEL_ROWS)
        .to_pandas()
        .groupby(SEGMENT_KEY)
        .size()
    )
    return sizes[sizes >= 5]


def read_log_rows(root, target):
    (part_path,) = Path(root, "Logs", f"{target.name}_log_{RUN_DATE}").glob(
        "part-*.csv"
    )
    with part_path.open(newline="", encoding="utf-8") as log_file:
        return list(csv.reader(log_file))


def get_model_mtimes(root):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root, "Models").rglob("model.json")
    }


def test_writes_models_and_logs_to_expected_paths(new_job, output):
    fits = to_pandas(new_job().run())
    assert set(fits.thing_cd) == {1, 2, 5, 7}
    assert {
        str(path.parent.relative_to(output)) for path in get_model_mtimes(output)
    } == {
        f"Models/{REGIONS[region]}/{target.name}_model_{REGIONS[region].lower()}_20250101_{fold}fold"
        for region in (1, 2, 5, 7)
        for target in TARGETS
        for fold in range(5)
    }
    for target in TARGETS:
        header, *rows = read_log_rows(output, target)
        assert header == [
            "learning_date",
            "thing_nm",
            "model",
            "data_set",
            "foldNumber",
            "r2_score",
        ]
        assert [(*row[:4], int(row[4]), float(row[5])) for row in rows] == sorted(
            (
                RUN_DATE,
                fit.thing_nm,
                "linear",
                split,
                fit.fold_number,
                np.round(score, 3),
            )
            for fit in fits[fits.target_nm == target.name].itertuples()
            for split, score in (
                ("train set", fit.train_score),
                ("test set", fit.test_score),
            )
        )


def test_run_resumed_after_save_failure_matches_uninterrupted_run(
    spark, new_job, output, tmp_path, monkeypatch
):
    original_save = ModelStore.save

    def fail_in_second_region(store, path, model):
        original_save(store, path, model)
        if REGIONS[2] in path and path.endswith("3fold"):
            Path(store.root, path, "model.json").write_text('{"format": "lin')
            raise OSError("the disk is gone")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ModelStore, "save", fail_in_second_region)
        new_job().run()
    assert set(ModelStore(spark, output, RUN_DATE).load_kept([1])) == {
        Segment(1, BETA),
        Segment(1, ALPHA),
    }
    with pytest.raises(UnfinishedRun):
        ModelStore(spark, output, RUN_DATE).load_kept(REGIONS)
    completed_mtimes = {
        path: mtime
        for path, mtime in get_model_mtimes(output).items()
        if REGIONS[1] in str(path)
    }

    resumed_df = new_job().run()
    baseline_df = new_job(root=str(tmp_path / "unbroken")).run()
    assert {(fit.thing_cd, fit.attempt) for fit in resumed_df.collect()} == {
        (1, 1),
        (2, 2),
        (5, 2),
        (7, 2),
    }
    assert completed_mtimes.items() <= get_model_mtimes(output).items()
    assert_same_rows(resumed_df.drop("attempt"), baseline_df.drop("attempt"))
    assert all(
        read_log_rows(output, target) == read_log_rows(tmp_path / "unbroken", target)
        for target in TARGETS
    )
    actual, expected = (
        ModelStore(spark, root, RUN_DATE).load_kept(REGIONS)
        for root in (output, f"{tmp_path}/unbroken")
    )
    for segment, models in expected.items():
        np.testing.assert_allclose(
            [m.weights for m in actual[segment]], [m.weights for m in models], atol=1e-8
        )


def test_fit_failure_preserves_models_of_completed_regions(spark, new_job, output):
    with pytest.raises(ArithmeticError):
        new_job(
            TrainingSettings(
                selections_for_both_targets(AlwaysZeroFamily(fails_in=2)), folds="keyed"
            )
        ).run()
    assert set(ModelStore(spark, output, RUN_DATE).load_kept([1])) == {
        Segment(1, BETA),
        Segment(1, ALPHA),
    }


def test_refits_only_incomplete_or_stale_regions(new_job, output):
    regions = {code: REGIONS[code] for code in (1, 4, 7)}

    def collect_attempts(fits_df):
        return {(fit.thing_cd, fit.model, fit.attempt) for fit in fits_df.collect()}

    new_job(regions=regions).run()
    mtimes_before = get_model_mtimes(output)
    assert collect_attempts(new_job(regions=regions).run()) == {
        (1, "linear", 1),
        (7, "linear", 1),
    }
    assert get_model_mtimes(output) == mtimes_before

    record_path = Path(output, "Runs", RUN_DATE, "7_alpha.json")
    record_path.write_text(record_path.read_text()[:100])
    assert collect_attempts(new_job(regions=regions).run()) == {
        (1, "linear", 1),
        (7, "linear", 2),
    }

    mean_settings = TrainingSettings(selections_for_both_targets(MEAN))
    assert collect_attempts(new_job(mean_settings, regions).run()) == {
        (1, "mean", 1),
        (7, "mean", 1),
    }
    mtimes_before = get_model_mtimes(output)
    new_job(mean_settings, regions).run(refit=True)
    assert not mtimes_before.items() & get_model_mtimes(output).items()
    assert len(read_log_rows(output, BETA)) == 1 + 2 * 5 * 2


def test_logs_custom_families_and_selects_first_on_tie(new_job, output):
    families = (AlwaysZeroFamily(), LinearFamily("twin"), LINEAR)
    selections = [
        ModelSelection(BETA, families),
        ModelSelection(ALPHA, families, keep="zero"),
    ]
    fits_df = new_job(TrainingSettings(selections), {1: REGIONS[1]}).run()
    saved_models = {
        (fit.target_nm, fit.model) for fit in fits_df.collect() if fit.model_path
    }
    assert saved_models == {("beta", "twin"), ("alpha", "zero")}
    assert [row[2] for row in read_log_rows(output, BETA)[1:]] == ["linear"] * 10 + [
        "twin"
    ] * 10 + ["zero"] * 10


def test_run_without_models_writes_header_only_logs(new_job, output):
    assert (
        new_job(TrainingSettings(), {code: REGIONS[code] for code in (3, 4, 6)})
        .run()
        .count()
        == 0
    )
    assert [len(read_log_rows(output, target)) for target in TARGETS] == [1, 1]


@pytest.mark.parametrize(
    "regions", [{1: ".."}, {1: "a/../../b"}, {1: "Twin", 2: "Twin"}]
)
def test_rejects_duplicate_or_path_traversal_region_names(new_job, regions):
    with pytest.raises(ValueError):
        new_job(regions=regions)


@pytest.mark.parametrize(
    "families, keep", [([], None), ([LINEAR, LINEAR], None), ([LINEAR], "forest")]
)
def test_rejects_invalid_model_selection(families, keep):
    with pytest.raises(ValueError):
        ModelSelection(BETA, families, keep)


@pytest.mark.parametrize(
    "settings",
    [{"folds": "random"}, {"contests": []}, {"contests": LINEAR_ONLY.contests * 2}],
)
def test_rejects_invalid_training_settings(settings):
    with pytest.raises(ValueError):
        TrainingSettings(**settings)


def test_estimator_family_repr_is_determined_by_params(spark):
    first, same, other = (
        repr(EstimatorFamily("own", IsotonicRegression(featureIndex=index)))
        for index in (1, 1, 2)
    )
    assert first == same != other


def test_save_load_round_trip_preserves_predictions_for_all_families(
    spark, awkward_folder, output
):
    df = keyed_folds(
        Dataset(spark, awkward_folder)
        .features()
        .model_rows([ALPHA])
        .where("thing_cd = 1")
    )
    data = FoldedRows(df, [0], ["key_hash"])
    store = ModelStore(spark, output, RUN_DATE)
    families = (
        *standard_families(3, 2),
        EstimatorFamily("isotonic", IsotonicRegression(featureIndex=2)),
    )
    for fit in cross_validate(data, [ModelSelection(ALPHA, families)]):
        path = f"Models/{REGIONS[2]}/{REGIONS[7]}"
        store.save(path, fit.model)
        preds = (
            model.transform(data.rows).select("key_hash", "prediction")
            for model in (store.load(path), fit.model)
        )
        assert_same_rows(*preds)
        assert isinstance(store.load(path), type(fit.model))
