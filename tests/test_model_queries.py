"""Tests comparing batch models with NumPy reference fits on row-level data."""

from collections import defaultdict

import numpy as np
import pytest

from fareline.queries import jobs, regression
from fareline.schema import CATEGORICAL_COLUMNS, FEATURES, NUMERIC_FEATURES
from tests import brute_force as brute
from tests.support import assert_same_rows, parametrize_answer

TOLERANCE = 1e-7


class ReferenceDataset:
    """Valid fares as NumPy arrays, with a deterministic train/test split."""

    def __init__(self, tables):
        self.fares = brute.filter_valid_fares(tables.rows("fares"))
        self.x, self.y = brute.build_features(self.fares), brute.extract_prices(
            self.fares
        )
        self.buckets = brute.buckets(self.fares)
        self.train = self.buckets < 75
        self.test = ~self.train
        self.test_fares = [
            fare for fare, is_test in zip(self.fares, self.test) if is_test
        ]

    def held_out_predictions(self):
        if not self.fares:
            return []
        model = brute.fit_least_squares(self.x[self.train], self.y[self.train])
        return model(self.x[self.test]).tolist()


@pytest.fixture
def study(tables):
    return ReferenceDataset(tables)


def extract_coefficients(answer):
    by_term = {row["term"]: row["coefficient"] for row in answer.to_pylist()}
    assert set(by_term) == {"intercept", *FEATURES}
    return by_term["intercept"], np.array([by_term[name] for name in FEATURES])


@parametrize_answer(regression.linear_fit_multi)
def test_coefficients_match_least_squares_fit(answer, study):
    assert answer["n"].to_pylist() == [len(study.fares)] * (11 if study.fares else 0)
    if study.fares:
        intercept, slopes = extract_coefficients(answer)
        x = brute.build_features(study.fares, scaled=True)
        assert intercept + x @ slopes == pytest.approx(
            brute.fit_least_squares(x, study.y)(x), abs=1e-5
        )


@parametrize_answer(regression.coefficient_errors)
def test_standard_errors_and_variance_inflation_factors_match_reference(answer, study):
    expected = []
    if study.fares:
        design = np.column_stack([np.ones(len(study.y)), study.x])
        pseudoinverse = np.linalg.pinv(design)
        coefs = pseudoinverse @ study.y
        residual_variance = np.sum((design @ coefs - study.y) ** 2) / (
            len(design) - len(coefs)
        )
        std_errors = np.sqrt(residual_variance * np.sum(pseudoinverse**2, axis=1))
        vifs = [None]
        for i, feature in enumerate(study.x.T):
            other_features = np.delete(study.x, i, axis=1)
            mse, _ = brute.mse_mae(
                brute.fit_least_squares(other_features, feature)(other_features),
                feature,
            )
            vifs.append(float(feature.var() / mse))
        stats = (column.tolist() for column in (coefs, std_errors, coefs / std_errors))
        expected = list(zip(["intercept", *FEATURES], *stats, vifs))
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.retraining_check)
def test_saved_and_retrained_models_are_evaluated_on_same_holdout(
    answer, study, tables
):
    csv_fares = brute.filter_valid_fares(
        brute.parse_fares(tables.rows("fare_csv_lines"))
    )
    new_train, test = [], []
    for fare, bucket in zip(csv_fares, brute.buckets(csv_fares)):
        (new_train if fare["row_index"] is None or bucket < 75 else test).append(fare)
    scores = []
    for train in (study.fares, study.fares + new_train):
        seen = {(name, fare[name]) for fare in train for name in CATEGORICAL_COLUMNS}
        n_unseen = sum(
            any(f[c] is None or (c, f[c]) not in seen for c in CATEGORICAL_COLUMNS)
            for f in test
        )
        errors = None, None
        if train and test:
            model = brute.fit_least_squares(
                brute.build_features(train), brute.extract_prices(train)
            )
            errors = brute.mse_mae(
                model(brute.build_features(test, train)), brute.extract_prices(test)
            )
        scores.append((len(train), len(test), n_unseen, *errors))
    is_better = bool(test) and scores[1][3] < scores[0][3]
    expected = [
        ("saved", *scores[0], not is_better),
        ("retrained", *scores[1], is_better),
    ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.linear_predict)
def test_holdout_predictions(answer, study):
    expected = [
        (fare["row_index"], fare["price"], prediction)
        for fare, prediction in zip(study.test_fares, study.held_out_predictions())
    ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.mllib_regression)
def test_reloaded_pipeline_scores_holdout_fares(answer, study):
    train = [fare for fare, is_train in zip(study.fares, study.train) if is_train]
    expected = []
    if train:
        model = brute.fit_least_squares(
            brute.build_features(train), brute.extract_prices(train)
        )
        predicted = model(
            brute.build_features(study.test_fares, fitted_on=train)
        ).tolist()
        expected = [
            (f["row_index"], f["price"], p) for f, p in zip(study.test_fares, predicted)
        ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.holdout_evaluation)
def test_holdout_errors_for_price_and_label(answer, study):
    expected = []
    for target, y in (("price", study.y), ("label", brute.encode_labels(study.fares))):
        errors = (None, None)
        if study.fares:
            model = brute.fit_least_squares(study.x[study.train], y[study.train])
            errors = brute.mse_mae(model(study.x[study.test]), y[study.test])
        expected.append((target, int(study.train.sum()), int(study.test.sum()), errors))
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.holdout_error_by_category)
def test_holdout_errors_per_category_value(answer, study):
    errors_by_category = defaultdict(list)
    for fare, prediction in zip(study.test_fares, study.held_out_predictions()):
        for name in CATEGORICAL_COLUMNS:
            if fare[name] is not None:
                errors_by_category[name, fare[name]].append(prediction - fare["price"])
    expected = [
        (key, len(errors), float(np.mean(errors)), brute.mse_mae(np.array(errors), 0))
        for key, errors in errors_by_category.items()
    ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.cross_validation)
def test_cross_validation_holds_out_each_fold(answer, study):
    expected = []
    for fold in range(4):
        in_fold = study.buckets // 25 == fold
        errors = (None, None)
        if study.fares:
            model = brute.fit_least_squares(study.x[~in_fold], study.y[~in_fold])
            errors = brute.mse_mae(model(study.x[in_fold]), study.y[in_fold])
        expected.append((fold, int((~in_fold).sum()), int(in_fold.sum()), errors))
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


def compute_scores(dataset, x, penalty=0.0):
    predicted = brute.fit_least_squares(
        x[dataset.train], dataset.y[dataset.train], penalty
    )(x)
    train, test = (
        brute.mse_mae(predicted[s], dataset.y[s]) for s in (dataset.train, dataset.test)
    )
    return train[0], *test


@parametrize_answer(regression.feature_ablation)
def test_feature_ablation_matches_reference(answer, study):
    expected = [
        (
            name,
            compute_scores(
                study, study.x[:, [feature != name for feature in FEATURES]]
            ),
        )
        for name in (("none", *FEATURES) if study.fares else ())
    ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.ridge_penalty_search)
def test_ridge_penalties(answer, study):
    errors = {
        p: compute_scores(study, study.x, p)
        for p in (0.0, 0.001, 0.01, 0.1, 1.0)
        if study.fares
    }
    expected = [
        (p, e[:2], p == min(errors, key=lambda q: errors[q][1]))
        for p, e in errors.items()
    ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.model_roundtrip)
def test_reloaded_model_scores_csv_fares(answer, study, tables):
    csv_fares = brute.parse_fares(tables.rows("fare_csv_lines"))
    offers = [
        fare
        for fare in csv_fares
        if all(fare[name] is not None for name in NUMERIC_FEATURES)
    ]
    seen = {
        name: {fare[name] for fare in study.fares} - {None}
        for name in CATEGORICAL_COLUMNS
    }
    predicted = []
    if offers:
        predicted = brute.fit_least_squares(study.x, study.y)(
            brute.build_features(offers, study.fares)
        ).tolist()
    expected = [
        (
            o["file_name"],
            o["row_index"],
            sum(o[name] not in seen[name] for name in seen),
            price,
        )
        for o, price in zip(offers, predicted)
    ]
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


@parametrize_answer(regression.least_absolute_fit)
def test_least_absolute_fit_mae_is_within_tolerance_of_irls_reference(answer, study):
    assert answer["n"].to_pylist() == [len(study.fares)] * (11 if study.fares else 0)
    if study.fares:
        intercept, slopes = extract_coefficients(answer)
        mae = np.abs(intercept + study.x @ slopes - study.y).mean()
        assert answer["mae"].to_pylist() == pytest.approx([mae] * 11, rel=1e-9)
        design = np.column_stack([np.ones(len(study.y)), study.x])
        weights = np.ones(len(study.y))
        for _ in range(150):
            coefs = np.linalg.lstsq(
                design * weights[:, None], study.y * weights, rcond=None
            )[0]
            abs_errors = np.abs(design @ coefs - study.y)
            weights = np.maximum(abs_errors, 1e-4) ** -0.5
        assert mae <= abs_errors.mean() * 1.001


@parametrize_answer(regression.category_effects_fit)
def test_category_effects_match_one_hot_regression(answer, study):
    fitted = brute.predict_additive_prices(study.fares).tolist() if study.fares else []
    expected = [
        (fare["row_index"], fare["price"], f) for fare, f in zip(study.fares, fitted)
    ]
    assert_same_rows(answer.to_pylist(), expected, 1e-5)


@parametrize_answer(regression.nonlinear_price_model)
def test_multiplicative_model_outperforms_linear_model(answer, study):
    expected = [
        (fare["row_index"], fare["price"], prediction)
        for fare, prediction in zip(study.test_fares, study.held_out_predictions())
    ]
    assert_same_rows(answer.drop_columns("prediction").to_pylist(), expected, TOLERANCE)
    price, linear, multiplicative = (
        answer[name].to_numpy() for name in answer.schema.names[1:]
    )
    assert np.isfinite(multiplicative).all()
    assert np.abs(multiplicative - price).sum() <= 0.6 * np.abs(linear - price).sum()


@parametrize_answer(jobs.price_range_job)
def test_conformal_intervals_are_calibrated_per_class(answer, study):
    expected = []
    if study.fares:
        train = study.buckets < 50
        predictions = brute.fit_least_squares(study.x[train], study.y[train])(
            study.x
        ).tolist()
        calibration_errors = defaultdict(list)
        for fare, bucket, prediction in zip(study.fares, study.buckets, predictions):
            if 50 <= bucket < 75:
                calibration_errors[fare["class"]].append(
                    abs(fare["price"] - prediction)
                )
        for fare, is_test, prediction in zip(study.fares, study.test, predictions):
            if is_test:
                class_errors = sorted(calibration_errors[fare["class"]])
                rank = -(-9 * (len(class_errors) + 1) // 10)
                margin = class_errors[rank - 1] if rank <= len(class_errors) else None
                is_covered = (
                    None
                    if margin is None
                    else abs(fare["price"] - prediction) <= margin
                )
                fare_fields = [fare[name] for name in ("row_index", "class", "price")]
                expected.append(
                    (*fare_fields, prediction, len(class_errors), margin, is_covered)
                )
    assert_same_rows(answer.to_pylist(), expected, TOLERANCE)


def assert_split_fit_and_errors(answer, target):
    x = np.array(answer["features"].to_pylist())
    y = answer[target].to_numpy().astype(float)
    train = np.array(answer["is_train"].to_pylist())
    predicted = answer["prediction"].to_numpy()
    assert abs(train.sum() - 0.75 * len(train)) <= 3 * len(train) ** 0.5
    assert predicted == pytest.approx(
        brute.fit_least_squares(x[train], y[train])(x), abs=1e-5
    )
    for name, error in zip(("mse", "mae"), brute.mse_mae(predicted[~train], y[~train])):
        assert answer[name].to_numpy() == pytest.approx(error, rel=1e-9)


def encoded(fares, first_col):
    vectors = brute.build_features(fares, scaled=True).tolist()
    labels = brute.encode_labels(fares).tolist()
    return [
        (fare[first_col], vector, label)
        for fare, vector, label in zip(fares, vectors, labels)
    ]


@parametrize_answer(jobs.batch_regression_job)
def test_batch_job_fits_label_on_reported_split(answer, tables):
    fares = brute.filter_numeric_fares(brute.parse_fares(tables.rows("fare_csv_lines")))
    assert_same_rows(answer.select([0, 1, 2]).to_pylist(), encoded(fares, "row_index"))
    if fares:
        assert_split_fit_and_errors(answer, "label")


@parametrize_answer(jobs.lakehouse_training_job)
def test_lakehouse_job_fits_price_on_reported_split(answer, tables):
    fares = brute.filter_valid_fares(brute.parse_fares(tables.rows("fare_csv_lines")))
    assert_same_rows(answer.select([0, 1, 2]).to_pylist(), encoded(fares, "price"))
    if fares:
        assert_split_fit_and_errors(answer, "price")
        test_rows = [row for row in answer.to_pylist() if not row["is_train"]]
        label_mae = np.mean(
            [abs(row["prediction"] - row["label"]) for row in test_rows]
        )
        assert answer["label_mae"].to_numpy() == pytest.approx(label_mae)
