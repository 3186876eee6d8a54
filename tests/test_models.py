"""Tests that models are competitive with simple baselines on held-out data and are reproducible."""

from collections import Counter, defaultdict
from datetime import date, datetime
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml import Model

from rosterloom.analytics.similar import RATE_LABELS
from rosterloom.history.duckdb_sql import RECORD_PROGRESS
from rosterloom.models import next_bout, reach, styles, weight_class
from rosterloom.models.storage import ModelRegistry
from rosterloom.operators.clustering import ConvergenceError, k_means
from rosterloom.sources.inputs import read_inputs
from tests import brute_force
from tests.helpers import (
    add_input_file,
    assert_rows,
    make_df,
    load,
    collect_rows,
    run_sql,
    write_inputs,
)
from tests.made_up import make_athlete, make_bio_field, stats


@pytest.fixture(scope="module")
def numbers(sample_dir):
    """Numeric stat values keyed by slug, then by label."""
    cells = brute_force.stored_stats(sample_dir)
    return {
        slug: {label: brute_force.number(text) for label, text in cells[slug].items()}
        for slug in cells
    }


@pytest.fixture(scope="module")
def rearranged_dir(sample_dir, tmp_path_factory):
    """Directory with the sample's stored tables in reverse row order, split across more files."""
    data_dir = tmp_path_factory.mktemp("rearranged")
    for name in ("stored_roster", "stored_stats"):
        for part in range(3):
            add_input_file(data_dir, name, load(sample_dir, name)[::-1][part::3])
    return str(data_dir)


def read_model_scores(store, name):
    return ModelRegistry(store, name, Model).scores.read(0)


def filter_roster_by_positive_stat(sample_dir, stats_by_slug, label):
    roster = load(sample_dir, "stored_roster")
    return [
        row
        for row in roster
        if (stats_by_slug.get(row["slug"], {}).get(label) or 0) > 0
    ]


def held_out(row):
    return "train" if row["row_no"] % 5 else "test"


def test_weight_class_accuracy_is_comparable_to_weight_bucket_baseline(
    spark, store, sample_dir, rearranged_dir, numbers
):
    rows = collect_rows(weight_class.weight_class_model(spark, sample_dir, store.path))
    assert {row[0]: row[1:3] for row in rows} == {
        row["slug"]: (
            ("unlabelled", None)
            if row["weight_class"] in ("", "None")
            else (held_out(row), row["weight_class"])
        )
        for row in filter_roster_by_positive_stat(sample_dir, numbers, "Weight")
    }
    buckets = defaultdict(Counter)
    for slug, split, actual, _ in rows:
        if split == "train":
            buckets[numbers[slug]["Weight"] // 10][actual] += 1
    majority_class = {
        bucket: max(sorted(counts), key=counts.get)
        for bucket, counts in buckets.items()
    }
    test_rows = [row for row in rows if row[1] == "test"]
    accuracy = fmean(actual == predicted for _, _, actual, predicted in test_rows)
    baseline = fmean(
        actual == majority_class.get(numbers[slug]["Weight"] // 10)
        for slug, _, actual, _ in test_rows
    )
    assert len(test_rows) >= 50 and accuracy >= baseline - 0.08
    expected = {
        "version": 0,
        "test_rows": len(test_rows),
        "accuracy": accuracy,
        "baseline_accuracy": baseline,
    }
    assert read_model_scores(store, "weight_class") == pytest.approx(expected)
    assert_rows(weight_class.weight_class_model(spark, rearranged_dir), rows)


@pytest.mark.parametrize("every", [100, 33])
def test_weight_class_model_is_robust_to_weights_in_kilograms(
    spark, store, sample_dir, tmp_path, every
):
    roster = load(sample_dir, "stored_roster")
    cells = load(sample_dir, "stored_stats")
    weights = [
        row
        for row in cells
        if row["label"] == "Weight" and brute_force.number(row["val"])
    ]
    for row in weights[::every]:
        row["val"] = f"{float(row['val']) / 2.2046:.1f}"
    data_dir = write_inputs(tmp_path, stored_roster=roster, stored_stats=cells)
    weight_class.weight_class_model(spark, data_dir, store.path)
    scores = read_model_scores(store, "weight_class")
    assert scores["accuracy"] >= scores["baseline_accuracy"] - 0.08


def test_k_means_raises_when_not_converged(spark):
    points = spark.range(50).selectExpr("sin(id) AS x", "cos(3 * id) AS y")
    with pytest.raises(ConvergenceError):
        k_means(points, ["x", "y"], 4, tolerance=0, max_iterations=2)


def test_reach_mae_is_comparable_to_height_offset_baseline(
    spark, store, sample_dir, rearranged_dir, numbers
):
    rows = collect_rows(reach.reach_imputation(spark, sample_dir, store.path))
    assert {row[0]: row[1] for row in rows} == {
        row["slug"]: (
            held_out(row) if (numbers[row["slug"]].get("Reach") or 0) > 0 else "missing"
        )
        for row in filter_roster_by_positive_stat(sample_dir, numbers, "Height")
    }
    offset = median(
        actual - numbers[slug]["Height"]
        for slug, split, actual, _ in rows
        if split == "train"
    )
    test_rows = [row for row in rows if row[1] == "test"]
    mae = fmean(abs(actual - predicted) for _, _, actual, predicted in test_rows)
    baseline = fmean(
        abs(actual - numbers[slug]["Height"] - offset)
        for slug, _, actual, _ in test_rows
    )
    assert len(test_rows) >= 50 and mae <= 1.2 * baseline
    assert read_model_scores(store, "reach")["error"] == pytest.approx(mae)
    assert read_model_scores(store, "reach")["baseline_error"] == pytest.approx(
        baseline, rel=0.02
    )
    assert_rows(reach.reach_imputation(spark, rearranged_dir), rows)


def test_next_bout_brier_score_is_comparable_to_win_rate_baseline(
    spark, store, sample_dir
):
    bouts_sql = f"""
        SELECT slug, run_date, wins_added = 1, (wins_before + 1) / (wins_before + losses_before + 2)
        FROM ({RECORD_PROGRESS})
        WHERE (wins_added, losses_added, draws_added) IN ((1, 0, 0), (0, 1, 0))
    """
    prior = {row[:3]: row[3] for row in collect_rows(run_sql(sample_dir, bouts_sql))}
    last_runs = sorted({row["run_date"] for row in load(sample_dir, "card_archive")})[
        -3:
    ]
    rows = collect_rows(next_bout.next_bout_model(spark, sample_dir, store.path))
    assert sorted((slug, run, won) for slug, run, _, won, _ in rows) == sorted(prior)
    assert all(
        (split == "test") == (run in last_runs) and 0 <= probability <= 1
        for _, run, split, _, probability in rows
    )

    test_rows = [row for row in rows if row[2] == "test"]
    brier_score = fmean((probability - won) ** 2 for *_, won, probability in test_rows)
    baseline = fmean(
        (prior[slug, run, won] - won) ** 2 for slug, run, _, won, _ in test_rows
    )
    assert len(test_rows) >= 200 and brier_score <= 1.05 * baseline
    expected = {
        "version": 0,
        "test_rows": len(test_rows),
        "error": brier_score,
        "baseline_error": baseline,
    }
    assert read_model_scores(store, "next_bout") == pytest.approx(expected)


def test_bout_feature_cutoff_is_end_of_previous_run_date(spark, tmp_path):
    base_card = {"listing_id": 1, "page_no": 0, "card_pos": 0, "name": "A"}
    ages = {datetime(2023, 1, 1, 23, 59): "30", datetime(2023, 1, 2): "31"}
    data_dir = write_inputs(
        tmp_path,
        card_archive=[
            base_card | {"run_date": date(2023, i, 1), "record": f"{i}-0-0"}
            for i in range(1, 6)
        ],
        block_archive=[
            make_bio_field("a", "Age", age, seen_at) for seen_at, age in ages.items()
        ],
        slug_rules=[],
    )
    bouts = next_bout.build_bout_examples(
        *read_inputs(spark, data_dir, "card_archive", "slug_rules", "block_archive")
    ).checkpoint()
    assert_rows(bouts.select("split", "age"), [("train", 30.0)] + [("test", 31.0)] * 3)
    single_win_predictions = next_bout.predict_next_bout(
        bouts, next_bout.fit_next_bout(bouts)
    )
    assert (
        single_win_predictions.filter("win_probability BETWEEN 0.5 AND 0.99").count()
        == 4
    )
    untrained_predictions = next_bout.predict_next_bout(
        bouts, next_bout.fit_next_bout(bouts.limit(0))
    )
    assert_rows(untrained_predictions.select("win_probability"), [(0.5,)] * 4)


def test_weight_class_and_reach_models_handle_zero_or_one_training_row(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stored_roster=[make_athlete("metric", 5), make_athlete("absurd", 10)],
        stored_stats=stats("metric", {"Weight": 70, "Height": 177.8})
        + stats("absurd", {"Weight": 1e300, "Height": 1e300}),
    )
    assert_rows(
        weight_class.weight_class_model(spark, data_dir).select("predicted_class"),
        [(None,)] * 2,
    )
    assert_rows(
        reach.reach_imputation(spark, data_dir).select("predicted_reach"), [(None,)] * 2
    )
    write_inputs(
        data_dir,
        stored_roster=[make_athlete("only", 1, weight_class="Lightweight")],
        stored_stats=stats("only", {"Weight": 155, "Height": 70, "Reach": 72}),
    )
    assert_rows(
        weight_class.weight_class_model(spark, data_dir).select("predicted_class"),
        [("Lightweight",)] * 3,
    )
    assert_rows(
        reach.reach_imputation(spark, data_dir).selectExpr("round(predicted_reach)"),
        [(72.0,)] * 3,
    )


def test_style_clusters_converge_with_inertia_no_worse_than_quartile_bins(
    spark, store, sample_dir, rearranged_dir, numbers
):
    rows = collect_rows(styles.style_clusters(spark, sample_dir, store.path))
    rates = {
        slug: list(map(cells.get, RATE_LABELS.values()))
        for slug, cells in numbers.items()
    }
    slugs, clusters, distances = map(np.array, zip(*rows))
    assert sorted(slugs) == sorted(slug for slug in rates if None not in rates[slug])

    features = np.array([rates[slug] for slug in slugs])
    points = features / features.std(axis=0)

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in range(4)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    assert distances == pytest.approx(
        np.choose(clusters, compute_centroid_distances(clusters).T)
    )
    assert (
        np.mean(compute_centroid_distances(clusters).argmin(axis=1) == clusters) >= 0.98
    )
    for feature in points.T:
        bins = np.searchsorted(np.quantile(feature, [0.25, 0.5, 0.75]), feature)
        assert sum(distances**2) <= sum(
            np.choose(bins, compute_centroid_distances(bins).T) ** 2
        )
    summary = [
        (i, int(sum(clusters == i)), *features[clusters == i].mean(axis=0).tolist())
        for i in range(4)
    ]
    assert_rows(store.table("styles").read(), summary)
    assert_rows(styles.style_clusters(spark, rearranged_dir), rows)


@pytest.mark.parametrize("others", [[], [1.0, 2.0], [1.0, 1.0001, 9.0]])
def test_k_means_has_no_empty_clusters_given_enough_distinct_points(spark, others):
    rows = collect_rows(
        k_means(make_df(spark, "x double", *[0.0] * 50, *others), ["x"], 4)
    )
    assert len({cluster for _, cluster, _ in rows}) == len(others) + 1
    assert max(distance for *_, distance in rows) < 1e-9
