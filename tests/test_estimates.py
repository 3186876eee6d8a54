"""Check the error bounds of approximate jobs on inputs large enough to force approximation."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterloom.analytics import distributions, similar
from rosterloom.analytics.duckdb_sql import NUMERIC_STATS
from rosterloom.history.duckdb_sql import PAIR_POSITIONS
from rosterloom.quality import sketches
from tests.helpers import load, collect_rows, run_sql, write_inputs
from tests.made_up import make_athlete, make_bio_field, stats

PAIRS_SQL = f"""
SELECT strftime(seen_at, '%Y-%m'), label, slug, raw_value FROM ({PAIR_POSITIONS})
WHERE label != '' AND raw_value IS NOT NULL
"""


@pytest.fixture(scope="module")
def archive_dir(awkward_dir, tmp_path_factory):
    """Write the edge-case block archive plus a label whose cardinality exceeds sketch capacity."""
    repeated_values = ["five"] * 50 + ["under four"] * 39 + [""] * 200
    high_cardinality_blocks = [
        make_bio_field(
            f"s{i}",
            "Purse",
            repeated_values[i % 1000] if i % 1000 < len(repeated_values) else str(i),
        )
        for i in range(60_000)
    ]
    blocks = load(awkward_dir, "block_archive") + high_cardinality_blocks
    return write_inputs(tmp_path_factory.mktemp("archive"), block_archive=blocks)


def test_distinct_counts_are_within_five_percent(spark, archive_dir):
    groups = defaultdict(list)
    for month, label, *pair in collect_rows(run_sql(archive_dir, PAIRS_SQL)):
        for period in (month, "all"):
            groups[period, label].append(pair)
    estimates = collect_rows(sketches.label_cardinality_approx(spark, archive_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for period, label, _, *counts in estimates:
        for estimate, column in zip(counts, zip(*groups[period, label])):
            assert estimate == pytest.approx(len(set(column)), rel=0.05, abs=2)


def test_frequent_values_include_all_above_five_percent_and_none_below_four(
    spark, archive_dir
):
    pairs = collect_rows(run_sql(archive_dir, PAIRS_SQL))
    totals = Counter(row[1] for row in pairs)
    exact_counts = Counter(row[1::2] for row in pairs)
    estimates = collect_rows(sketches.frequent_values_approx(spark, archive_dir))
    assert {row[:2] for row in estimates} >= {
        key for key in exact_counts if 20 * exact_counts[key] >= totals[key[0]]
    }
    for label, value, pair_count, occurrences in estimates:
        assert pair_count == totals[label] <= 25 * exact_counts[label, value]
        assert abs(occurrences - exact_counts[label, value]) <= 0.01 * pair_count


def test_quantile_rank_error_is_within_one_percent(spark, awkward_dir, tmp_path):
    purses = np.random.default_rng(0).lognormal(size=20_000)
    data_dir = write_inputs(
        tmp_path,
        stored_roster=load(awkward_dir, "stored_roster")
        + [make_athlete(f"s{i}", i) for i in range(20_000)],
        stored_stats=load(awkward_dir, "stored_stats")
        + [
            cell
            for i, purse in enumerate(purses)
            for cell in stats(f"s{i}", {"Purse": purse})
        ],
    )
    groups = defaultdict(list)
    for _, label, weight_class, value in collect_rows(run_sql(data_dir, NUMERIC_STATS)):
        groups["-" if weight_class in ("", "None") else weight_class, label].append(
            value
        )
    estimates = collect_rows(distributions.stat_quantiles_approx(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for weight_class, label, size, *quantiles in estimates:
        values = np.array(groups[weight_class, label])
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(values)
        for probability, estimate in zip(distributions.QUANTILES.values(), quantiles):
            assert (values < estimate).sum() <= (probability + 0.01) * size + 1
            assert (values <= estimate).sum() >= (probability - 0.01) * size - 1


def test_similar_athletes_have_high_nearest_neighbor_recall(
    spark, as_if_large, tmp_path
):
    weight_classes = np.array(["Large"] * 3000 + ["Small"] * 3 + ["Lone"])
    points = np.random.default_rng(1).normal(size=(len(weight_classes), 6)) * [
        1,
        10,
        100,
        1,
        1,
        0,
    ]
    points[:1000] = 0
    labels = list((similar.RATE_LABELS | similar.DEFENSE_LABELS).values())
    data_dir = write_inputs(
        tmp_path,
        stored_roster=[
            make_athlete(str(i), i, weight_class=name)
            for i, name in enumerate(weight_classes)
        ]
        + [
            make_athlete("no class", 0, weight_class="None"),
            make_athlete("one word", 0, weight_class="Lone"),
        ],
        stored_stats=[
            cell
            for i, point in enumerate(points)
            for cell in stats(str(i), dict(zip(labels, point)))
        ]
        + stats("no class", dict.fromkeys(labels, 9))
        + stats("one word", dict(zip(labels, "12345x"))),
    )
    neighbors = defaultdict(list)
    for slug, rank, _, neighbor_slug, distance in sorted(
        collect_rows(similar.similar_athletes_approx(spark, data_dir))
    ):
        assert rank == len(neighbors[int(slug)]) + 1
        neighbors[int(slug)].append((distance, neighbor_slug))

    scaled_points = points[:, :5] / points[:, :5].std(axis=0)
    hits = []
    for i, point in enumerate(scaled_points):
        is_candidate = (weight_classes == weight_classes[i]) & (
            np.arange(len(weight_classes)) != i
        )
        exact_distances = np.where(
            is_candidate, np.linalg.norm(scaled_points - point, axis=1), np.inf
        )
        assert neighbors[i] == sorted(set(neighbors[i])) and len(neighbors[i]) == min(
            5, is_candidate.sum()
        )
        assert all(
            abs(distance - exact_distances[int(neighbor_slug)]) < 1e-9
            for distance, neighbor_slug in neighbors[i]
        )
        hits += [
            distance <= np.partition(exact_distances, 4)[4] + 1e-9
            for distance, _ in neighbors[i]
        ]
    assert np.mean(hits) > 0.97
