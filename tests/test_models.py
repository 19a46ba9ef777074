import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from reelmill.operators.rules import association_rules
from reelmill.plans import categories, clusters, durations
from reelmill.plans.cleaning import clean_catalog, filter_types, split_distinct_names
from reelmill.queries import catalog as catalog_queries
from reelmill.queries import models as queries
from reelmill.queries.shared_sql import CATALOG
from reelmill.queries.streams import stream_cluster_scoring
from tests.support import as_multiset, frame, read_rows, run_sql, write_tables


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


class Features:
    """Reference features for the titles in a data folder, extracted with SQL."""

    def __init__(self, folder):
        rows = run_sql(folder, queries.NUMERIC_FEATURES_SQL).to_pylist()
        self.show_ids = [row["show_id"] for row in rows]
        self.raw = np.array([[row[name] for name in clusters.FEATURES] for row in rows])
        self.points = self.standardize(self.raw)
        self.total_cost = (self.points**2).sum()

    def standardize(self, raw_features):
        return (np.asarray(raw_features) - self.raw.mean(axis=0)) / self.raw.std(
            axis=0, ddof=1
        )


def squared_distances(points, centroids):
    return ((np.asarray(points)[:, None] - np.asarray(centroids)[None]) ** 2).sum(
        axis=2
    )


def movie(minutes, year="2000", cast_size=0, **others):
    cast_list = ", ".join(["Ann"] * cast_size) or None
    return {
        "type": "Movie",
        "duration": f"{minutes} min",
        "release_year": str(year),
        "cast_list": cast_list,
        **others,
    }


@pytest.mark.parametrize("digits", [200, 400])
def test_z_scores_stay_finite_with_extreme_release_year(spark, tmp_path, digits):
    folder = write_tables(
        tmp_path, titles=[movie(80), movie(90), movie(90), movie(100, "9" * digits)]
    )
    scores = queries.standardize_features(spark, folder).collect()
    assert sorted(row.z_release_year for row in scores) == pytest.approx(
        [-0.5, -0.5, -0.5, 1.5]
    )
    assert (
        len({row.cluster for row in queries.cluster_contents(spark, folder).collect()})
        == 3
    )


def test_kmeans_converges_to_low_cost_solution(spark, folder):
    features = Features(folder)
    rows = queries.cluster_contents(spark, folder).collect()
    assert as_multiset((row.show_id, *row[3:6]) for row in rows) == as_multiset(
        zip(features.show_ids, *features.raw.T, strict=True)
    )
    points = features.standardize([row[3:6] for row in rows])
    labels = np.array([row.cluster for row in rows])
    centroids = [points[labels == label].mean(axis=0).tolist() for label in range(4)]
    distances = squared_distances(points, centroids)
    assert centroids == sorted(centroids)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(rows)), labels].sum() <= 0.7 * features.total_cost


def test_clusters_do_not_depend_on_partitioning(spark, awkward_dir):
    catalog_df = clean_catalog(frame(spark, "titles", read_rows(awkward_dir, "titles")))
    assert as_multiset(
        clusters.cluster_contents(catalog_df.coalesce(1))
    ) == as_multiset(clusters.cluster_contents(catalog_df.repartition(7)))


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ([90, 90], {0}),
        ([5, 90, 90], {0, 1}),
        ([1, 2, 3, 10**9], {0, 1, 2, 3}),
        ([1, 2, 10**3, 10**6, 10**9], {0, 1, 2, 3}),
    ],
)
def test_cluster_count_is_capped_by_distinct_points(spark, minutes, expected):
    catalog_df = clean_catalog(frame(spark, "titles", map(movie, minutes)))
    assert {
        row.cluster for row in clusters.cluster_contents(catalog_df).collect()
    } == expected


def test_cluster_profiles_match_member_statistics(spark, folder):
    features = Features(folder)
    profiles = queries.cluster_profiles(spark, folder).collect()
    is_movie = np.array([row["type"] == "Movie" for row in read_rows(folder, "titles")])
    centroids = features.standardize([row[1:4] for row in profiles])
    distances = squared_distances(features.points, centroids)
    assert [row.cluster for row in profiles] == [0, 1, 2, 3]
    assert centroids.tolist() == sorted(centroids.tolist())
    for row in profiles:
        (member_indices,) = np.nonzero(distances.argmin(axis=1) == row.cluster)
        sort_keys = [
            (
                distances[i, row.cluster],
                features.show_ids[i] is None,
                features.show_ids[i],
            )
            for i in member_indices
        ]
        assert row[4:] == (
            len(member_indices),
            is_movie[member_indices].sum(),
            min(sort_keys)[2],
        )
        assert (
            np.linalg.norm(
                features.points[member_indices].mean(axis=0) - centroids[row.cluster]
            )
            < 0.25
        )


def test_cluster_count_sweep_reports_correct_sizes_costs_and_centroids(spark, folder):
    features = Features(folder)
    rows = queries.cluster_count_sweep(spark, folder).collect()
    assert [row[:2] for row in rows] == [
        (k, cluster) for k in range(2, 9) for cluster in range(k)
    ]
    for k in range(2, 9):
        cluster_rows = [row for row in rows if row.k == k]
        distances = squared_distances(
            features.points, [row[2:5] for row in cluster_rows]
        )
        assert (
            sum(row.cost for row in cluster_rows)
            <= (0.7 if k >= 4 else 1) * features.total_cost
        )
        for row in cluster_rows:
            is_member = distances.argmin(axis=1) == row.cluster
            assert (row.nb_titles, row.cost) == (
                is_member.sum(),
                pytest.approx(distances[is_member, row.cluster].sum()),
            )
            assert (
                np.linalg.norm(features.points[is_member].mean(axis=0) - row[2:5])
                < 0.25
            )


def test_stream_scoring_standardizes_with_catalog_statistics(spark, folder):
    features = Features(folder)
    rows = sorted(stream_cluster_scoring(spark, folder).collect())
    changes_sql = "SELECT DISTINCT * REPLACE (change_id AS show_id) FROM title_feed WHERE removed IS NOT TRUE"
    sql = f"WITH titles AS ({changes_sql}) FROM ({queries.NUMERIC_FEATURES_SQL}) ORDER BY show_id"
    expected = run_sql(folder, sql).to_pandas()
    points = features.standardize(expected[list(clusters.FEATURES)])
    assert [row.change_id for row in rows] == list(expected["show_id"])
    assert np.allclose([row[2:5] for row in rows], points)

    cluster_ids, centroids = zip(
        *sorted({(row.cluster, tuple(row.centre)) for row in rows}), strict=True
    )
    assert len(set(cluster_ids)) == len(cluster_ids)
    assert [row.cluster for row in rows] == [
        cluster_ids[i] for i in squared_distances(points, centroids).argmin(axis=1)
    ]


def test_duration_regression_matches_dense_least_squares(spark, folder):
    sql = f"""
        WITH {CATALOG}
        SELECT show_id, duration_min, exact_year, coalesce(len(cast_items), 0) AS size, listed_in[1] AS category
        FROM catalog WHERE type = 'Movie' AND exact_year IS NOT NULL"""
    movies = run_sql(folder, sql).to_pylist()
    train_categories = list(
        {row["category"] for row in movies if row["duration_min"] is not None}
    )
    design_matrix = np.array(
        [
            [
                row["exact_year"],
                row["size"],
                *[row["category"] == category for category in train_categories],
            ]
            for row in movies
        ]
    )
    minutes = np.array([row["duration_min"] for row in movies], dtype=float)
    predictions = (
        design_matrix
        @ np.linalg.lstsq(
            design_matrix[~np.isnan(minutes)], minutes[~np.isnan(minutes)], rcond=None
        )[0]
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for row, prediction in zip(movies, predictions, strict=True):
        expected[row["show_id"], row["duration_min"]].append(
            prediction if row["category"] in train_categories else np.inf
        )
    for row in queries.duration_regression(spark, folder).collect():
        actual[row[:2]].append(
            np.inf if row.predicted_min is None else row.predicted_min
        )
    assert actual.keys() == expected.keys()
    assert all(
        sorted(actual[key]) == pytest.approx(sorted(values), abs=1e-4)
        for key, values in expected.items()
    )


def test_duration_regression_handles_collinear_features_and_unseen_category(spark):
    rows = [movie(100 + 2 * step, 2000 + step, step) for step in range(4)]
    rows += [movie("no", 2004, 4), movie("no", listed_in="New")]
    predictions_df = durations.predict_durations(
        clean_catalog(frame(spark, "titles", rows))
    )
    assert [row.predicted_min for row in predictions_df.collect()] == pytest.approx(
        [100, 102, 104, 106, 108, None]
    )


def test_category_prediction_outperforms_baseline_on_held_out_titles(spark, data_dir):
    shows = [
        row
        for row in read_rows(data_dir, "titles")
        if row["type"] in ("Movie", "TV Show")
    ]
    labels = [
        (
            row["type"],
            (row["show_id"] or "").endswith(("0", "5")),
            (row["listed_in"] or "").split(", ")[0] or None,
        )
        for row in shows
    ]
    rows = queries.category_prediction(spark, data_dir).collect()
    expected = [
        (row["show_id"], *label[1:]) for row, label in zip(shows, labels, strict=True)
    ]
    assert as_multiset(row[:3] for row in rows) == as_multiset(expected)
    assert {row.predicted for row in rows} <= {
        label for _, is_held_out, label in labels if label and not is_held_out
    }

    accuracy_rows = queries.category_prediction_accuracy(spark, data_dir).collect()
    num_correct = sum(row.held_out and row.predicted == row.actual for row in rows)
    assert sum(
        row.accuracy * row.nb_held_out for row in accuracy_rows
    ) == pytest.approx(num_correct)
    for row in accuracy_rows:
        train_counts, held_out_counts = (
            Counter(
                label
                for title_type, is_held_out, label in labels
                if label and (title_type, is_held_out) == (row.type, split)
            )
            for split in (False, True)
        )
        assert row.baseline_accuracy == pytest.approx(
            held_out_counts[train_counts.most_common(1)[0][0]] / held_out_counts.total()
        )
        assert row.accuracy > row.baseline_accuracy + 0.3


def test_held_out_labels_do_not_leak_into_predictions(spark, awkward_dir):
    def predict(rows):
        shows_df = filter_types(clean_catalog(frame(spark, "titles", rows)))
        return as_multiset(
            categories.predict_categories(shows_df).rows.select("show_id", "predicted")
        )

    rows = read_rows(awkward_dir, "titles")
    relabelled = [
        (
            {**row, "listed_in": "Leak"}
            if (row["show_id"] or "").endswith(("0", "5"))
            else row
        )
        for row in rows
    ]
    assert predict(rows) == predict(random.Random(1).sample(relabelled, len(rows)))


def test_duplicate_training_examples_do_not_bias_predictions(spark):
    dramas = [
        movie(90, show_id="s1", country=f"Land {i}", listed_in="Dramas")
        for i in range(3)
    ]
    rows = [
        *dramas,
        *[movie(90, show_id="s2", listed_in="Docs")] * 50,
        movie(90, show_id="s5"),
    ]
    predictions = categories.predict_categories(
        clean_catalog(frame(spark, "titles", rows))
    )
    assert predictions.rows.where("held_out").first().predicted == "Dramas"


def test_predicts_label_for_type_unseen_in_training(spark):
    rows = [
        {"show_id": "s1", "type": "Movie", "listed_in": "Dramas, Docs"},
        {"show_id": "s5", "type": "TV Show"},
    ]
    predictions = categories.predict_categories(
        clean_catalog(frame(spark, "titles", rows))
    )
    assert as_multiset(predictions.rows.select("show_id", "predicted")) == as_multiset(
        [("s1", "Dramas"), ("s5", "Dramas")]
    )


def test_association_rule_support_and_confidence_thresholds_are_inclusive(spark):
    item_lists = ["a, b"] * 7 + ["a"] * 7 + ["b"] * 8 + ["c"] * 678 + ["", None]
    baskets_df = frame(spark, "list string", [(items,) for items in item_lists])
    (rule,) = association_rules(
        baskets_df, split_distinct_names("list"), min_support=0.01, min_confidence=0.5
    ).collect()
    assert rule == (["a"], "b", 7, 0.5, pytest.approx(0.5 * 700 / 15))


def test_approx_actors_per_country_is_within_five_percent(spark, folder):
    sql = f"""
        WITH {CATALOG}
        SELECT scope, count(*) AS nb_titles, list_unique(flatten(list(actors))) AS nb_actors
        FROM shows, unnest(list_append(countries, NULL)) c(scope) GROUP BY scope"""
    exact_counts = {row["scope"]: row for row in run_sql(folder, sql).to_pylist()}
    rows = catalog_queries.approx_actors_per_country(spark, folder).collect()
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        (scope, row["nb_titles"]) for scope, row in exact_counts.items()
    )
    assert all(
        row.approx_actors
        == pytest.approx(exact_counts[row.country]["nb_actors"], rel=0.05, abs=2)
        for row in rows
    )


def test_approx_duration_quantiles_are_within_one_percent_rank_error(spark, folder):
    sql = f"""
        WITH {CATALOG}
        SELECT name, list(duration_min) AS minutes FROM catalog, unnest(countries) c(name)
        WHERE type = 'Movie' AND duration_min IS NOT NULL GROUP BY name"""
    minutes_by_country = {
        row["name"]: np.array(row["minutes"])
        for row in run_sql(folder, sql).to_pylist()
    }
    rows = catalog_queries.approx_duration_quantiles(spark, folder).collect()
    assert as_multiset(row[:2] for row in rows) == as_multiset(
        (country, len(minutes)) for country, minutes in minutes_by_country.items()
    )
    for row in rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[2:], strict=True):
            minutes = minutes_by_country[row.country]
            assert estimate in minutes
            assert (minutes < estimate).sum() <= (quantile + 0.01) * len(minutes) + 1
            assert (minutes > estimate).sum() <= (1.01 - quantile) * len(minutes) + 1
