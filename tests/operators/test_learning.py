import numpy as np
import pytest
from pyspark.sql import functions as F

from martflow.operators.clustering import ConvergenceWarning, k_means
from martflow.operators.regression import fit_least_squares
from tests.helpers import make_df


@pytest.mark.parametrize("second", ["independent", "collinear", "constant"])
def test_least_squares_fit_matches_numpy(spark, second):
    rng = np.random.default_rng(11)
    a = rng.normal(10, 1, 50)
    b = {
        "independent": rng.normal(5, 2, 50),
        "collinear": 2 * a + 1,
        "constant": np.full(50, 0.1),
    }[second]
    y = 3 * a - b + rng.normal(0, 1, 50)
    df = make_df(
        spark, "a double, b double, y double", *np.column_stack([a, b, y]).tolist()
    )

    fitted = df.select(
        fit_least_squares(df, F.col("y"), [F.col("a"), F.col("b")])
    ).collect()
    design_matrix = np.column_stack([a, b, np.ones(50)])
    assert [value for (value,) in fitted] == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, y)[0], rel=1e-9
    )


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_k_means_recovers_imbalanced_clusters(spark, seed):
    rng = np.random.default_rng(12)
    cluster_sizes = {(0, 0): 1500, (9, 0): 60, (9, 5): 60, (0, 9): 60}
    points = [
        (group, *rng.normal(centre, 0.4).tolist())
        for group, centre in enumerate(cluster_sizes)
        for _ in range(cluster_sizes[centre])
    ]
    result = k_means(
        make_df(spark, "group int, x double, y double", *points), ["x", "y"], 4, seed
    ).toPandas()

    assert sorted(result.groupby("group").cluster.unique().explode()) == [0, 1, 2, 3]
    offsets = result[["x", "y"]] - result.groupby("cluster")[["x", "y"]].transform(
        "mean"
    )
    assert result.squared_distance.to_numpy() == pytest.approx(
        (offsets**2).sum(axis=1).to_numpy()
    )


@pytest.mark.parametrize("values", [[], [1.0], [1.0, 1.0, 4.0]])
def test_fewer_points_than_k_yields_one_cluster_per_distinct_point(spark, values):
    result = k_means(make_df(spark, "x double", *zip(values)), ["x"], 5).collect()
    assert len({row.cluster for row in result}) == len(set(values))
    assert [row.squared_distance for row in result] == [0.0] * len(values)


def test_k_means_warns_when_max_iterations_is_reached(spark):
    df = make_df(
        spark,
        "x double, y double",
        *np.random.default_rng(13).uniform(size=(500, 2)).tolist()
    )
    with pytest.warns(ConvergenceWarning, match="after 1 iterations"):
        assert k_means(df, ["x", "y"], 5, max_iterations=1).count() == 500
