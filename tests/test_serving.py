"""Tests for serving recommendations directly from CSV files."""

import hashlib
import math

import pandas as pd
import pytest

from reelrank.cli import main
from reelrank.plans.quick_start import recommend_from_csv_files
from reelrank.sources.outputs import Table
from reelrank.sources.schemas import CATALOG_COLUMNS, RATING_HEADER
from tests.brute_force import compute_damped_biases, rmse
from tests.support import collect_sorted_rows, run_sql_to_pandas, table


@pytest.fixture
def csv_files(tmp_path):
    """Write synthetic CSV files with one invalid catalog record and one malformed rating line."""
    movies = [
        ("1", "A, B", "heist"),
        ("x", "Bad", ""),
        ("2", "C", "opera"),
        ("3", "D", "heist"),
    ]
    catalog = pd.DataFrame(movies, columns=["id", "title", "genres"])
    catalog.reindex(columns=CATALOG_COLUMNS).to_csv(
        tmp_path / "movies.csv", index=False
    )
    lines = [
        f"{user},{movie},{2 + movie},0" for user in range(10) for movie in (1, 2, 3)
    ]
    (tmp_path / "ratings.csv").write_text("\r\n".join([RATING_HEADER, *lines, "oops"]))
    return {
        "catalog_csv": f"{tmp_path}/movies.csv",
        "ratings_csv": f"{tmp_path}/ratings.csv",
    }


def test_cli_recommends_for_title_and_user_from_csv_files(spark, tmp_path, csv_files):
    options = csv_files | {"title": "A, B", "user_id": 77, "k": 2, "test_size": 0.1}
    options |= {"output_dir": tmp_path / "out", "result": tmp_path / "result"}
    cli_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main(["recommend_from_csv_files", *cli_args])

    result = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(
        result, "rank", "similar_title", "score", "unseen_title", "n_test"
    ) == [
        (1, "D", 1, "D", 3),
        (2, "C", 0, "C", 3),
    ]
    assert collect_sorted_rows(
        Table(spark, f"{tmp_path}/out/delivery_report").read()
    ) == [(4, 1, 31, 1)]
    assert collect_sorted_rows(Table(spark, f"{tmp_path}/out/scores").read())[0][
        :4
    ] == (2, 4.0, 0.1, 3)


def test_unknown_title_is_logged_and_results_are_null_padded_to_k(
    spark, csv_files, caplog
):
    result = recommend_from_csv_files(
        spark, ".", title="Z", user_id=77, k=100, **csv_files
    )
    assert result.toPandas().count()[["rank", "similar_id", "unseen_id"]].tolist() == [
        100,
        0,
        3,
    ]
    assert "'Z' is not in the catalog" in caplog.text


def test_recommends_highly_rated_unseen_movies_on_sample_data(spark, sample):
    ratings = run_sql_to_pandas("ingest_rating_lines", sample).query("outcome == 'ok'")
    result = recommend_from_csv_files(spark, sample).toPandas()
    assert (
        result.n_test[0] == math.ceil(len(ratings) / 5)
        and result.similar_id.nunique() == 10
    )
    assert not result.unseen_id.isin(ratings.movie_id[ratings.user_id == 1]).any()
    assert result.unseen_id.map(compute_damped_biases(ratings)[2]).mean() > 0.1
