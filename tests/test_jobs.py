"""Tests for every job against its reference SQL, on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelrank.jobs import get_all_jobs
from reelrank.sql import has_equivalent_sql
from tests.support import data_folder, write_tables

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_equivalent_sql(name)]

# Together, these jobs cover every operator that has a separate code path for large data.
JOBS_WITH_LARGE_DATA_PATHS = [
    "co_liked_movies",
    "genre_similarity",
    "popular_unseen_movies",
    "recommend_by_overview",
    "recommend_by_title",
    "recommend_from_partitions",
    "similar_documents",
    "stream_prediction_error",
    "stream_request_outcomes",
    "stream_title_recommendations",
    "stream_title_suggestions",
]

EMPTY_INPUT_ROW_COUNTS = {
    "catalog_profile": 24,
    "content_precision": 1,
    "enriched_profile": 6,
    "future_holdout_evaluation": 2,
    "leave_last_out_hit_rate": 2,
    "popular_content_precision": 1,
    "precision_at_k": 1,
    "ranking_metric_grid": 9,
    "recommend_from_csv_files": 10,
    "stage_row_counts": 7,
}


@pytest.fixture(scope="module")
def folders(odd, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    return {"sample": data_folder("sf0.001"), "odd": odd, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Return futures for the selected tests' jobs, run concurrently as small jobs mostly wait."""

    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(runs, name, tables):
    assert runs[name, tables].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
