"""Tests for streaming jobs with out-of-order events, cross-batch duplicates and mid-batch failures."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from reelrank.jobs import get_all_jobs
from reelrank.operators.evaluation import rmse
from reelrank.operators.factors import predict_ratings
from reelrank.sources.inputs import Inputs
from reelrank.sources.models import ModelStore
from reelrank.sources.outputs import Outputs
from reelrank.sources.schemas import TABLE_SCHEMAS
from reelrank.streaming import ratings, requests
from tests.odd_tables import START, edge_case_tables
from tests.support import (
    create_arrow_table,
    data_folder,
    collect_sorted_rows,
    stopped_before,
    table,
)

JOBS = {name: job for name, job in get_all_jobs().items() if name.startswith("stream_")}
STREAM_TABLES = ("rating_feed", "title_requests", "user_requests")


class StreamInputSimulator:
    """Simulate an input directory whose streaming tables arrive in randomly ordered batches."""

    def __init__(self, input_dir, tables, n_pieces=3):
        self.folder, self._n_pieces = input_dir, n_pieces
        self._waiting = {}
        for name, rows in tables.items():
            (input_dir / f"{name}.parquet").mkdir(parents=True)
            if name in STREAM_TABLES:
                self._waiting[name] = random.Random(name).sample(rows, len(rows))
            else:
                self._write(name, rows, 0)

    def deliver(self, batch_idx):
        for name, rows in self._waiting.items():
            self._write(name, rows[batch_idx :: self._n_pieces], batch_idx)
        return str(self.folder)

    def _write(self, name, rows, batch_idx):
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[name]),
            self.folder / f"{name}.parquet/{batch_idx}",
        )


def test_max_delay_drops_only_events_older_than_watermark(spark, tmp_path):
    input_dir = StreamInputSimulator(tmp_path / "in", edge_case_tables()).folder
    hour = timedelta(hours=1)
    for batch_idx, hour_offsets in enumerate([[100], [100, 90, 10]]):
        events = [
            (offset, 1, 7, 4.0, 0, START + offset * hour) for offset in hour_offsets
        ]
        request_rows = [
            (offset, 1, START + offset * hour) for offset in hour_offsets[batch_idx:]
        ]
        for name, rows in (("rating_feed", events), ("user_requests", request_rows)):
            pq.write_table(
                create_arrow_table(rows, TABLE_SCHEMAS[name]),
                input_dir / f"{name}.parquet/{batch_idx}",
            )
        job_dirs = str(input_dir), f"{tmp_path}/out"
        result_df = requests.stream_request_outcomes(
            spark, *job_dirs, max_delay="1 day"
        )
    assert collect_sorted_rows(result_df, "request_id", "event_id") == [
        (90, 90),
        (100, 100),
    ]


def test_model_refresh_recovers_to_same_model_after_failure(spark, tmp_path):
    baseline_dir = f"{tmp_path}/steady"
    interrupted_dir = f"{tmp_path}/stopped"
    simulator = StreamInputSimulator(tmp_path / "in", edge_case_tables(), n_pieces=2)
    input_dir = simulator.deliver(0)
    for output_dir in (baseline_dir, interrupted_dir):
        ratings.stream_model_refresh(spark, input_dir, output_dir)
    simulator.deliver(1)
    with stopped_before("movie_factors"):
        ratings.stream_model_refresh(spark, input_dir, interrupted_dir)
    model_after_failure = ModelStore(
        Outputs(spark, interrupted_dir), "live_model"
    ).load()
    assert (
        max(
            version
            for (version,) in collect_sorted_rows(model_after_failure.users, "version")
        )
        == 1
    )

    baseline, recovered = (
        ratings.stream_model_refresh(spark, input_dir, output_dir)
        .orderBy("side", "id")
        .toPandas()
        for output_dir in (baseline_dir, interrupted_dir)
    )
    assert baseline[["side", "id", "version"]].equals(
        recovered[["side", "id", "version"]]
    )
    expected_versions = dict.fromkeys(table(input_dir, "user_factors").user_id, 0)
    for batch_idx in range(2):
        events = pd.read_parquet(
            f"{input_dir}/rating_feed.parquet/{batch_idx}"
        ).dropna()
        expected_versions |= dict.fromkeys(
            events[events.rating.between(0.5, 5)].user_id, batch_idx + 1
        )
    assert (
        baseline[baseline.side == "user"].set_index("id").version.to_dict()
        == expected_versions
    )
    np.testing.assert_allclose(
        np.stack(baseline.features), np.stack(recovered.features), atol=1e-9
    )


def test_model_refresh_reduces_holdout_rmse(spark, tmp_path):
    sample_dir = data_folder("sf0.01")
    events = (
        table(sample_dir, "ratings")
        .rename(columns={"row_id": "event_id"})
        .assign(received_at=START)
    )
    tables = {
        name: table(sample_dir, name) for name in ("user_factors", "movie_factors")
    }
    tables["rating_feed"] = events[events.event_id % 5 > 0]
    simulator = StreamInputSimulator(
        tmp_path / "in",
        {name: pdf.to_dict("records") for name, pdf in tables.items()},
        2,
    )
    for batch_idx in range(2):
        ratings.stream_model_refresh(
            spark, simulator.deliver(batch_idx), f"{tmp_path}/out"
        )

    store = ModelStore(Outputs(spark, f"{tmp_path}/out"), "live_model")
    holdout_df = Inputs(spark, sample_dir).table("ratings").where("row_id % 5 = 0")
    errors = [
        predict_ratings(store.load(version), holdout_df).agg(rmse()).first()[0]
        for version in range(3)
    ]
    assert errors[0] > errors[1] > errors[2]
