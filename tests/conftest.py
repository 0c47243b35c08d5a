import pytest

from tests.odd_tables import edge_case_tables
from tests.support import data_folder, build_local_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Write the edge-case tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables())


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def at_scale(setting, monkeypatch):
    """Lower the size thresholds so that small tables exercise the large-scale code paths."""
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    overrides = {
        "joins.SAMPLE_FRACTION": 1.0,
        "sampling.BAND_DEVIATIONS": 0.1,
        "sampling.MAX_BINS": 16,
        "search.scan.QUERIES_PER_TILE": 64,
        "search.dense.BLOCK_NUMBERS": 400,
        "search.dense.SPARE_COPIES": 2,
        "search.sparse.ONE_BLOCK_ENTRIES": 0,
        "search.sparse.POSTINGS_PER_BLOCK": 64,
        "search.accumulate.MAX_SHORT_TERMS": 6,
        "search.accumulate.ENTRIES_PER_BLOCK": 300,
        "search.pairs.VECTORS_PER_STRIPE": 16,
        "ridge.ROWS_PER_TILE": 1_000,
        "ridge.MAX_ROWS_PER_ID": 50,
        "tiled_scoring.ROWS_PER_TILE": 500,
        "co_liking.HEAVY_USER_LIKES": 12,
        "co_liking.BASKET_SIZE": 4,
        "co_liking.PARTNERS_PER_TILE": 300,
        "graph.LAST_EDGES": 3,
        "graph.FRONTIERS_PER_TABLE": 2,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(f"reelrank.operators.{name}", value)


@pytest.fixture(params=["small", "large"])
def either_path(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "large":
        request.getfixturevalue("at_scale")


@pytest.fixture
def folder(request):
    """Return the input directory for the test parameter: ``odd`` (edge cases) or a scale factor."""
    return (
        request.getfixturevalue("odd")
        if request.param == "odd"
        else data_folder(request.param)
    )


@pytest.fixture(scope="session")
def sample():
    """Return the directory of a sample dataset that is large enough for model training."""
    return data_folder("sf0.01")
