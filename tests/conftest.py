import os
import random
from pathlib import Path
from threading import Event, Thread
from unittest.mock import patch

import pytest

from rosterloom.operators import skew
from rosterloom.session import build_session
from rosterloom.sources.inputs import SCHEMAS
from rosterloom.sources.tables import Store
from tests.helpers import add_input_file, load, settings, write_inputs
from tests.made_up import make_edge_case_tables

# Prevent small test tables from being broadcast or coalesced into a single partition.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


def get_sample_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}"


def pytest_addoption(parser):
    parser.addoption(
        "--thorough",
        action="store_true",
        help="compare every job on three data folders instead of one that mixes them",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        thorough = metafunc.config.getoption("thorough", False)
        datasets = ["sample", "awkward", "empty"] if thorough else ["mixed"]
        metafunc.parametrize("data_dir", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "3",
            # This zone has a DST transition on the night of a run, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Force small tables to use the same query plans and salting as large ones."""
    with settings(spark, LARGE_DATA_SETTINGS), patch.object(skew, "_MIN_PIECE_ROWS", 1):
        yield


@pytest.fixture
def losses(spark):
    """Simulate executor loss by dropping one map output per shuffle; yield affected shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    rng = random.Random(0)
    affected_ids = []
    stop_event = Event()

    def drop_map_outputs(next_shuffle_id: int) -> None:
        pending_ids = set()
        while not stop_event.wait(0.005):
            while any(
                map(
                    tracker.containsShuffle, range(next_shuffle_id, next_shuffle_id + 4)
                )
            ):
                pending_ids.add(next_shuffle_id)
                next_shuffle_id += 1
            for shuffle_id in list(filter(tracker.containsShuffle, pending_ids)):
                status = tracker.shuffleStatuses().apply(shuffle_id)
                if (
                    (num_outputs := status.numAvailableMapOutputs())
                    == len(status.mapStatuses())
                    > 0
                ):
                    map_index = rng.randrange(num_outputs)
                    tracker.unregisterMapOutput(
                        shuffle_id,
                        map_index,
                        status.mapStatuses()[map_index].location(),
                    )
                    pending_ids.remove(shuffle_id)
                    affected_ids.append(shuffle_id)

    first_shuffle_id = spark.sparkContext._jsc.sc().newShuffleId()
    thread = Thread(target=drop_map_outputs, args=[first_shuffle_id])
    thread.start()
    yield affected_ids
    stop_event.set()
    thread.join()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "out")


@pytest.fixture(scope="session")
def sample_dir():
    return str(get_sample_dir(0.01))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory):
    """Combine the smallest sample with edge-case rows, which take precedence on slug conflicts."""
    sample_path = get_sample_dir(0.001)
    edge_case_tables = make_edge_case_tables(seed=2)
    input_dir = write_inputs(tmp_path_factory.mktemp("mixed"), **edge_case_tables)
    for name, rows in edge_case_tables.items():
        edge_case_slugs = {row["slug"] for row in rows if "slug" in row}
        add_input_file(
            input_dir,
            name,
            [
                row
                for row in load(sample_path, name)
                if row.get("slug") not in edge_case_slugs
            ],
        )
    return input_dir


@pytest.fixture
def data_dir(request):
    """Return an input directory for job comparisons. Edge-case data uses large-table plans."""
    if request.param in ("awkward", "mixed"):
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
