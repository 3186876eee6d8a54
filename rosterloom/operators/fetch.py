"""Distributed fetching of a crawl frontier, with a cluster-wide limit on concurrent requests."""

import math
import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterloom.operators.frontier import MAX_REDIRECTS
from rosterloom.sources.files import list_names
from rosterloom.sources.formats import PARQUET
from rosterloom.sources.scratch import is_local, new_scratch_path, spill

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a URL and a 1-based attempt number, and returns the status, the body and, for a
# redirect, the absolute target URL. It raises if there is no response. It is pickled to the
# executors and called from multiple threads.
Fetcher = Callable[[str, int], tuple[int, str] | tuple[int, str, str | None]]

REQUEST_COLUMNS = (
    "requested_url string, attempt int, fetched_at timestamp_ntz, elapsed_ms int, status int, "
    "error string, redirect_to string, html string, is_last boolean"
)
_ROWS_PER_BATCH = 256
_MAX_ROWS_PER_TASK = 16


class RetryPolicy(NamedTuple):
    """Retry settings for transport errors, with exponential backoff.

    ``when_busy`` also retries throttling (429) and server errors (5xx). Otherwise they are final.
    """

    times: int = 3
    backoff_seconds: float = 1.0
    when_busy: bool = True

    def applies_to(self, status: int | None) -> bool:
        return status is None or (self.when_busy and (status == 429 or status >= 500))


def _send_request(fetcher: Fetcher, url: str, attempt: int) -> dict:
    started_at = datetime.now(UTC).replace(tzinfo=None)
    timer_start = time.monotonic()
    try:
        response = dict(zip(("status", "html", "redirect_to"), fetcher(url, attempt)))
    except Exception as exc:
        response = {"error": str(exc) or type(exc).__name__}
    timing = {
        "fetched_at": started_at,
        "elapsed_ms": int((time.monotonic() - timer_start) * 1000),
    }
    return {"requested_url": url, "attempt": attempt, **timing, **response}


def _fetch_with_retries(
    fetcher: Fetcher, retries: RetryPolicy, row: dict
) -> list[dict]:
    """Fetch a row's URL and return one record per request. Retries restart the redirect chain."""
    requests = []
    for attempt in range(1, retries.times + 2):
        if requests:
            time.sleep(retries.backoff_seconds * 2 ** (attempt - 2))
        url = row["url"]
        for _ in range(MAX_REDIRECTS + 1):
            requests.append(_send_request(fetcher, url, attempt))
            if (url := requests[-1].get("redirect_to")) is None:
                break
        if not retries.applies_to(requests[-1].get("status")):
            break
    return [
        row | request | {"is_last": request is requests[-1]} for request in requests
    ]


def _flat_map_threaded(
    func: Callable, rows: Iterator[dict], num_threads: int
) -> Iterator[dict]:
    """Flat-map ``func`` over ``rows`` in a thread pool, buffering few results to bound memory.

    Each thread pulls its own next row, so a slow request does not block the others. Results are
    returned in batches because waking another thread costs more than logging a request.
    """
    rows_lock = Lock()

    def next_row() -> dict | None:
        with rows_lock:
            return next(rows, None)

    def process_batch() -> list[list[dict]]:
        return [func(row) for row in islice(iter(next_row, None), _MAX_ROWS_PER_TASK)]

    with ThreadPoolExecutor(num_threads) as pool:
        running = {pool.submit(process_batch) for _ in range(num_threads)}
        while running:
            done, running = wait(running, return_when=FIRST_COMPLETED)
            for future in done:
                if results := future.result():
                    running.add(pool.submit(process_batch))
                    yield from chain.from_iterable(results)


def fetch_pages(
    frontier: DataFrame,
    fetcher: Fetcher,
    max_concurrency: int = 100,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch each row's ``url``, returning one row per request with ``is_last`` on the final one.

    Redirects are followed and logged as separate requests. ``max_concurrency`` threads are divided
    among the tasks, so the limit applies cluster-wide. Every action on the result repeats the
    requests, so write it once and read it back.
    """
    sc = frontier.sparkSession.sparkContext
    if max_concurrency < 1:
        raise ValueError("max_open must be at least 1")
    speculation_enabled = (
        sc.getConf().get("spark.speculation", "false").lower() == "true"
    )
    if speculation_enabled and not is_local(frontier.sparkSession):
        raise ValueError(
            "turn spark.speculation off: copies of a task would exceed the cap"
        )
    num_tasks = min(max_concurrency, sc.defaultParallelism)
    schema = StructType([*frontier.schema, *StructType.fromDDL(REQUEST_COLUMNS)])
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_threads = len(
            range(TaskContext.get().partitionId(), max_concurrency, num_tasks)
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        requests = _flat_map_threaded(
            partial(_fetch_with_retries, fetcher, retries), rows, num_threads
        )
        while chunk := list(islice(requests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return frontier.repartition(num_tasks, "url").mapInArrow(fetch_partition, schema)


def iter_pending_batches(
    frontier: DataFrame, fetched: DataFrame, wave_size: int
) -> Iterator[DataFrame]:
    """Yield distinct rows whose ``url`` is not in ``fetched``, in batches of about ``wave_size``.

    Writing each batch before starting the next limits what an interrupted crawl must refetch.
    Pending rows are written partitioned by batch, so each batch reads only its own partition.
    """
    pending = spill(
        frontier.distinct().join(fetched.select("url").distinct(), "url", "left_anti")
    )
    num_batches = math.ceil(pending.count() / wave_size)
    if num_batches <= 1:
        yield from [pending] * num_batches
        return
    spark = frontier.sparkSession
    scratch_path = new_scratch_path(frontier.sparkSession)
    batched = pending.withColumn("wave", pmod(xxhash64("url"), lit(num_batches)))
    PARQUET.write(batched.repartition("wave"), scratch_path, "wave")
    for partition_dir in list_names(spark, scratch_path):
        yield PARQUET.read(spark, f"{scratch_path}/{partition_dir}", pending.schema)
