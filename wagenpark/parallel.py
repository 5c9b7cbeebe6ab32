"""Submit independent Spark jobs concurrently, so executors are not idle while one job's last tasks finish."""

from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_JOBS = 16


@contextmanager
def job_pool(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a `submit(job, *args)` function whose jobs inherit the caller's job group and tags.

    Jobs start in submission order, so a job can safely wait on an earlier one. Exiting blocks until all finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        yield lambda job, *args: pool.submit(
            inheritable_thread_target(spark)(job), *args
        )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few jobs concurrently and return their results in order. The first failure is raised after all finish."""
    with job_pool(spark) as submit:
        futures = [submit(job) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently[K, T](
    spark: SparkSession, job: Callable[[K], T], keys: Collection[K]
) -> dict[K, T]:
    """Run `job` concurrently for a few keys, such as tables or datasets, and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, [partial(job, key) for key in keys]),
            strict=True,
        )
    )
