"""Per-worker caching of expensive objects, and resource requests for the tasks that use them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.resource import (
    ExecutorResourceRequests,
    ResourceProfile,
    ResourceProfileBuilder,
    TaskResourceRequests,
)
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class EngineResources:
    """Per-engine resource requirements and a concurrency limit (`engines`; by default, as many as resources allow).

    A fractional `gpus` value, such as 0.25, lets several engines share a GPU. Setting `executor_gpus` gives the stage
    dedicated executors with that many GPUs, so the rest of the job holds none. This requires dynamic allocation.
    """

    cpus: int = 1
    gpus: float = 0.0
    engines: int = 0
    executor_gpus: int = 0
    gpu_discovery_script: str = ""
    gpu_vendor: str = ""

    def __post_init__(self):
        if self.cpus < 1 or min(self.gpus, self.engines, self.executor_gpus) < 0:
            raise ValueError(
                "an engine needs at least one CPU, and no amount may be negative"
            )
        if self.executor_gpus and not 0 < self.gpus <= self.executor_gpus:
            raise ValueError(
                "executors with GPUs need engines that use them, and no more than one executor has"
            )

    def profile(self) -> ResourceProfile | None:
        """Build the stage's resource profile, or return None if the default task resources are sufficient."""
        if self.cpus == 1 and not self.gpus:
            return None
        task_requests = TaskResourceRequests().cpus(self.cpus)
        builder = ResourceProfileBuilder()
        builder.require(
            task_requests.resource("gpu", self.gpus) if self.gpus else task_requests
        )
        if self.executor_gpus:
            executor_requests = ExecutorResourceRequests().cores(
                self.cpus * int(self.executor_gpus / self.gpus)
            )
            builder.require(
                executor_requests.resource(
                    "gpu",
                    self.executor_gpus,
                    self.gpu_discovery_script,
                    self.gpu_vendor,
                )
            )
        return builder.build


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, which does not support stage-level scheduling."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_assigned_gpus() -> tuple[str, ...]:
    """Return the GPU addresses assigned to the current task, so an engine factory can select its device."""
    context = TaskContext.get()
    return (
        tuple(context.resources()["gpu"].addresses)
        if context and "gpu" in context.resources()
        else ()
    )


def cache_per_worker[Engine](
    spark: SparkSession, factory: Callable[[], Engine]
) -> Callable[[], Engine]:
    """Return a getter, for use inside tasks, that lazily creates one object per Python worker with `factory`.

    The object is cached in a broadcast variable. A reused worker retains broadcasts while its tasks need them and
    releases them when it moves on to other work. The object is recreated only if a task's GPU assignment differs.
    """
    broadcast_cache = spark.sparkContext.broadcast({})

    def get_or_create() -> Engine:
        cache = broadcast_cache.value
        gpus = get_assigned_gpus()
        if gpus not in cache:
            cache.clear()
            cache[gpus] = factory()
        return cache[gpus]

    return get_or_create
