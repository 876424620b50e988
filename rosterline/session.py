"""Spark session setup, shared scratch storage and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from rosterline.sources.folders import Folder

# Spark configuration the jobs are tuned for. None of these settings affect results.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A batch runs dozens of queries that share most of their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Small row groups, with size checks from the first row, keep very wide rows within task memory.
SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
}

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def build_session(app_name: str = "rosterline") -> SparkSession:
    """Start a session with ``SETTINGS``; spark-submit supplies the master and the resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured in ``spark.checkpoint.dir``.

    The checkpoint directory may be unset only in local mode, which uses a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rosterline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder inside the shared folder.

    It is deleted when the enclosing ``scratch_scope`` exits, or else when the application ends.
    """
    folder = Folder(spark, get_shared_folder(spark)) / f"rosterline-{uuid.uuid4().hex}"
    if scope := _SCRATCH_SCOPE.get():
        scope.enter_context(folder.created_for_a_while())
    else:
        folder.create_for_this_application()
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the block."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, so the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has accurate size
    statistics that Spark can use to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.options(**SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_task_count(spark: SparkSession) -> int:
    """Return the parallelism for stages that do far more work than their input size suggests.

    Adaptive execution sizes partitions by input alone, and would give such stages too few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
