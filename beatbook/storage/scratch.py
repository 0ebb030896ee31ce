"""Per-application scratch space under the shared folder configured by ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They survive executor loss, truncate the
lineage of iterative jobs, and have a known size, so Spark broadcasts them only when they are small.
"""

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from beatbook.storage.files import OwnFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_lock = threading.RLock()
_application_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, also setting it as MLlib's checkpoint directory if none is set.

    The setting is optional only in local mode, which defaults to a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    with _lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
                )
            sc.setCheckpointDir(
                configured_dir
                or _create_folder_with_exit_cleanup(
                    spark, f"file://{tempfile.gettempdir()}"
                )
            )
        return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up when the enclosing `scratch_scope` ends or otherwise on application exit."""
    return _register_in_scope(
        OwnFolder.within(spark, _get_application_folder(spark), prefix)
    ).path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once by writing it to scratch space as Parquet and reading it back."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike `materialize`, this preserves partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # Spark has just created this checkpoint folder and by default never cleans it up.
    folder = OwnFolder(
        df.sparkSession,
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
    _register_in_scope(folder).remove_at_exit()
    return checkpointed_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in streaming jobs."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _get_application_folder(spark: SparkSession) -> str:
    with _lock:
        parent = get_shared_folder(spark)
        cache_key = (spark.sparkContext.applicationId, parent)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = _create_folder_with_exit_cleanup(
                spark, parent
            )
        return _application_folders[cache_key]


def _create_folder_with_exit_cleanup(spark: SparkSession, parent: str) -> str:
    folder = OwnFolder.within(spark, parent, "beatbook")
    folder.remove_at_exit()
    return folder.path


def _register_in_scope(folder: OwnFolder) -> OwnFolder:
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder
