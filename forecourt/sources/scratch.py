"""Scratch tables on shared storage.

Reused intermediate results are materialized once as Parquet under ``spark.checkpoint.dir``.
Unlike cached blocks, these tables survive executor loss, support column pruning in downstream
steps, and give the planner accurate size statistics. They are deleted when the application ends
or when the ``scratch_scope`` in which they were created exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import ForecourtError
from forecourt.sources.files import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    ``compression`` overrides the session's Parquet codec, which is useful for large tables.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the scratch folder."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this block on exit. Needed in long-running applications."""
    folder = TemporaryFolder(spark, _resolve_shared_folder(spark))
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = _resolve_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    if key not in _application_folders:
        _application_folders[key] = TemporaryFolder(spark, shared_folder)
    return _application_folders[key]


def _resolve_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ForecourtError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
