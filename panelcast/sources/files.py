"""Output and scratch storage helpers for any Hadoop-compatible file system.

Results are written to a hidden staging path and renamed once complete. An output path therefore
either holds a complete result or does not exist, so a restarted job only needs an existence
check. Existing paths are never overwritten. As with streaming checkpoints, the file system must
support atomic folder renames.
"""

from __future__ import annotations

import io
import json
import posixpath
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import wraps
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

OUTPUT_ROOT = "spark.panelcast.output.dir"
_SHIPPING = threading.Lock()


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding staging paths and other hidden entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_timestamp() -> str:
    """Return the current UTC time as a sortable, filename-safe string."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new path under ``spark.panelcast.output.dir``.

    If that is unset, fall back to the checkpoint folder, the only location known to be shared.
    """
    if out_dir:
        return str(out_dir)
    root = (
        spark.conf.get(OUTPUT_ROOT, None)
        or f"{get_shared_folder(spark)}/panelcast-results"
    )
    return f"{root}/run-{uuid.uuid4().hex}"


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that is atomically renamed to ``path`` if the block succeeds."""
    fs, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target):
        raise FileExistsError(f"{path} exists already; choose another output folder")
    parent = posixpath.dirname(str(path).rstrip("/"))
    staging_path = posixpath.join(parent, f"_draft-{uuid.uuid4().hex}")
    _, staging = _resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
        if fs.exists(target):
            raise FileExistsError(f"another job wrote {path} in the meantime")
        if not fs.rename(staging, target):
            raise OSError(f"could not move the finished draft to {path}")
    except BaseException:
        fs.delete(staging, True)
        raise


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write a DataFrame as a Parquet table and read it back."""
    spark = rows.sparkSession
    with publishing(spark, path) as staging_path:
        rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(str(path))


class Scratch:
    """Context manager that deletes the scratch tables in its scope on exit.

    Every ``materialize`` call inside ``with Scratch() as scratch`` registers its table with the
    scope. Data needed afterwards must be written out or passed through ``scratch.keep``.
    """

    def __enter__(self) -> Scratch:
        self.tables: list[tuple[Any, Any]] = []
        self._outer = _OPEN_SCRATCH.get()
        _OPEN_SCRATCH.set(self)
        return self

    def __exit__(self, *_: object) -> None:
        _OPEN_SCRATCH.set(self._outer)
        for fs, hadoop_path in self.tables:
            fs.delete(hadoop_path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame in the outer scope, so it survives this scope's cleanup."""
        return _write_scratch_table(rows, self._outer)


_OPEN_SCRATCH: ContextVar[Scratch | None] = ContextVar("open_scratch", default=None)


def frees_scratch(job: Callable[..., Any]) -> Callable[..., Any]:
    """Wrap a job in a ``Scratch`` scope. Its result must be written out or held in memory."""

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> Any:
        with Scratch():
            return job(*args, **kwargs)

    return wrapper


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table in the shared folder and read it back.

    Unlike a cache, the table survives executor loss and gives Spark an accurate size for join
    planning. It is deleted when the enclosing ``Scratch`` scope exits or, if there is none, when
    the application exits.
    """
    return _write_scratch_table(rows, _OPEN_SCRATCH.get())


def _write_scratch_table(rows: DataFrame, scope: Scratch | None) -> DataFrame:
    spark = rows.sparkSession
    path = f"{get_shared_folder(spark)}/panelcast/scratch-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.tables.append((fs, hadoop_path))
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    path = f"{get_shared_folder(spark)}/panelcast/scratch-{uuid.uuid4().hex}"
    with Scratch() as scratch:
        scratch.tables.append(_resolve_hadoop_path(spark, path))
        yield path


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python tasks can import it.

    No-op if it was already distributed or was loaded from an archive, as with ``--py-files``.
    """
    with _SHIPPING:
        _ship_once(spark)


def _ship_once(spark: SparkSession) -> None:
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    archive_name = f"{package_dir.name}-{sc.applicationId}.zip"
    if not package_dir.is_dir() or any(
        path.endswith(archive_name) for path in sc.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{get_shared_folder(spark)}/panelcast/{archive_name}"
    write_bytes(spark, path, content.getvalue())
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    sc.addPyFile(absolute(spark, path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder to truncate lineage, preserving partitions and their order.

    The files are deleted by the enclosing ``Scratch`` scope, if any, or by Spark's context cleaner.
    """
    get_shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if scope := _OPEN_SCRATCH.get():
        path = (
            checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        scope.tables.append(_resolve_hadoop_path(rows.sparkSession, path))
    return checkpointed


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically write a small JSON document, such as a list of feature names."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode()
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file."""
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by ``write_json``."""
    return json.loads(read_bytes(spark, path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
