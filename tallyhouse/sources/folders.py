"""Path and folder utilities for the cluster's shared file system."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrameWriter, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def configure_shared_folder(spark: SparkSession) -> str:
    """Return the session's folder for intermediate data, and use it as the checkpoint directory if none is set.

    Only local sessions can fall back to a temporary folder: on a cluster it would be lost along with its node.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for jobs with no configured output location."""
    return f"{configure_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    path = _hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in _file_system(spark, path).globStatus(path) or ()
    )


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to an absolute URI, using the session's default file system unless the path specifies another."""
    return _qualify_path(spark, path).toUri().toASCIIString()


def total_bytes(spark: SparkSession, folders: Iterable[str]) -> int:
    """Return the total size in bytes of all files under ``folders``."""
    paths = (_hadoop_path(spark, folder) for folder in folders)
    return sum(
        _file_system(spark, path).getContentSummary(path).getLength() for path in paths
    )


class TemporaryWorkspace:
    """A unique scratch folder that the caller can clean up with ``remove``."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = new_workspace_path(spark, prefix)
        self._made = _hadoop_path(spark, self.path)
        self._file_system = _file_system(spark, self._made)

    def remove(self) -> None:
        """Recursively delete the workspace."""
        self._file_system.delete(self._made, True)


@contextmanager
def published_as(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging folder to write to, and rename it to ``target`` on success.

    Readers never see partial output. On failure, the staging folder is deleted.
    """
    staging_folder = f"{target.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    staging_path = _hadoop_path(spark, staging_folder)
    target_path = _hadoop_path(spark, target)
    fs = _file_system(spark, staging_path)
    try:
        yield staging_folder
        if fs.exists(target_path) or not fs.rename(staging_path, target_path):
            raise OSError(f"could not publish {target}; is another run writing there?")
    except Exception:
        fs.delete(staging_path, True)
        raise


def write_text_as(
    spark: SparkSession, writer: DataFrameWriter, target: str, extension: str
) -> None:
    """Publish uncompressed text files to the new folder ``target``, replacing the ``.txt`` suffix with ``extension``."""
    with published_as(spark, _qualify_path(spark, target).toString()) as staging_folder:
        writer.text(staging_folder, compression="none")
        staging_path = _hadoop_path(spark, staging_folder)
        fs = _file_system(spark, staging_path)
        for file_path in (status.getPath() for status in fs.listStatus(staging_path)):
            if (path_str := file_path.toString()).endswith(".txt"):
                if not fs.rename(
                    file_path,
                    _hadoop_path(spark, path_str.removesuffix(".txt") + extension),
                ):
                    raise OSError(f"could not rename {path_str}")


def _qualify_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, str(path))
    return _file_system(spark, hadoop_path).makeQualified(hadoop_path)


def _hadoop_path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _file_system(spark: SparkSession, path):
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
