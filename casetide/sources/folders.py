"""File operations and temporary storage on any Hadoop-compatible shared file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from casetide.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("steps", default=None)


class SharedPath:
    """Hadoop FileSystem wrapper for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for use outside Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        """Read a small UTF-8 file, stripping any byte order mark."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, name: str) -> None:
        """Rename the file within its parent folder."""
        if not self._files.rename(
            self._path, self._new_path(self._path.getParent(), name)
        ):
            raise OSError(f"Could not rename {self} to {name}")

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._path, False).close()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty temporary folder on shared storage, deleted when the application exits."""
        temp_dir = cls(spark, new_temp_path(spark, "step"))
        temp_dir._files.mkdirs(temp_dir._path)
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir

    def _discard(self) -> None:
        """Delete this folder only if it was created by :meth:`scratch`."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="casetide-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Compute a DataFrame once by writing it to Parquet on shared storage and reading it back.

    Unlike caching, this survives executor loss and truncates the lineage. The files are deleted
    when the enclosing :func:`temporary_steps` block exits. If there is no such block or ``lasting``
    is true, they are deleted when the application exits.
    """
    spark = df.sparkSession
    temp_dir = SharedPath.scratch(df.sparkSession)
    if (stack := _cleanup_stack.get()) and not lasting:
        stack.callback(temp_dir._discard)
    df.write.mode("append").parquet(str(temp_dir))
    return spark.read.schema(df.schema).parquet(str(temp_dir))


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the tables materialized within the block so they do not accumulate."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield
