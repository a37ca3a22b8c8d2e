"""File utilities that work on any Hadoop-compatible file system."""

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def file_metadata(name: str) -> Column:
    """Return the URL-decoded ``file_name`` or ``file_path`` of a row's source file."""
    return F.url_decode(F.replace(f"_metadata.{name}", F.lit("+"), F.lit("%2B"))).alias(
        name
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character for character in path
    )


def file_identity(id_col: str) -> list[Column]:
    """Return the ID, ``file_name`` and ``received_at`` of a row's source file. An overwritten file gets a new ID."""
    modified_at = F.col("_metadata.file_modification_time")
    return [
        F.xxhash64("_metadata.file_path", modified_at).alias(id_col),
        file_metadata("file_name"),
        modified_at.cast("timestamp_ntz").alias("received_at"),
    ]


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _handles(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def is_file(self) -> bool:
        file_system, path = self._handles()
        return file_system.isFile(path)

    def glob(self, pattern: str) -> list[tuple[str, ...]]:
        """Return each glob match as a tuple of path components relative to this directory."""
        file_system, path = (
            Folder(self.spark, escape_glob(self.path)) / pattern
        )._handles()
        depth = pattern.count("/") + 1
        matches = file_system.globStatus(path) or []
        return [
            tuple(match.getPath().toString().split("/")[-depth:]) for match in matches
        ]

    def rename(self, name: str, new_name: str) -> None:
        file_system, path = (self / name)._handles()
        if not file_system.rename(path, (self / new_name)._handles()[1]):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def temporary_child(self, name: str) -> "Folder":
        """Create a subdirectory that is deleted when the application exits. It must not already exist."""
        child = self / name
        file_system, path = child._handles()
        if file_system.exists(path):
            raise FileExistsError(child.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
        return child

    def read_note(self, name: str) -> str | None:
        """Return the contents of a small marker file in this directory, or None if it does not exist."""
        file_system, path = (self / name)._handles()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        file_system, path = (self / name)._handles()
        stream = file_system.create(path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
