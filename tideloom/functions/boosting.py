"""Gradient boosting as a Java UDF, so executors train the trees without leaving the JVM."""

import io
import logging
import shutil
import subprocess
import tempfile
import threading
import zipfile
from functools import cache
from importlib.resources import as_file, files
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tideloom.models.trees import TreeSettings, pack_settings

logger = logging.getLogger(__name__)

_UDF_NAME = "tideloom_boosted_trees"
_COMPILER_OPTIONS = (
    "-J-Xmx128m",
    "-proc:none",
    "-nowarn",
    "--add-modules=jdk.incubator.vector",
)

_registration_lock = threading.Lock()
_registered: WeakSet[SparkSession] = WeakSet()


def boosted_trees(
    spark: SparkSession,
    features: Column,
    values: Column,
    steps: Column,
    n_features: int,
    settings: TreeSettings,
) -> Column | None:
    """Return a column of serialised models, one per forecast step, to be read with ``unpack_models``.

    The model for step ``h`` uses ``values[i + h]`` as the label for row ``i`` of ``features``.
    The UDF is compiled on first use. Returns None if the driver's Java installation has no compiler.
    """
    with _registration_lock:
        if spark not in _registered:
            jar = _jar(
                *map(spark._jvm.System.getProperty, ("java.home", "java.class.path"))
            )
            if jar is None:
                return None
            _register_udf(spark, jar)
    return F.call_udf(
        _UDF_NAME,
        F.flatten(features),
        values,
        steps,
        F.lit(pack_settings(settings, n_features)),
    )


def _register_udf(spark: SparkSession, jar: bytes) -> None:
    with tempfile.TemporaryDirectory(prefix="tideloom-") as tmp_dir:
        jar_path = Path(tmp_dir, f"{_UDF_NAME}.jar")
        jar_path.write_bytes(jar)
        spark._jsparkSession.addArtifact(jar_path.as_uri())
    spark.udf.registerJavaFunction(
        _UDF_NAME, "tideloom.models.BoostedTrees", BinaryType()
    )
    _registered.add(spark)


@cache
def _jar(java_home: str, class_path: str) -> bytes | None:
    compiler = shutil.which("javac", path=Path(java_home, "bin"))
    if compiler is None:
        logger.warning(
            "%s has no javac, so boosted trees are grown with NumPy, which is much slower",
            java_home,
        )
        return None
    source = files("tideloom.models") / "BoostedTrees.java"
    jar_buffer = io.BytesIO()
    with tempfile.TemporaryDirectory(prefix="tideloom-") as build_dir, as_file(
        source
    ) as source_path:
        subprocess.run(
            [
                compiler,
                *_COMPILER_OPTIONS,
                "-cp",
                class_path,
                "-d",
                build_dir,
                source_path,
            ],
            check=True,
        )
        with zipfile.ZipFile(jar_buffer, "w") as archive:
            for class_file in Path(build_dir).rglob("*.class"):
                archive.write(class_file, class_file.relative_to(build_dir))
    return jar_buffer.getvalue()
