"""Approximate split screening precedes exact scoring and must not change the trees, regardless of CPU or ties."""

import subprocess
from pathlib import Path

import numpy as np
import pytest

from tideloom.functions import boosting
from tideloom.models import trees

# Runs a fit from files outside Spark so that JVM options can be set, and prints the screening implementation used.
JAVA_SOURCE = """
import java.nio.file.*;
import scala.jdk.javaapi.CollectionConverters;
import tideloom.models.BoostedTrees;

class Grow {
    static scala.collection.Seq<Number> read(String name) throws Exception {
        return CollectionConverters.asScala(Files.lines(Path.of(name)).<Number>map(Double::valueOf).toList());
    }

    public static void main(String[] none) throws Exception {
        byte[] settings = Files.readAllBytes(Path.of("settings"));
        Files.write(Path.of("models"), new BoostedTrees().call(read("x"), read("y"), read("steps"), settings));
        var screen = BoostedTrees.class.getDeclaredField("SCREEN");
        screen.setAccessible(true);
        System.out.print(screen.get(null).getClass().getSimpleName());
    }
}
"""
VECTOR_MODULE_FLAG = "--add-modules=jdk.incubator.vector"


@pytest.mark.parametrize(
    "options",
    [[VECTOR_MODULE_FLAG], [VECTOR_MODULE_FLAG, "-XX:MaxVectorSize=16"], []],
    ids=["wide", "narrow", "none"],
)
def test_trees_with_tied_splits_match_numpy_for_any_vector_width(
    spark, tmp_path, options
):
    rng = np.random.default_rng(1)
    steps = [0, 1]
    settings = trees.TreeSettings(40, 4, learning_rate=0.9)
    noise = rng.normal(size=320)
    weekday = np.arange(320) % 7
    x = np.column_stack([weekday >= 5, noise, -noise, weekday, noise.round(), noise])
    y = 1e6 * (weekday >= 5) + (noise > 0.5)
    java_home, class_path = map(
        spark._jvm.System.getProperty, ("java.home", "java.class.path")
    )
    for name, values in {"x": x.ravel(), "y": y, "steps": steps}.items():
        np.savetxt(tmp_path / name, values)
    (tmp_path / "settings").write_bytes(trees.pack_settings(settings, 6))
    (tmp_path / "trees.jar").write_bytes(boosting._jar(java_home, class_path))
    (tmp_path / "Grow.java").write_text(JAVA_SOURCE)

    command = [
        Path(java_home, "bin", "java"),
        *options,
        "-cp",
        f"trees.jar:{class_path}",
        "Grow.java",
    ]
    screen_class = subprocess.run(
        command, cwd=tmp_path, check=True, capture_output=True, text=True, timeout=300
    ).stdout
    vector_bits = (
        spark._jvm.jdk.incubator.vector.VectorShape.preferredShape().vectorBitSize()
    )
    assert screen_class == (
        "WideScreen"
        if options == [VECTOR_MODULE_FLAG] and vector_bits >= 256
        else "Screen"
    )
    expected_models = trees.fit(
        [(trees.bin_features(x, settings.max_bins), y[h:]) for h in steps], settings
    )
    for model, expected in zip(
        trees.unpack_models((tmp_path / "models").read_bytes(), settings, 6),
        expected_models,
        strict=True,
    ):
        np.testing.assert_equal(vars(model), vars(expected))
