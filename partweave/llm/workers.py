"""Make this package importable in the Python processes of the executors."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Nothing is sent when the package itself runs from an archive, which spark-submit
    has then distributed already.
    """
    context = spark.sparkContext
    root = Path(__file__).resolve().parents[1]
    if context.applicationId in _SHIPPED or not root.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="partweave-")) / "partweave-package.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for file in sorted(root.rglob("*.py")):
            z.write(file, file.relative_to(root.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def in_portions(texts: list[str], characters: int = 3_000_000) -> Iterator[list[str]]:
    """Cut a batch into runs of about so many characters, since a batch of long texts is large."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion
