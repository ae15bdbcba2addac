"""Distribute the library so tasks can import it on executors where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from snapmart.files import FileSystem
from snapmart.session import make_unique_path

_LIBRARY_DIR = Path(__file__).parent
_ARCHIVE_NAME = "snapmart-task-code.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library sources and distribute them with ``addPyFile``, once per SparkContext.

    Skipped if the library is running from an archive, since it has already been distributed.
    """
    sc = spark.sparkContext
    with _shipping_lock:
        if not _LIBRARY_DIR.is_dir() or any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in _LIBRARY_DIR.rglob("*.py"):
                archive.writestr(
                    file.relative_to(_LIBRARY_DIR.parent).as_posix(), file.read_bytes()
                )
        path = f"{make_unique_path(spark, 'code')}/{_ARCHIVE_NAME}"
        FileSystem(spark, path).create(path, buffer.getvalue())
        sc.addPyFile(path)
