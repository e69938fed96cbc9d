"""Distribution of the library to executors so that their Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from bouncebook.runtime import files
from bouncebook.runtime.scratch import scratch_path

_PACKAGE = Path(__file__).resolve().parents[1]

_lock = threading.Lock()
_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's modules to all current and future executors, once per application.

    This is a no-op if the library already runs from an archive, as it does with ``--py-files``.
    """
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_applications or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        path = f"{scratch_path(spark)}.zip"
        files.create_file(spark, path, zip_buffer.getvalue())
        context.addPyFile(path)
        _shipped_applications.add(context.applicationId)
