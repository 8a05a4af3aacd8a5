"""Distribution of this package to a cluster's Python workers."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from faturix.runtime import files
from faturix.runtime.scratch import get_shared_dir

_PACKAGE = Path(__file__).resolve().parents[1]

_shipped_contexts = WeakSet()
_lock = threading.Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to executors so they can import it without installing it.

    A package imported from a zip archive is assumed to be distributed already and is skipped.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        shared_dir = get_shared_dir(spark)
        fs = files.FileSystem(spark, shared_dir)
        path = files.join(
            fs.session_folder(shared_dir, "code"),
            f"{files.unique_name(_PACKAGE.name)}.zip",
        )
        fs.write(path, _zip_package())
        spark.sparkContext.addPyFile(fs.qualified(path))
        _shipped_contexts.add(spark.sparkContext)
