"""Distribute this package so that a session's Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from seatledger.sources.filesystem import Location
from seatledger.sources.scratch import new_scratch_path

_PACKAGE = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to the executors, once per application.

    Does nothing if the package was imported from an archive, since ``--py-files`` has already
    distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE.parent)), source.read_bytes()
                )
        target = Location(spark, new_scratch_path(spark, "package") + ".zip")
        target.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(target.uri)
        _shipped_app_ids.add(sc.applicationId)
