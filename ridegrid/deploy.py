"""Ship this package to the executors of a running session.

Arrow-batched Python steps (``mapInPandas``) run in Python workers on the
executors, which must be able to import ``ridegrid``.  On a cluster the package
is normally passed with ``--py-files``; :func:`ship_package` does the same for
an existing session by zipping the package on the driver and handing it to
``SparkContext.addPyFile``, once per session.  The steps that run Python on the
executors call it before they start.
"""
from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of this package to the session's Python path on every executor, once per application."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    build = tempfile.mkdtemp(prefix="ridegrid-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(build, "ridegrid"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)
