"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "demandsmith.output.dir"


def build_session(master: str | None = None, app_name: str = "demandsmith",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable by Python workers (once per application).

    Executors unpickle the functions of ``mapInPandas`` by module name, so the
    package travels to them as a zip through ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    import demandsmith

    pkg_dir = os.path.dirname(os.path.abspath(demandsmith.__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="demandsmith-code-"), "demandsmith.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    A local session without one gets a fresh folder of its own; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="demandsmith-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no path is given."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/demandsmith-tables"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, never used folder for one run's output of ``name``."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex}"
