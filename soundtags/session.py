"""Session construction and the shared work folder.

Jobs that write models, reports, stream checkpoints or lineage cuts put them
under the folder the cluster names in ``spark.checkpoint.dir``. Only a local
session without that setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def build_session(app_name: str = "soundtags", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings these jobs assume (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``).

    A local-mode session without the setting gets a fresh scratch folder, which
    also becomes its checkpoint folder. A cluster session without it is an
    error: machine-local folders are not visible to every executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_ROOT:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder every executor can reach"
            )
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="soundtags-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(_LOCAL_ROOT[key], "checkpoints"))
    return _LOCAL_ROOT[key]


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder, for one run's output."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def ship_code() -> None:
    """Send this package's Python functions to executors by value.

    Tasks that run Python (the audio jobs) then need no copy of the package
    installed on the workers: the functions travel inside the task.
    """
    import soundtags

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(soundtags)
