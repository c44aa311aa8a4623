"""Saving and loading models with their vocabulary.

Every save writes a version of its own below ``versions/``; a line in
``published/``, which appears at once and last, makes it the model that readers
get. A reader during a save gets the earlier model or the new one, never parts of
both, and earlier versions stay readable. A version of a multi-label model has

- ``forests/``  one MLlib ``RandomForestClassificationModel`` per label, in
  folders ``000``, ``001``, ... in label order
- ``labels/``   the label names, one per line, in model order
- ``features/`` the feature column names, one per line, in model order
- ``thresholds/`` the score from which each label is present, one per line; empty
  for a model without tuned thresholds

and one of a single-label model ``pipeline/``, ``features/`` and ``classes/``, whose
lines are JSON texts, as classes may hold spaces and line breaks.
Everything goes through Spark's writers and readers, so the folder may live
on any file system the cluster reaches. Loading a missing model, or one
whose label list is empty, is an error.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from soundtags.operators.forest_arrays import read_forests
from soundtags.operators.model import MultiLabelModel, SingleLabelModel, write_forests


def _write_lines(spark: SparkSession, lines: list[str], path: str) -> None:
    rows = [(i, s) for i, s in enumerate(lines)]
    df = spark.createDataFrame(rows, "i int, value string").orderBy("i").select("value")
    # A name list is as long as the schema is wide: one small file.
    df.coalesce(1).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> list[str]:
    """Lines of a small text file or folder, stripped, blanks skipped, in
    file order."""
    df = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    rows = df.orderBy("_pos").select("value").collect()
    return [r.value.strip() for r in rows if r.value is not None and r.value.strip()]


def _copy_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a saved folder with Hadoop's file system API (any cluster store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    src_fs = src_path.getFileSystem(conf)
    dst_fs = dst_path.getFileSystem(conf)
    if dst_fs.exists(dst_path):
        raise FileExistsError(f"{dst} exists; save to a new folder")
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(src_fs, src_path, dst_fs, dst_path, False, conf):
        raise OSError(f"could not copy {src} to {dst}")


def new_version(path: str) -> str:
    """The folder of a version that is not yet published. Names sort by time."""
    return f"{path.rstrip('/')}/versions/{time.time_ns():020d}-{uuid.uuid4().hex}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the one that readers get."""
    path, name = version.rsplit("/versions/", 1)
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.mode("append").text(f"{path}/published")


def published_version(spark: SparkSession, path: str) -> str:
    """The folder of the last published version; an error where there is none."""
    path = path.rstrip("/")
    try:
        name = spark.read.text(f"{path}/published").agg(F.max("value")).first()[0]
    except AnalysisException as e:
        raise _missing(e, f"model not found at {path}") from e
    if name is None:
        raise FileNotFoundError(f"model not found at {path}")
    return f"{path}/versions/{name}"


def save_model(spark: SparkSession, model: MultiLabelModel, path: str) -> str:
    """Save forests, names and thresholds together, as a new version of ``path``.
    A model loaded from disk whose forests were never needed in memory is saved by
    copying its forest folder, which is much cheaper than rebuilding the trees."""
    version = new_version(path)
    if model.has_fitted_forests() or model.path is None:
        write_forests(model.forests, f"{version}/forests")
    else:
        _copy_folder(spark, f"{model.path}/forests", f"{version}/forests")
    _write_lines(spark, model.features, f"{version}/features")
    _write_lines(spark, [repr(float(t)) for t in model.thresholds or ()], f"{version}/thresholds")
    _write_lines(spark, model.labels, f"{version}/labels")
    publish(spark, version)
    if model.arrays is None:
        model.arrays = read_forests(spark, f"{version}/forests", len(model.labels))
    if model.path is None:
        model.path = version
    return path.rstrip("/")


def _missing(error: AnalysisException, message: str) -> Exception:
    """FileNotFoundError where a path does not exist, else the error itself."""
    return FileNotFoundError(message) if error.getCondition() == "PATH_NOT_FOUND" else error


def load_model(spark: SparkSession, path: str, labels_path: str | None = None) -> MultiLabelModel:
    """Load the published version of a multi-label model; ``labels_path`` overrides
    the saved label file. Fails when the model or the labels are missing or the
    label list is empty or does not match the number of forests. The forests are
    read as flat arrays; their MLlib objects load only when asked for."""
    version = published_version(spark, path)
    # A published model that cannot be read is an error of its own.
    names = read_lines(spark, f"{version}/labels")
    arrays = read_forests(spark, f"{version}/forests", len(names))
    labels = names
    if labels_path:
        try:
            labels = read_lines(spark, labels_path)
        except AnalysisException as e:
            raise _missing(e, f"label names not found at {labels_path}") from e
    if not labels:
        raise ValueError("the label list is empty")
    if len(labels) != len(names):
        raise ValueError(f"{len(labels)} labels for {len(names)} forests")
    thresholds = [float(t) for t in read_lines(spark, f"{version}/thresholds")]
    return MultiLabelModel(None, labels, read_lines(spark, f"{version}/features"), arrays, version, thresholds or None)


def save_single_label(spark: SparkSession, model: SingleLabelModel, path: str) -> str:
    """Save a class forest with its class names, as a new version of ``path``."""
    version = new_version(path)
    model.pipeline.write().save(f"{version}/pipeline")
    _write_lines(spark, model.features, f"{version}/features")
    _write_lines(spark, [json.dumps(c) for c in model.classes], f"{version}/classes")
    publish(spark, version)
    return path.rstrip("/")


def load_single_label(spark: SparkSession, path: str) -> SingleLabelModel:
    version = published_version(spark, path)
    classes = [json.loads(c) for c in read_lines(spark, f"{version}/classes")]
    if not classes:
        raise ValueError("the class list is empty")
    return SingleLabelModel(PipelineModel.load(f"{version}/pipeline"), classes, read_lines(spark, f"{version}/features"))
