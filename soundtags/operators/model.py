"""Random forest models: one binary forest per sound label, or one
multi-class forest over the single-label class.

Features travel as one ``array<double>`` column and become an MLlib vector
with ``array_to_vector`` where MLlib fits. The per-label forests are scored as
flat arrays on Arrow batches, without a shuffle. Scores come out as ``scores: array<double>`` in vocabulary order, the
input of every decision rule in ``soundtags.functions.decide``.

MLlib names columns positionally (``_y3``, ``_p3``) around the forests, so any
label name works, however it is spelled.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundtags.functions.coerce import feature_array
from soundtags.operators.forest_arrays import ForestArrays, forest_dirs, read_forests, scores_column
from soundtags.schema import col
from soundtags.session import fresh_path

VECTOR = "_features_vec"
# Rows that a forest is fitted on, which bounds its size: 150 trees on noisy
# labels grow about 40 nodes a row, so 14 labels need some 6 million.
MAX_TRAINING_ROWS = 10_000
# A fit runs hundreds of short jobs, each with a task for every partition.
ROWS_PER_PARTITION = 2_500


class MultiLabelModel:
    """One fitted forest per label, with the ordered label and feature names
    it was trained on.

    ``arrays`` holds the same forests flattened for vectorised scoring once
    the model has been saved or loaded. A loaded model reads its MLlib
    forests only when something asks for them: scoring needs just the arrays.
    ``thresholds`` gives the score from which each label is present, if tuned.
    """

    def __init__(
        self,
        forests: list[RandomForestClassificationModel] | None,
        labels: list[str],
        features: list[str],
        arrays: ForestArrays | None = None,
        path: str | None = None,
        thresholds: list[float] | None = None,
    ):
        self._forests = forests
        self.labels = list(labels)
        self.features = list(features)
        self.arrays = arrays
        self.path = path
        self.thresholds = thresholds

    def has_fitted_forests(self) -> bool:
        return self._forests is not None

    @property
    def forests(self) -> list[RandomForestClassificationModel]:
        """One MLlib forest per label, in label order."""
        if self._forests is None:
            if self.path is None:
                raise ValueError("the model has neither fitted forests nor a saved path")
            self._forests = [
                RandomForestClassificationModel.load(d) for d in forest_dirs(f"{self.path}/forests", len(self.labels))
            ]
        return self._forests


@dataclass
class SingleLabelModel:
    """A multi-class forest with its class names (index order)."""

    pipeline: PipelineModel
    classes: list[str]
    features: list[str]


def finite_rows(df: DataFrame, features: list[str]) -> DataFrame:
    """Rows whose features are all present and finite."""
    cond = F.lit(True)
    for c in features:
        x = col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return df.where(cond)


def _binary_target(name: str, i: int) -> Column:
    # Declaring two classes keeps a label that is all 0 in training a proper
    # two-class forest, so its probability vector always has a "present" slot.
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": f"_y{i}"}}
    return F.when(col(name) == 1, 1.0).otherwise(0.0).alias(f"_y{i}", metadata=meta)


def bounded_sample(df: DataFrame, features: list[str], max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df``, or all when it has no more: those whose
    hashed features are smallest, so a repeated run fits on the same rows. They come
    in few partitions, however many ``df`` has."""
    partitions = -(-max_rows // ROWS_PER_PARTITION)
    rows = df.count()
    if rows <= max_rows:
        return df.coalesce(partitions)
    place = F.pmod(F.xxhash64(feature_array(df, features)), F.lit(1 << 30))
    return df.where(place < int((1 << 30) * max_rows / rows)).repartition(partitions)


def _forest(i: int, num_trees: int, max_depth: int, seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol=f"_y{i}",
        predictionCol=f"_pred{i}",
        probabilityCol=f"_p{i}",
        rawPredictionCol=f"_raw{i}",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )


def train_multilabel(
    df: DataFrame,
    labels: list[str],
    features: list[str],
    num_trees: int = 150,
    max_depth: int = 20,
    seed: int = 42,
    parallelism: int = 4,
    max_rows: int = MAX_TRAINING_ROWS,
) -> MultiLabelModel:
    """Fit an independent binary forest per label on at most about ``max_rows``
    rows of ``df``.

    The training frame (features as one vector, targets as doubles) is
    persisted once and shared by all fits; ``parallelism`` forests are fitted
    at the same time from driver threads, so small per-label jobs keep every
    executor busy.
    """
    if not labels:
        raise ValueError("no label columns to train on")
    df = bounded_sample(df, features, max_rows)
    data = df.select(
        array_to_vector(feature_array(df, features)).alias(VECTOR),
        *[_binary_target(c, i) for i, c in enumerate(labels)],
    ).persist()
    try:
        data.count()

        def fit(i: int):
            return _forest(i, num_trees, max_depth, seed).fit(data.select(VECTOR, f"_y{i}"))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            fitted = list(pool.map(fit, range(len(labels))))
    finally:
        data.unpersist()
    for m in fitted:
        # Scoring needs only the probability column.
        m.setPredictionCol("").setRawPredictionCol("")
    return MultiLabelModel(fitted, list(labels), list(features))


def write_forests(forests: list[RandomForestClassificationModel], path: str) -> None:
    """Save one folder for each forest, in label order."""

    def write(forest: RandomForestClassificationModel, folder: str) -> None:
        forest.write().overwrite().save(folder)

    # Each save serialises its trees on the driver; save them side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(write, forests, forest_dirs(path, len(forests))))


def score(model: MultiLabelModel, df: DataFrame, features: Column | None = None) -> DataFrame:
    """Adds ``scores``: per label, the probability that it is present.

    ``features`` is an ``array<double>`` expression; by default the model's
    own feature columns, coerced (NULL and NaN -> 0.0, infinities kept).
    A model that was never saved has its forests written to the shared folder
    first, from where they are flattened.
    """
    if model.arrays is None:
        path = fresh_path(df.sparkSession, "forests")
        write_forests(model.forests, path)
        model.arrays = read_forests(df.sparkSession, path, len(model.labels))
    feats = features if features is not None else feature_array(df, model.features)
    scores, _ = scores_column(df.sparkSession, model.arrays, feats)
    return _spread(df).withColumn("scores", scores)


def score_fitted(model: MultiLabelModel, df: DataFrame) -> DataFrame:
    """As ``score``, by MLlib's own ``transform`` of the forests in memory. Slow
    to start; it is there to check a saved model against its original."""
    out = df.withColumn(VECTOR, array_to_vector(feature_array(df, model.features)))
    for forest in model.forests:
        out = forest.transform(out)
    n = len(model.labels)
    probs = [F.element_at(vector_to_array(F.col(f"_p{i}")), 2) for i in range(n)]
    return out.withColumn("scores", F.array(*probs)).drop(VECTOR, *[f"_p{i}" for i in range(n)])


def _spread(df: DataFrame) -> DataFrame:
    """Rows dealt out evenly before scoring: a table or micro-batch may be one
    file, and moving some numbers costs far less than walking all trees."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


# ---------------------------------------------------------------- single label


def train_single_label(
    df: DataFrame,
    target: str,
    features: list[str],
    num_trees: int = 100,
    max_depth: int = 30,
    seed: int = 42,
    max_rows: int = MAX_TRAINING_ROWS,
) -> SingleLabelModel:
    """Fit one multi-class forest predicting the ``target`` strings, on at most
    about ``max_rows`` rows.

    MLlib caps tree depth at 30, the deepest a forest here can grow.
    """
    df = bounded_sample(df, features, max_rows)
    data = df.select(
        array_to_vector(feature_array(df, features)).alias(VECTOR), col(target).alias("_target")
    )
    indexer = StringIndexer(inputCol="_target", outputCol="_label", stringOrderType="alphabetAsc").fit(data)
    forest = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol="_label",
        predictionCol="_index",
        probabilityCol="_prob",
        rawPredictionCol="_raw",
        numTrees=num_trees,
        maxDepth=max_depth,
        seed=seed,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        maxMemoryInMB=512,
    ).fit(indexer.transform(data))
    classes = list(indexer.labelsArray[0])
    back = IndexToString(inputCol="_index", outputCol="_class", labels=classes)
    return SingleLabelModel(PipelineModel(stages=[forest, back]), classes, list(features))


def predict_class(model: SingleLabelModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_class``, one of the classes seen in training."""
    base = df.withColumn(VECTOR, array_to_vector(feature_array(df, model.features)))
    out = model.pipeline.transform(base)
    return out.withColumnRenamed("_class", "predicted_class").drop(VECTOR, "_index", "_prob", "_raw")
