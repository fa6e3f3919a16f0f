"""The random-forest risk model: fit, save, load and score.

Fitting runs, in order and on training rows only: frequency coding of the
four category features (unseen or null values share one extra code), label
coding of the rule label, packing of the 17 features into one vector, and a
random forest of 20 trees.  The fitted stages are returned as one
``PipelineModel`` that also names its predictions (``predicted_risk``) by
the fitted label order, so class numbers are never decoded by a fixed
LOW / MEDIUM / HIGH assumption.  The label coder is needed only to train;
the returned model scores rows that have no label at all.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

from lendwise.functions.rules import RISK_ORDER
from lendwise.schemas import CATEGORY_FEATURES, FEATURE_NAMES
from lendwise.session import shuffle_partitions


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters; the tree count and seed are fixed by the job, the rest are MLlib defaults."""

    num_trees: int = 20
    seed: int = 42
    max_depth: int = 5
    min_max_bins: int = 32
    label: str = "risk_label"
    #: Model inputs, by the names of ``FEATURE_NAMES`` and in their order.
    features: tuple[str, ...] = tuple(FEATURE_NAMES)
    #: True when the training rows are read straight from a stored table.
    #: Re-reading is then cheap enough that the rows are not cached.  False
    #: when they come out of a join.
    stored_input: bool = False


DEFAULT_FOREST = ForestSettings()


@dataclass
class FittedRiskModel:
    """The scoring model plus the fitted label order and forest facts."""

    model: PipelineModel
    labels: list[str]
    num_trees: int
    num_features: int
    num_classes: int
    #: Where the model is saved, if it was loaded from there.
    path: str | None = None

    @property
    def features(self) -> list[str]:
        """Names of the model inputs, in vector order."""
        names = {coded: name for name, coded in CATEGORY_FEATURES.items()}
        return [names.get(c, c) for c in self.model.stages[-3].getInputCols()]

    @property
    def forest(self):
        return self.model.stages[-2]

    def feature_importances(self) -> list[float]:
        return [float(v) for v in self.forest.featureImportances.toArray()]


def category_indexer(features: tuple[str, ...] = tuple(FEATURE_NAMES)) -> StringIndexer:
    categories = [c for c in features if c in CATEGORY_FEATURES]
    return StringIndexer(
        inputCols=categories,
        outputCols=[CATEGORY_FEATURES[c] for c in categories],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )


def feature_assembler(features: tuple[str, ...] = tuple(FEATURE_NAMES)) -> VectorAssembler:
    columns = [CATEGORY_FEATURES.get(c, c) for c in features]
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="error")


def _layout(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Same rows in the same partitions and order on every run.

    Bootstrap sampling draws per partition in row order, so a fixed layout
    makes the fitted forest depend on the training rows alone.  Ties of
    loan and label are ordered by the values of ``inputs``.
    """
    partitions = shuffle_partitions(df.sparkSession)
    row_hash = F.xxhash64("loan_id", "label", F.array(*[F.col(c).cast("double") for c in inputs]))
    return df.repartition(partitions, "loan_id").sortWithinPartitions("loan_id", row_hash)


def fit_risk_model(train: DataFrame, settings: ForestSettings = DEFAULT_FOREST) -> FittedRiskModel:
    """Fit category coding, label coding, packing and the forest on ``train``.

    The features must include at least one category.
    """
    return fit_by_depth(train, settings, (settings.max_depth,))[settings.max_depth]


def fit_by_depth(train: DataFrame, settings: ForestSettings, depths: Iterable[int]) -> dict[int, FittedRiskModel]:
    """``fit_risk_model`` for each of several tree depths; the rows are coded and laid out once for all.

    The forest reads its rows several times.  They are kept as plain columns,
    which take less room than vectors, and packed on each reading.
    """
    train = train.select("loan_id", *settings.features, settings.label)
    if not settings.stored_input:
        train = train.persist(StorageLevel.MEMORY_AND_DISK)
    laid_out = None
    try:
        categories = category_indexer(settings.features).fit(train)
        label_model = StringIndexer(
            inputCol=settings.label, outputCol="label", stringOrderType="frequencyDesc"
        ).fit(train)
        assembler = feature_assembler(settings.features)
        inputs = assembler.getInputCols()
        coded = label_model.transform(categories.transform(train)).select("loan_id", "label", *inputs)
        laid_out = _layout(coded, inputs).persist(StorageLevel.MEMORY_AND_DISK)
        prepared = assembler.transform(laid_out).select("label", "features")
        widest = max(len(values) for values in categories.labelsArray) + 1
        classifier = RandomForestClassifier(
            labelCol="label",
            featuresCol="features",
            numTrees=settings.num_trees,
            maxBins=max(settings.min_max_bins, widest),
            seed=settings.seed,
        )
        forests = {depth: classifier.copy({classifier.maxDepth: depth}).fit(prepared) for depth in depths}
    finally:
        for kept in (laid_out, None if settings.stored_input else train):
            if kept is not None:
                kept.unpersist()
    labels = list(label_model.labels)
    decode = IndexToString(inputCol="prediction", outputCol="predicted_risk", labels=labels)
    return {
        depth: FittedRiskModel(
            model=PipelineModel(stages=[categories, assembler, forest, decode]),
            labels=labels,
            num_trees=len(forest.trees),
            num_features=forest.numFeatures,
            num_classes=forest.numClasses,
        )
        for depth, forest in forests.items()
    }


def load_risk_model(path: str) -> FittedRiskModel:
    model = PipelineModel.load(path)
    forest = model.stages[-2]
    labels = list(model.stages[-1].getLabels())
    return FittedRiskModel(model, labels, len(forest.trees), forest.numFeatures, forest.numClasses, path)


def save_risk_model(fitted: FittedRiskModel, path: str) -> str:
    fitted.model.write().overwrite().save(path)
    return path


def predicted_by(fitted: FittedRiskModel, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with the predicted risk as column ``name`` and nothing else added."""
    return score(fitted, rows).select(*[F.col(f"`{c}`") for c in rows.columns], F.col("predicted_risk").alias(name))


def score(fitted: FittedRiskModel, rows: DataFrame) -> DataFrame:
    """Add prediction, probability and predicted_risk, plus prob_high / prob_medium / prob_low.

    A class absent from training has probability 0.
    """
    scored = fitted.model.transform(rows)
    probs = vector_to_array("probability")
    extra = {}
    for name in RISK_ORDER:
        column = f"prob_{name.lower()}"
        extra[column] = probs[fitted.labels.index(name)] if name in fitted.labels else F.lit(0.0)
    return scored.withColumns(extra)


def scored_as(fitted: FittedRiskModel, scored: DataFrame, risk: str) -> DataFrame:
    """The rows of ``scored`` that are predicted to be ``risk``.

    They are told by their class number.  A filter on ``predicted_risk`` reads the
    number three times to name it, and Spark runs the forest anew for each reading.
    """
    if risk not in fitted.labels:
        return scored.where(F.lit(False))
    return scored.where(F.col("prediction") == F.lit(float(fitted.labels.index(risk))))
