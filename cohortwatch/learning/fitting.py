"""Model training and scoring on encoded rows."""

import json
import math
import re
import threading
import warnings
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import UntrainableDataError
from cohortwatch.execution import (
    checkpoint_reliably,
    map_concurrently,
    lazy_once,
    ensure_parallelism,
)
from cohortwatch.learning.binned_boosting import fit_boosting
from cohortwatch.learning.binned_forest import fit_forest
from cohortwatch.learning.binned_trees import DEEPEST_BINNED_TREE, BinnedTrees
from cohortwatch.learning.binning import (
    BinnedRows,
    Bins,
    choose_block_count,
    find_bin_edges,
    persist_blocks,
)
from cohortwatch.learning.deep_forest import fit_deep_forest
from cohortwatch.learning.encoder import COMPACT, PAIRED_VECTOR, VECTOR, FeatureEncoder
from cohortwatch.learning.families import (
    FOREST_LABEL_SCALE,
    Boosting,
    Forest,
    Logistic,
    ModelSettings,
    Target,
    is_prefix_of,
    uses_all_features,
)
from cohortwatch.learning.linear import (
    MOST_NEWTON_SLOTS,
    CompactRows,
    LinearModel,
    fit_logistic,
)
from cohortwatch.operators.sampling import balanced_class_weight
from cohortwatch.schemas import Features, require_columns

# Training makes hundreds of short passes, so partitions should be neither tiny nor huge.
_FEWEST_ROWS_PER_TASK = 8_000
_MOST_ROWS_PER_TASK = 2_000_000

# Every MLlib tree fit caches one value per row and slot. Above this row count, trees are trained
# with the same settings on shared binned rows, whose passes start slower but do far less work.
_MOST_ROWS_FOR_MLLIB_TREES = 100_000

# Hyperparameter searches launch fits from many threads, and each running fit caches its own copy
# of the rows. Forests are CPU-bound while the other families mostly wait between passes, so each
# family has its own concurrency limit.
_FIT_SEMAPHORES = {
    Forest.family: threading.BoundedSemaphore(12),
    Boosting.family: threading.BoundedSemaphore(24),
    Logistic.family: threading.BoundedSemaphore(4),
}

# A forest's blocks stay in memory until the last one finishes, so limit the forests in progress.
_PENDING_FORESTS_SEMAPHORE = threading.BoundedSemaphore(4)


class ConvergenceWarning(UserWarning):
    """A solver reached its iteration limit without converging."""


@dataclass(frozen=True)
class FittedModel:
    """A model of one target: an MLlib model, a forest's blocks, binned trees or a linear model."""

    target: Target
    settings: ModelSettings
    parts: tuple[Model | BinnedTrees | LinearModel, ...]
    label_range: tuple[float, float]

    @property
    def is_binned(self) -> bool:
        return isinstance(self.parts[0], BinnedTrees)

    @property
    def is_linear(self) -> bool:
        return isinstance(self.parts[0], LinearModel)

    def importances(self) -> np.ndarray:
        """Return each slot's share of the impurity reduction, or its absolute coefficient."""
        if self.is_linear:
            return np.abs(self.parts[0].coefficients)
        if isinstance(self.settings, Logistic):
            return np.abs(self.parts[0].coefficients.toArray())
        if self.is_binned:
            return self.parts[0].importances(per_tree=isinstance(self.settings, Forest))
        part_importances = [part.featureImportances.toArray() for part in self.parts]
        return np.average(part_importances, axis=0, weights=self.part_weights)

    def first_trees(self, trees: int) -> "FittedModel":
        """Return a truncated model that scores as if training had stopped after ``trees`` trees."""
        settings = replace(self.settings, trees=trees)
        if not is_prefix_of(settings, self.settings):
            raise ValueError(f"{settings} is not the start of {self.settings}")
        return replace(self, settings=settings, parts=self.parts[: settings.parts])

    @property
    def part_weights(self) -> list[int]:
        """The weight of each part in the ensemble average."""
        if isinstance(self.settings, Forest) and not self.is_binned:
            return [part.getNumTrees for part in self.parts]
        return [1]


def add_model_scores(
    encoded: DataFrame, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Add a score column per named model: its predicted value or positive-class probability.

    Parts shared by several models are applied only once.
    """
    scored, part_scores, score_cols = encoded, {}, {}
    tree_sums = _build_tree_sums(
        [model for model in models.values() if model.is_binned]
    )
    for output, model in models.items():
        if model.is_binned:
            score_cols[output] = _binned_score(
                model, tree_sums[model.parts[0], model.settings.trees]
            )
            continue
        if model.is_linear:
            score_cols[output] = model.parts[0].probability()
            continue
        stages = model.settings.trees if isinstance(model.settings, Boosting) else None
        for part in model.parts:
            if (part, stages) not in part_scores:
                name = f"_part_{len(part_scores)}"
                scored, part_scores[part, stages] = _apply_mllib_model(
                    part, stages, scored, name
                )
        scores = [part_scores[part, stages] for part in model.parts]
        is_forest = isinstance(model.settings, Forest)
        score_cols[output] = (
            _average_forest_scores(model, scores) if is_forest else scores[0]
        )
    return scored.withColumns(score_cols).drop(*scored.columns[len(encoded.columns) :])


def _build_tree_sums(
    models: Sequence[FittedModel],
) -> dict[tuple[BinnedTrees, int], Column]:
    """Map each model's (part, tree count) to a column summing those trees' predictions."""
    tree_sums = {}
    for part in dict.fromkeys(model.parts[0] for model in models):
        tree_counts = sorted(
            {model.settings.trees for model in models if model.parts[0] is part}
        )
        totals = part.totals(tree_counts)
        tree_sums |= {
            (part, count): totals[index] for index, count in enumerate(tree_counts)
        }
    return tree_sums


def _binned_score(model: FittedModel, total: Column) -> Column:
    num_trees, (min_label, max_label) = model.settings.trees, model.label_range
    if isinstance(model.settings, Forest):
        return F.least(
            F.greatest(total / num_trees, F.lit(min_label)), F.lit(max_label)
        )
    return 1 / (1 + F.exp(-2 * total)) if model.target.is_class else total


def _average_forest_scores(forest: FittedModel, block_scores: list[Column]) -> Column:
    """Average over all trees, clipping to the label range to guard against floating-point error."""
    weights, (min_label, max_label) = forest.part_weights, forest.label_range
    total = sum(
        score * weight for score, weight in zip(block_scores, weights, strict=True)
    )
    mean = total / sum(weights) * FOREST_LABEL_SCALE
    return F.least(F.greatest(mean, F.lit(min_label)), F.lit(max_label))


def _transform_single_output(
    part: Model, rows: DataFrame, output_param: str, name: str
) -> DataFrame:
    """Apply an MLlib model, adding only the ``output_param`` output as column ``name``."""
    supported = filter(
        part.hasParam, ["predictionCol", "probabilityCol", "rawPredictionCol"]
    )
    outputs = dict.fromkeys(supported, "") | {output_param: name}
    return part.transform(
        rows, {part.getParam(param): column for param, column in outputs.items()}
    )


def _apply_mllib_model(
    part: Model, stages: int | None, rows: DataFrame, name: str
) -> tuple[DataFrame, Column]:
    """Add the required MLlib output as ``name``; return the DataFrame and the score expression."""
    is_classifier = part.hasParam("probabilityCol")
    if stages is not None and stages < part.getNumTrees:
        total = _sum_of_first_stages(part, stages, vector_to_array(name))
        score = 1 / (1 + F.exp(-2 * total)) if is_classifier else total
        return _transform_single_output(part, rows, "leafCol", name), score
    if is_classifier:
        return (
            _transform_single_output(part, rows, "probabilityCol", name),
            vector_to_array(name)[1],
        )
    return _transform_single_output(part, rows, "predictionCol", name), F.col(name)


def _sum_of_first_stages(gbt_model: Model, stages: int, leaf_indices: Column) -> Column:
    """Sum a row's weighted leaf values over the first ``stages`` trees.

    Relies on ``toDebugString`` listing each tree's leaves in index order.
    """
    tree_dumps = re.split(r"Tree \d+ \(weight", gbt_model.toDebugString)[1 : stages + 1]
    leaf_values = [
        [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree_dump)]
        for tree_dump, weight in zip(tree_dumps, gbt_model.treeWeights)
    ]
    stage_scores = F.zip_with(
        F.from_json(F.lit(json.dumps(leaf_values)), "array<array<double>>"),
        F.slice(leaf_indices, 1, stages),
        lambda tree, leaf: tree[leaf.cast("int")],
    )
    return F.aggregate(stage_scores, F.lit(0.0), lambda total, value: total + value)


class LabelSummary(NamedTuple):
    """A target's minimum, maximum and positive-class count in the training data."""

    lowest: float
    highest: float
    positives: int


class LargeTrainingData(NamedTuple):
    """Representations of a large training set, each materialised lazily on first use."""

    vectors: dict[str, Callable[[], DataFrame]]
    binned: Callable[[], BinnedRows]
    compact: Callable[[], CompactRows] | None = None


def has_unbounded_depth(settings: ModelSettings) -> bool:
    """Return whether the model's tree depth is unlimited or exceeds ``DEEPEST_BINNED_TREE``."""
    return not (
        isinstance(settings, Logistic) or 0 < settings.max_depth <= DEEPEST_BINNED_TREE
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded rows and the encoder fitted on them, reusable across model fits."""

    encoder: FeatureEncoder
    encoded: DataFrame
    size: int
    labels: dict[Target, LabelSummary]
    large: LargeTrainingData | None = None

    def fit(self, target: Target, settings: ModelSettings) -> FittedModel:
        """Fit one model. With ``settings.balanced``, both classes have equal total weight."""
        if self.can_boost_together(target, settings):
            return self.boost_together(target, [settings])[0]
        if self.large and isinstance(settings, Forest):
            return self._fit_binned_forest(target, settings)
        if (
            self.large
            and self.large.compact
            and isinstance(settings, Logistic)
            and target.is_class
        ):
            return self._fit_linear(target, settings)
        summary = self.labels[target]
        paired = PAIRED_VECTOR in self.encoded.columns and uses_all_features(settings)
        features_col = PAIRED_VECTOR if paired else VECTOR
        rows = self.large.vectors[features_col]() if self.large else self.encoded
        column_params = {"featuresCol": features_col, "labelCol": target.column}
        if target.is_class and settings.balanced:
            counts = [self.size - summary.positives, summary.positives]
            rows = rows.withColumn(
                "_weight", balanced_class_weight(F.col(target.column), counts)
            )
            column_params["weightCol"] = "_weight"
        if isinstance(settings, Forest):
            rows = rows.withColumn(
                target.column, F.col(target.column) / FOREST_LABEL_SCALE
            )

        def fit_part(estimator: Estimator) -> Model:
            with _FIT_SEMAPHORES[settings.family]:
                return estimator.setParams(**column_params).fit(rows)

        estimators = settings.estimators(target, self.size)
        with (
            _PENDING_FORESTS_SEMAPHORE
            if isinstance(settings, Forest)
            else nullcontext()
        ):
            parts = map_concurrently(rows.sparkSession, fit_part, estimators)
        is_iterative = isinstance(settings, Logistic)
        if is_iterative and parts[0].summary.totalIterations >= settings.max_iterations:
            warnings.warn(
                f"{settings} did not converge", ConvergenceWarning, stacklevel=2
            )
        return FittedModel(
            target, settings, tuple(parts), (summary.lowest, summary.highest)
        )

    def can_boost_together(self, target: Target, settings: ModelSettings) -> bool:
        """Return whether ``settings`` describes a boosting model trainable on the binned rows."""
        if not (self.large and isinstance(settings, Boosting)):
            return False
        return not (
            has_unbounded_depth(settings) or (target.is_class and settings.balanced)
        )

    def boost_together(
        self, target: Target, configs: Sequence[Boosting]
    ) -> list[FittedModel]:
        """Fit several boosting models in shared passes; equivalent to calling ``fit`` on each."""
        rows = self.large.binned()
        summary = self.labels[target]
        label_range = summary.lowest, summary.highest
        with _FIT_SEMAPHORES[Boosting.family]:
            fitted = zip(
                configs, fit_boosting(rows, target, label_range, configs), strict=True
            )
        return [
            FittedModel(target, settings, (trees,), label_range)
            for settings, trees in fitted
        ]

    def _fit_binned_forest(self, target: Target, settings: Forest) -> FittedModel:
        rows = self.large.binned()
        summary = self.labels[target]
        spark = self.encoded.sparkSession
        label_range = (summary.lowest, summary.highest)
        weights = self._class_weights(target, settings)
        fit = (
            partial(fit_deep_forest, spark)
            if has_unbounded_depth(settings)
            else fit_forest
        )
        with _PENDING_FORESTS_SEMAPHORE:
            trees = fit(rows, target.column, label_range, settings, weights)
        return FittedModel(target, settings, (trees,), label_range)

    def _fit_linear(self, target: Target, settings: Logistic) -> FittedModel:
        summary = self.labels[target]
        weights = self._class_weights(target, settings)
        model, converged = fit_logistic(
            self.large.compact(), target.column, settings, weights
        )
        if not converged:
            warnings.warn(
                f"{settings} did not converge", ConvergenceWarning, stacklevel=3
            )
        return FittedModel(
            target, settings, (model,), (summary.lowest, summary.highest)
        )

    def _class_weights(
        self, target: Target, settings: ModelSettings
    ) -> list[float] | None:
        if not (target.is_class and settings.balanced):
            return None
        positives = self.labels[target].positives
        return [self.size / (2 * count) for count in (self.size - positives, positives)]

    def smallest_leaf(self, model: FittedModel) -> int:
        """Return the minimum number of training rows in any leaf of a boosted model."""
        if model.is_binned:
            return model.parts[0].smallest_leaf()
        with_leaves = _transform_single_output(
            model.parts[0], self.encoded, "leafCol", "_leaves"
        )
        leaves = with_leaves.select(
            F.posexplode(vector_to_array("_leaves")).alias("tree", "leaf")
        )
        return leaves.groupBy("tree", "leaf").count().agg(F.min("count")).first()[0]


def build_training_set(
    rows: DataFrame,
    features: Features,
    key: Sequence[str],
    targets: Sequence[Target],
    encoder: FeatureEncoder | None = None,
    paired: bool = False,
    always_binned: bool = False,
) -> TrainingSet:
    """Fit an encoder on labelled rows and return them as an encoded training set.

    Rows are partitioned and sorted by their unique ``key``. Bootstrap sampling follows that
    order, so models are independent of storage layout, cluster size and task retries.
    Passing an ``encoder`` already fitted on the same rows saves a scan.
    With ``paired``, eligible trees use the narrower vector; use them for evaluation, not saving.
    With ``always_binned``, trees are trained as on a large table, regardless of row count.
    """
    labels = [target.column for target in targets]
    rows = require_columns(rows, [*features.names, *labels]).select(
        *key, *features.names, *labels
    )
    num_rows, summaries = _summarise_labels(rows, targets)
    encoder = encoder or FeatureEncoder.fit(rows, features)
    partitioned = rows.repartition(
        _choose_fit_task_count(num_rows), *key
    ).sortWithinPartitions(*key)
    encoded = encoder.encode(partitioned, paired).drop(*key, *features.names)
    is_small = num_rows <= _MOST_ROWS_FOR_MLLIB_TREES
    if is_small and not always_binned:
        # Checkpoint so that the many short tasks don't each carry the whole encoding plan.
        return TrainingSet(
            encoder, checkpoint_reliably(encoded.drop(COMPACT)), num_rows, summaries
        )

    cardinalities = [len(values) for values in encoder.listed.values()]

    def lazy_vectors(name: str) -> Callable[[], DataFrame]:
        return lazy_once(lambda: checkpoint_reliably(encoded.select(name, *labels)))

    def build_binned_rows() -> BinnedRows:
        numeric = encoder.features.numeric
        standardised = encoder.preparation.standardised
        edges = find_bin_edges(
            rows.select(*(standardised(name).alias(name) for name in numeric))
        )
        bins = Bins(edges, cardinalities)
        num_blocks = (
            _choose_fit_task_count(num_rows)
            if is_small
            else choose_block_count(num_rows)
        )
        block_rows = rows.repartition(num_blocks, *key).sortWithinPartitions(
            *rows.columns
        )
        return BinnedRows(
            bins, persist_blocks(encoder.encode(block_rows), bins, labels), num_rows
        )

    def build_compact_rows() -> CompactRows:
        class_cols = [target.column for target in targets if target.is_class]
        encoded_df = encoder.encode(ensure_parallelism(rows))
        return CompactRows.store(
            encoded_df, len(encoder.features.numeric), cardinalities, class_cols
        )

    large = LargeTrainingData(
        {name: lazy_vectors(name) for name in (VECTOR, PAIRED_VECTOR)},
        lazy_once(build_binned_rows),
    )
    if not is_small and len(encoder.slot_names) <= MOST_NEWTON_SLOTS:
        large = large._replace(compact=lazy_once(build_compact_rows))
    return TrainingSet(encoder, encoded, num_rows, summaries, large)


def _summarise_labels(
    rows: DataFrame, targets: Sequence[Target]
) -> tuple[int, dict[Target, LabelSummary]]:
    """Return the row count and each target's summary; raise on empty input or a missing class."""
    columns = (F.col(target.column) for target in targets)
    aggregates = (
        F.struct(F.min(label), F.max(label), F.count_if(label == 1))
        for label in columns
    )
    num_rows, *stats = rows.agg(F.count("*"), *aggregates).first()
    if num_rows == 0:
        raise UntrainableDataError("there are no labelled rows to fit")
    summaries = {
        target: LabelSummary(*row) for target, row in zip(targets, stats, strict=True)
    }
    for target, summary in summaries.items():
        if target.is_class:
            require_both_classes(
                target, [num_rows - summary.positives, summary.positives]
            )
    return num_rows, summaries


def require_both_classes(target: Target, class_counts: Sequence[int]) -> None:
    """Raise ``UntrainableDataError`` if either class has no training examples."""
    if 0 in class_counts:
        missing_class = class_counts.index(0)
        raise UntrainableDataError(
            f"no row to be fitted has {target.column} = {missing_class}"
        )


def _choose_fit_task_count(rows: int) -> int:
    """Return the tasks per pass. Count and size both grow as sqrt(rows) until size hits its cap."""
    return math.ceil(
        max(math.sqrt(rows / _FEWEST_ROWS_PER_TASK), rows / _MOST_ROWS_PER_TASK)
    )
