"""Prediction targets, the three model families, and how their hyperparameters map to MLlib."""

import math
from dataclasses import dataclass, replace
from itertools import product
from typing import ClassVar

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression

from cohortwatch.learning.ensembles import (
    GBTClassifier,
    GBTRegressor,
    RandomForestRegressor,
)
from cohortwatch.operators.sampling import SEED

CLASSIFIER, REGRESSOR = "classifier", "regressor"

# A tree of unlimited depth has about one leaf per row, so its size grows with the data.
UNLIMITED_DEPTH = 0
_MLLIB_MAX_DEPTH = 30

# Forests are trained in blocks of this many trees, which are fitted concurrently and averaged.
TREES_PER_BLOCK = 50

# MLlib keeps trying to split a node unless its variance is below 2e-16, which rounding error often
# exceeds in a pure node. Forest labels are divided by this scale; a power of two changes no split.
FOREST_LABEL_SCALE = 64

# Checkpoint intervals in tree levels and boosting stages. Each lineage truncation costs a job.
_LEVELS_PER_CHECKPOINT = 11
_STAGES_PER_CHECKPOINT = 20


@dataclass(frozen=True)
class Target:
    """A label column and its ``task``: CLASSIFIER for 0/1 labels, REGRESSOR for continuous ones."""

    column: str
    task: str

    @property
    def is_class(self) -> bool:
        return self.task == CLASSIFIER


FAIL = Target("fail", CLASSIFIER)
FINAL_GRADE = Target("g3", REGRESSOR)
LOW_PERFORMANCE = Target("low_performance", CLASSIFIER)
FINAL_CGPA = Target("final_cgpa", REGRESSOR)


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression.

    Minimises half the squared coefficient norm plus ``c`` times the summed log loss.
    """

    family: ClassVar[str] = "logistic"
    parts: ClassVar[int] = 1

    c: float = 1.0
    balanced: bool = True
    max_iterations: int = 3000
    tolerance: float = 1e-7

    def estimators(self, target: Target, rows: int) -> list[Estimator]:
        if not target.is_class:
            raise ValueError(
                f"a logistic model can't predict the number {target.column}"
            )
        # MLlib averages the loss over the rows, so divide the penalty by the row count.
        estimator = LogisticRegression(
            regParam=1 / (self.c * rows),
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return [estimator]


@dataclass(frozen=True)
class Forest:
    """A random forest. ``max_features`` is 'sqrt', 'all' or a fraction such as '0.7'.

    Both tasks use MLlib's regression forest. The variance of a 0/1 label is half its Gini
    impurity and its mean is the fraction of positives, so splits and scores match a classifier's.
    The regressor broadcasts its trees, whereas MLlib's classifier is deserialised by every task.
    """

    family: ClassVar[str] = "forest"

    trees: int
    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    max_features: str = "sqrt"
    balanced: bool = False
    seed: int = SEED

    @property
    def parts(self) -> int:
        return math.ceil(self.trees / TREES_PER_BLOCK)

    def estimators(self, target: Target, rows: int) -> list[Estimator]:
        return [
            RandomForestRegressor(
                numTrees=min(TREES_PER_BLOCK, self.trees - tree_offset),
                maxDepth=self.max_depth or _MLLIB_MAX_DEPTH,
                minInstancesPerNode=self.min_leaf,
                featureSubsetStrategy=self.max_features,
                # A smaller gain is floating-point noise in a node that is already pure.
                minInfoGain=1e-12 / FOREST_LABEL_SCALE**2,
                # MLlib seeds partition i with seed + i, so space out block seeds to avoid overlap.
                seed=self.seed + tree_offset * 100_003,
                # Without this, every pass would ship the partially built trees to every task.
                cacheNodeIds=True,
                checkpointInterval=_LEVELS_PER_CHECKPOINT,
            )
            for tree_offset in range(0, self.trees, TREES_PER_BLOCK)
        ]


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss or squared error; ``trees`` is the number of stages."""

    family: ClassVar[str] = "boosting"
    parts: ClassVar[int] = 1

    trees: int
    learning_rate: float = 0.1
    max_depth: int = 3
    min_leaf: int | None = None
    balanced: bool = False
    seed: int = SEED

    def estimators(self, target: Target, rows: int) -> list[Estimator]:
        estimator_cls = GBTClassifier if target.is_class else GBTRegressor
        # MLlib fits each regression stage to twice the residual, so halve the step to compensate.
        step_size = self.learning_rate if target.is_class else self.learning_rate / 2
        estimator = estimator_cls(
            maxIter=self.trees,
            stepSize=step_size,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf or 1,
            seed=self.seed,
            checkpointInterval=_STAGES_PER_CHECKPOINT,
        )
        return [estimator]


ModelSettings = Logistic | Forest | Boosting


def uses_all_features(settings: ModelSettings) -> bool:
    """Return whether the model is a tree ensemble that considers all features at every node."""
    is_forest = isinstance(settings, Forest)
    return (
        settings.max_features == "all" if is_forest else isinstance(settings, Boosting)
    )


def is_prefix_of(smaller: ModelSettings, larger: ModelSettings) -> bool:
    """Return whether the model for ``smaller`` equals, or is a truncation of, ``larger``'s."""
    if smaller == larger:
        return True
    if isinstance(smaller, Logistic) or type(smaller) is not type(larger):
        return False
    can_truncate = isinstance(smaller, Boosting) or smaller.trees % TREES_PER_BLOCK == 0
    only_fewer_trees = (
        smaller.trees < larger.trees and replace(smaller, trees=larger.trees) == larger
    )
    return can_truncate and only_fewer_trees


def grid(family: type[ModelSettings], **choices: list) -> tuple[ModelSettings, ...]:
    """Build a hyperparameter grid with the family's settings for every combination of choices."""
    return tuple(
        family(**dict(zip(choices, values, strict=True)))
        for values in product(*choices.values())
    )
