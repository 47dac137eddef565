"""Candidate models compared by the training jobs. Ties go to the model listed first."""

from dataclasses import dataclass

from cohortwatch.learning.families import (
    UNLIMITED_DEPTH,
    Boosting,
    Forest,
    Logistic,
    ModelSettings,
    grid,
)


@dataclass(frozen=True)
class Candidates:
    """Candidate model settings for classification and regression."""

    classifiers: tuple[ModelSettings, ...]
    regressors: tuple[ModelSettings, ...]


@dataclass(frozen=True)
class SearchPreset(Candidates):
    """Hyperparameter grids and the number of cross-validation folds for a model search."""

    folds: int


# This depth caps a tree at 1,024 leaves, regardless of the number of pupils in the training set.
COURSE_FOREST_DEPTH = 10

COURSE_FAILURE_FOREST = Forest(trees=300, max_depth=COURSE_FOREST_DEPTH, balanced=True)
COURSE_GRADE_FOREST = Forest(
    trees=300, max_depth=COURSE_FOREST_DEPTH, max_features="all"
)
COURSE_BOOSTING = Boosting(trees=200)
COURSE_CANDIDATES = Candidates(
    classifiers=(
        Logistic(balanced=False, max_iterations=1000),
        COURSE_FAILURE_FOREST,
        COURSE_BOOSTING,
    ),
    regressors=(COURSE_GRADE_FOREST, COURSE_BOOSTING),
)

# Settings that perform well on yearly GPAs, for training without a hyperparameter search.
GPA_BOOSTED_CLASSIFIER = Boosting(trees=150, max_depth=1)
GPA_BOOSTED_REGRESSOR = Boosting(trees=100, max_depth=2)
GPA_FOREST_REGRESSOR = Forest(trees=150, max_depth=10, min_leaf=2, max_features="all")

# Nearly as accurate, and trained in a few dozen passes over the data instead of hundreds.
GPA_LIGHT_CLASSIFIER = Logistic(balanced=False)
GPA_LIGHT_REGRESSOR = Forest(trees=30, max_depth=7, min_leaf=5, max_features="all")

FULL_PRESET = SearchPreset(
    folds=5,
    classifiers=(
        *grid(Logistic, c=[0.1, 0.5, 1.0, 2.0, 5.0]),
        *grid(
            Forest,
            trees=[250, 400],
            max_depth=[UNLIMITED_DEPTH, 6, 10],
            min_leaf=[1, 2, 4],
            max_features=["sqrt", "0.7"],
            balanced=[True],
        ),
        *grid(
            Boosting,
            trees=[100, 200],
            learning_rate=[0.03, 0.05, 0.1],
            max_depth=[1, 2, 3],
        ),
    ),
    regressors=(
        *grid(
            Forest,
            trees=[250, 400],
            max_depth=[UNLIMITED_DEPTH, 8, 12],
            min_leaf=[1, 2, 4],
            max_features=["sqrt", "0.7", "all"],
        ),
        *grid(
            Boosting,
            trees=[100, 200, 300],
            learning_rate=[0.03, 0.05, 0.1],
            max_depth=[1, 2, 3],
            min_leaf=[1, 2, 4],
        ),
    ),
)

FAST_PRESET = SearchPreset(
    folds=3,
    classifiers=(
        *grid(Logistic, c=[0.5, 1.0, 2.0]),
        *grid(
            Forest,
            trees=[150, 250],
            max_depth=[UNLIMITED_DEPTH, 10],
            min_leaf=[1, 2],
            balanced=[True],
        ),
        *grid(Boosting, trees=[100, 150], learning_rate=[0.05, 0.1], max_depth=[1, 2]),
    ),
    regressors=(
        *grid(
            Forest,
            trees=[150, 250],
            max_depth=[UNLIMITED_DEPTH, 10],
            min_leaf=[1, 2],
            max_features=["sqrt", "all"],
        ),
        *grid(
            Boosting,
            trees=[100, 150],
            learning_rate=[0.05, 0.1],
            max_depth=[1, 2],
            min_leaf=[1, 2],
        ),
    ),
)

# For routine retraining: two grid points per model family, with bounded tree size.
QUICK_PRESET = SearchPreset(
    folds=2,
    classifiers=(
        *grid(Logistic, c=[0.5, 2.0]),
        *grid(Forest, trees=[50, 100], max_depth=[8], min_leaf=[4], balanced=[True]),
        *grid(Boosting, trees=[50, 100], max_depth=[1]),
    ),
    regressors=(
        *grid(
            Forest, trees=[50, 100], max_depth=[8], min_leaf=[4], max_features=["all"]
        ),
        *grid(Boosting, trees=[40, 60], max_depth=[2]),
    ),
)

SEARCH_PRESETS = {"full": FULL_PRESET, "fast": FAST_PRESET, "quick": QUICK_PRESET}
