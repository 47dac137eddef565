"""MLlib tree ensembles that avoid eagerly creating a Python wrapper for each tree.

PySpark inspects every attribute of a new model to find its params, which wraps every tree at the
cost of dozens of JVM calls. Redefining ``trees`` as a plain property defers this until it is read.
"""

from pyspark.ml import classification, regression


class _ForestModel(regression.RandomForestRegressionModel):
    trees = property(regression.RandomForestRegressionModel.trees.func)


class _BoostedRegressionModel(regression.GBTRegressionModel):
    trees = property(regression.GBTRegressionModel.trees.func)


class _BoostedClassificationModel(classification.GBTClassificationModel):
    trees = property(classification.GBTClassificationModel.trees.func)


class RandomForestRegressor(regression.RandomForestRegressor):
    _create_model = _ForestModel


class GBTRegressor(regression.GBTRegressor):
    _create_model = _BoostedRegressionModel


class GBTClassifier(classification.GBTClassifier):
    _create_model = _BoostedClassificationModel
