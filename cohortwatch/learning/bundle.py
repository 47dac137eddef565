"""Fitted models bundled with their feature preprocessing, saved and deployed as one unit."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cohortwatch.execution import map_concurrently
from cohortwatch.learning.binned_trees import BinnedTrees
from cohortwatch.learning.deep_forest import DeepTrees
from cohortwatch.learning.encoder import COMPACT, VECTOR, FeatureEncoder
from cohortwatch.learning.families import (
    CLASSIFIER,
    REGRESSOR,
    Boosting,
    Forest,
    Logistic,
    ModelSettings,
    Target,
)
from cohortwatch.learning.fitting import (
    FittedModel,
    add_model_scores,
    build_training_set,
)
from cohortwatch.learning.linear import LinearModel
from cohortwatch.operators.reshaping import create_literal_df
from cohortwatch.schemas import Features
from cohortwatch.sources.storage import exists, read_text, require_artifacts, write_text

PREPROCESSING_FILE = "preprocessing.json"
_SETTINGS_FILE = "settings.json"
_MLLIB_FOLDER = "mllib"
_BINNED_FOLDER = "binned"
_LINEAR_FOLDER = "linear"
_MODEL_FAMILIES = {family.family: family for family in (Logistic, Forest, Boosting)}


@dataclass(frozen=True)
class ModelBundle:
    """Named models that share one encoder."""

    encoder: FeatureEncoder
    models: dict[str, FittedModel]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Features,
        key_cols: Sequence[str],
        model_specs: Mapping[str, tuple[Target, ModelSettings]],
        encoder: FeatureEncoder | None = None,
    ) -> "ModelBundle":
        """Fit the encoder on labelled rows, then fit the named models concurrently.

        Passing an ``encoder`` already fitted on the same rows saves a scan.
        """
        targets = list(dict.fromkeys(target for target, _ in model_specs.values()))
        training_set = build_training_set(rows, features, key_cols, targets, encoder)
        models = map_concurrently(
            rows.sparkSession,
            lambda spec: training_set.fit(*spec),
            model_specs.values(),
        )
        return cls(training_set.encoder, dict(zip(model_specs, models, strict=True)))

    def score(self, rows: DataFrame, **output_cols: str) -> DataFrame:
        """Add each named model's score as the given column. Supports streaming DataFrames."""
        models = {
            output_col: self.models[name] for name, output_col in output_cols.items()
        }
        return add_model_scores(self.encoder.encode(rows), models).drop(VECTOR, COMPACT)

    def top_features(self, spark: SparkSession, top_n: int) -> DataFrame:
        """Return each model's ``top_n`` encoded features by importance, breaking ties by name."""
        rows = []
        for name, model in self.models.items():
            importances = zip(
                self.encoder.slot_names, model.importances().tolist(), strict=True
            )
            ranked = sorted(importances, key=lambda slot: (-slot[1], slot[0]))[:top_n]
            rows += [
                (name, position, *slot) for position, slot in enumerate(ranked, start=1)
            ]
        schema = "model string, position int, feature string, importance double"
        return create_literal_df(spark, rows, schema)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the preprocessing state and one subfolder per model to a run's output folder."""

        def save_model(name: str) -> None:
            model = self.models[name]
            if model.is_binned:
                model.parts[0].save(spark, f"{folder}/{name}/{_BINNED_FOLDER}")
            elif model.is_linear:
                model.parts[0].save(spark, f"{folder}/{name}/{_LINEAR_FOLDER}")
            else:
                PipelineModel(list(model.parts)).save(
                    f"{folder}/{name}/{_MLLIB_FOLDER}"
                )
            metadata = {
                "target": asdict(model.target),
                "family": model.settings.family,
                "settings": asdict(model.settings),
                "label_range": model.label_range,
                "binned": model.is_binned,
                "linear": model.is_linear,
                "deep": isinstance(model.parts[0], DeepTrees),
            }
            write_text(spark, f"{folder}/{name}/{_SETTINGS_FILE}", json.dumps(metadata))

        write_text(
            spark, f"{folder}/{PREPROCESSING_FILE}", json.dumps(self.encoder.to_dict())
        )
        map_concurrently(spark, save_model, self.models)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        model_names: Sequence[str] = (CLASSIFIER, REGRESSOR),
    ) -> "ModelBundle":
        """Load saved models, raising an error that lists any missing artifacts."""

        def load_model(name: str) -> FittedModel:
            path = f"{folder}/{name}/{_SETTINGS_FILE}"
            metadata = json.loads(read_text(spark, path)) if exists(spark, path) else {}
            subfolder = _BINNED_FOLDER if metadata.get("binned") else _MLLIB_FOLDER
            subfolder = _LINEAR_FOLDER if metadata.get("linear") else subfolder
            require_artifacts(spark, f"{folder}/{name}", [_SETTINGS_FILE, subfolder])
            settings = _MODEL_FAMILIES[metadata["family"]](**metadata["settings"])
            if subfolder == _BINNED_FOLDER:
                model_cls = DeepTrees if metadata.get("deep") else BinnedTrees
                parts = [model_cls.load(spark, f"{folder}/{name}/{subfolder}")]
            elif subfolder == _LINEAR_FOLDER:
                parts = [LinearModel.load(spark, f"{folder}/{name}/{subfolder}")]
            else:
                parts = PipelineModel.load(f"{folder}/{name}/{subfolder}").stages
            target = Target(**metadata["target"])
            label_range = tuple(metadata["label_range"])
            return FittedModel(target, settings, tuple(parts), label_range)

        require_artifacts(spark, folder, [PREPROCESSING_FILE, *model_names])
        preprocessing = json.loads(read_text(spark, f"{folder}/{PREPROCESSING_FILE}"))
        models = map_concurrently(spark, load_model, model_names)
        return cls(
            FeatureEncoder.from_dict(preprocessing),
            dict(zip(model_names, models, strict=True)),
        )
