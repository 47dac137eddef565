"""Feature encoding that is fitted once and saved with the model."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwatch.errors import UntrainableDataError
from cohortwatch.execution import cached
from cohortwatch.operators.features import (
    Preparation,
    ScalingParams,
    compute_feature_statistics,
    value_counts,
)
from cohortwatch.schemas import Features, require_columns

VECTOR = "_features"
PAIRED_VECTOR = "_paired_features"
COMPACT = "_compact_features"


@dataclass(frozen=True)
class FeatureEncoder:
    """Assembles a feature vector: standardised numeric features, then one-hot categorical ones.

    MLlib's imputer and scaler use an approximate median and the sample standard deviation, so
    the statistics come from ``operators.features`` instead. All-null features are dropped.
    ``listed`` holds each categorical feature's sorted vocabulary, one value per slot of the
    sparse vector; unseen values are encoded as all zeros.
    """

    preparation: Preparation
    listed: dict[str, list[str]]

    @classmethod
    def fit(cls, rows: DataFrame, features: Features) -> "FeatureEncoder":
        """Fit imputation values, scaling parameters and vocabularies on ``rows`` only."""
        counts = value_counts(require_columns(rows, features.names), features)
        return cls._from_counts(counts.withColumn("encoder", F.lit(0)), features, 1)[0]

    @classmethod
    def fit_folds(
        cls, rows: DataFrame, features: Features, folds: int
    ) -> list["FeatureEncoder"]:
        """Fit one encoder per ``fold`` on all the other folds, in a single scan."""
        fold_counts = value_counts(
            require_columns(rows, features.names), features, by=["fold"]
        )
        other_folds = F.array_remove(F.lit(list(range(folds))), F.col("fold"))
        counts = (
            fold_counts.withColumn("encoder", F.explode(other_folds))
            .groupBy("encoder", "feature", "kind", "value", "text")
            .agg(F.sum("rows").alias("rows"))
        )
        return cls._from_counts(counts, features, folds)

    @classmethod
    def _from_counts(
        cls, counts: DataFrame, features: Features, n: int
    ) -> list["FeatureEncoder"]:
        with cached(counts):
            statistics = compute_feature_statistics(counts, by=["encoder"]).collect()
            category_values = (
                counts.select("encoder", "feature", "text").dropna().collect()
            )

        encoders = []
        for encoder_id in range(n):
            encoder_stats = [row for row in statistics if row.encoder == encoder_id]
            if not encoder_stats:
                raise UntrainableDataError(
                    "no feature has a value in the rows to be fitted"
                )
            preparation = Preparation.from_statistics(encoder_stats, features)
            encoders.append(
                cls(preparation, {name: [] for name in preparation.commonest})
            )
        for encoder_id, feature, value in sorted(category_values):
            encoders[encoder_id].listed[feature].append(value)
        return encoders

    @property
    def features(self) -> Features:
        """The input columns that ``encode`` reads."""
        return Features(
            tuple(self.preparation.scalings), tuple(self.preparation.commonest)
        )

    @property
    def slot_names(self) -> list[str]:
        """The name of each vector slot: the column name, suffixed with the value if categorical."""
        names = list(self.features.numeric)
        for feature in self.features.categorical:
            names += [f"{feature}_{value}" for value in self.listed[feature]]
        return names

    def encode(self, rows: DataFrame, paired: bool = False) -> DataFrame:
        """Add the feature vector column. This is a projection, so it also supports streaming.

        ``COMPACT`` holds the same features as an array: numeric values, then category indices.
        With ``paired``, add a second vector in which two values of a categorical feature share a
        slot, encoded as -1 and 1. It gives trees the same one-vs-rest splits in half the slots.
        """
        features = self.features
        scaled = {
            f"_z_{name}": self.preparation.standardised(name)
            for name in features.numeric
        }
        imputed = {
            f"_text_{name}": self.preparation.filled(name)
            for name in features.categorical
        }
        prepared = require_columns(rows, features.names).withColumns(
            {**scaled, **imputed}
        )
        if self.listed:
            prepared = self._one_hot(
                self._indexer().transform(prepared), "_is", values_per_slot=1
            )
            prepared = self._pair_values(prepared) if paired else prepared

        temp_cols = prepared.columns[len(rows.columns) :]
        prepared = self._assemble(prepared, VECTOR, "_is", values_per_slot=1)
        if paired:
            prepared = self._assemble(
                prepared, PAIRED_VECTOR, "_signed", values_per_slot=2
            )
        compact = F.array(*scaled, *(f"_index_{name}" for name in self.listed))
        return prepared.withColumn(COMPACT, compact).drop(*temp_cols)

    def to_dict(self) -> dict:
        """Return the fitted state as a JSON-serialisable dict."""
        return asdict(self)

    @classmethod
    def from_dict(cls, state: dict) -> "FeatureEncoder":
        """Restore an encoder from the output of ``to_dict``."""
        params = state["preparation"]
        scalings = {
            name: ScalingParams(**values) for name, values in params["scalings"].items()
        }
        return cls(
            **{**state, "preparation": Preparation(**{**params, "scalings": scalings})}
        )

    def _indexer(self) -> StringIndexerModel:
        return StringIndexerModel.from_arrays_of_labels(
            list(self.listed.values()),
            inputCols=[f"_text_{name}" for name in self.listed],
            outputCols=[f"_index_{name}" for name in self.listed],
            handleInvalid="keep",
        )

    def _slot_counts(self, values_per_slot: int) -> dict[str, int]:
        return {
            name: math.ceil(len(self.listed[name]) / values_per_slot)
            for name in self.listed
        }

    def _one_hot(
        self, indexed: DataFrame, prefix: str, values_per_slot: int
    ) -> DataFrame:
        """One-hot encode categorical features, setting cardinality in metadata to avoid a scan."""
        slot_cols = {}
        for name, count in self._slot_counts(values_per_slot).items():
            index = F.col(f"_index_{name}")
            column = f"{prefix}_slot_{name}"
            slot = F.when(
                index < len(self.listed[name]), F.floor(index / values_per_slot)
            )
            metadata = {"ml_attr": {"type": "nominal", "num_vals": count + 1}}
            slot_cols[column] = slot.otherwise(count).alias(column, metadata=metadata)
        # The last slot is reserved for unseen values; dropping it encodes them as all zeros.
        output_cols = [f"{prefix}_{name}" for name in self.listed]
        one_hot = OneHotEncoder(
            inputCols=list(slot_cols), outputCols=output_cols, dropLast=True
        )
        with_slots = indexed.select("*", *slot_cols.values())
        return one_hot.fit(with_slots).transform(with_slots)

    def _pair_values(self, indexed: DataFrame) -> DataFrame:
        signs = {
            f"_sign_{name}": F.col(f"_index_{name}") % 2 * 2 - 1 for name in self.listed
        }
        paired = self._one_hot(indexed, "_pair", values_per_slot=2).withColumns(signs)
        for name in self.listed:
            inputs = [f"_sign_{name}", f"_pair_{name}"]
            paired = Interaction(
                inputCols=inputs, outputCol=f"_signed_{name}"
            ).transform(paired)
        return paired

    def _assemble(
        self, rows: DataFrame, output_col: str, prefix: str, values_per_slot: int
    ) -> DataFrame:
        numeric_cols = [f"_z_{name}" for name in self.features.numeric]
        inputs = [*numeric_cols, *(f"{prefix}_{name}" for name in self.listed)]
        size = len(numeric_cols) + sum(self._slot_counts(values_per_slot).values())
        assembled = VectorAssembler(inputCols=inputs, outputCol=output_col).transform(
            rows
        )
        return assembled.withMetadata(output_col, {"ml_attr": {"num_attrs": size}})
