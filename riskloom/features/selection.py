"""Feature selection by Information Value (IV) and pairwise correlation."""

from collections.abc import Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame

from riskloom.features.woe import AutoWoeEncoder
from riskloom.functions.evidence import as_category, count_classes, is_labelled
from riskloom.operators.binning import round_features
from riskloom.sources.storage import materialize_as_parquet
from riskloom.sources.tables import create_local_table

# Decimal places used in comparisons, so that floating-point error doesn't affect the selection.
_DECIMALS = 9

_REPORT_SCHEMA = (
    "feature string, place bigint, iv double, verdict string, closest_feature string, "
    "abs_correlation double"
)


class FeatureSelectionResult(NamedTuple):
    """The per-feature report, and the examples with ``<feature>_woe`` for each selected feature."""

    report: DataFrame
    examples: DataFrame


def select_features(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    min_iv: float = 0.02,
    max_correlation: float = 0.7,
) -> FeatureSelectionResult:
    """Greedily select features by descending Information Value, breaking ties by name.

    A feature is 'weak' if its IV is below ``min_iv``, 'redundant' if the absolute correlation of
    its smoothed WoE with an already selected feature exceeds ``max_correlation``, and 'kept'
    otherwise. If either class is missing, features can't be evaluated and the report is empty.
    """
    features = [*numeric, *categorical]
    rounded = round_features(df.where(is_labelled(label)), numeric)
    examples = materialize_as_parquet(
        rounded.withColumns({c: as_category(c) for c in categorical})
    )
    if not all(examples.select(count_classes(label)).first()):
        return FeatureSelectionResult(
            create_local_table(df.sparkSession, [], _REPORT_SCHEMA),
            examples.drop(*features),
        )

    model = AutoWoeEncoder(features, label, smoothed=True).fit(examples)
    ivs = dict(model.information_values().select("feature", "iv").collect())
    ranked = sorted(features, key=lambda name: (-round(ivs[name], _DECIMALS), name))
    candidates = [name for name in ranked if round(ivs[name], _DECIMALS) >= min_iv]
    encoded = model.transform(examples)
    corr_matrix = _absolute_correlations(encoded, candidates)

    selected, report = [], []
    for rank, name in enumerate(ranked, 1):
        correlations = {
            other: corr_matrix[name, other] for other in selected if name in candidates
        }
        closest = max(
            correlations, key=lambda c: round(correlations[c], _DECIMALS), default=None
        )
        if name not in candidates:
            verdict = "weak"
        elif correlations and round(correlations[closest], _DECIMALS) > max_correlation:
            verdict = "redundant"
        else:
            verdict = "kept"
            selected.append(name)
        report.append(
            (name, rank, ivs[name], verdict, closest, correlations.get(closest))
        )
    dropped_cols = [f"{name}_woe" for name in features if name not in selected]
    return FeatureSelectionResult(
        create_local_table(df.sparkSession, report, _REPORT_SCHEMA),
        encoded.drop(*dropped_cols),
    )


def _absolute_correlations(
    encoded: DataFrame, features: Sequence[str]
) -> Mapping[tuple[str, str], float]:
    """Return the absolute Pearson correlation of each WoE feature pair; 0 if either is constant."""
    if len(features) < 2:
        return {}
    assembler = VectorAssembler(
        inputCols=[f"{c}_woe" for c in features], outputCol="_weights"
    )
    (matrix,) = Correlation.corr(assembler.transform(encoded), "_weights").first()
    abs_correlations = np.abs(np.nan_to_num(matrix.toArray())).clip(max=1)
    return dict(zip(product(features, repeat=2), abs_correlations.ravel().tolist()))
