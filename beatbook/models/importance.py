"""Feature importance for the arrest models."""

import math
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.draws import DEFAULT_SEED, uniform
from beatbook.models.cells import WEIGHT_COLUMN, count_rows, aggregate_cells
from beatbook.models.comparison import compute_cell_auc
from beatbook.models.features import FEATURE_NAMES, VECTOR_COLUMNS
from beatbook.models.learners import Forest, Learner, Logistic
from beatbook.models.model import ArrestModel
from beatbook.models.split import SPLIT_KEY, split_holdout
from beatbook.models.training import fit_model
from beatbook.operators.bounded import create_small_dataframe
from beatbook.operators.running import RunningAggregate, with_running_aggregates
from beatbook.operators.skew import max_group_rows
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.model_rows import select_usable_rows

# Bar length, in characters, for an importance of 1.0.
BAR_WIDTH = 50

_TERM_SCHEMA = "term string, n_rows bigint, feature_sd double, coefficient double"
_UNSHUFFLED = "none"


def impurity_importances(spark: SparkSession, forest: ArrestModel) -> DataFrame:
    """Return the forest's impurity-based feature importances in descending order, with bars for a text chart.

    Importances and bars are null if the forest was fitted on no rows.
    """
    importances = (
        []
        if forest.is_blank
        else forest.predictor.featureImportances.toArray().tolist()
    )
    ranked = sorted(
        zip_longest(FEATURE_NAMES, importances),
        key=lambda pair: pair[1] or 0.0,
        reverse=True,
    )
    rows = [
        (name, importance, rank_no)
        for rank_no, (name, importance) in enumerate(ranked, start=1)
    ]
    bar = F.repeat(F.lit("#"), F.floor(F.col("importance") * BAR_WIDTH).cast("int"))
    return create_small_dataframe(
        spark, rows, "feature string, importance double, rank_no int"
    ).withColumn("bar", bar)


def rank_forest_features(
    incidents: DataFrame, learner: Forest = Forest(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit the forest on the training split and return its `impurity_importances`."""
    _, holdout = split_holdout(select_usable_rows(incidents), seed)
    importances = impurity_importances(
        incidents.sparkSession, fit_model(holdout.train, learner)
    )
    n_rows, _ = holdout.size_columns()
    return importances.select("feature", n_rows, "importance", "rank_no", "bar")


def linear_coefficients(
    incidents: DataFrame, learner: Logistic = Logistic()
) -> DataFrame:
    """Fit the linear model on all usable rows and return its unstandardised coefficients and odds ratios.

    If there are no usable rows, the statistics for every term are null.
    """
    cells = aggregate_cells(select_usable_rows(incidents))
    model = fit_model(cells, learner)
    n_rows, coefficients, stddevs = count_rows(cells), [], []
    if not model.is_blank:
        coefficients = [
            *model.predictor.coefficients.toArray().tolist(),
            model.predictor.intercept,
        ]
        stddevs = _standard_deviations(model.encode(cells), n_rows)
    rows = [
        (term, n_rows, stddev, coefficient)
        for term, stddev, coefficient in zip_longest(
            [*FEATURE_NAMES, "intercept"], stddevs, coefficients
        )
    ]
    return create_small_dataframe(
        incidents.sparkSession, rows, _TERM_SCHEMA
    ).withColumn("odds_ratio", F.exp("coefficient"))


def permutation_importances(
    incidents: DataFrame, learner: Learner = Forest(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the drop in test ROC AUC when each feature in turn is permuted across the scorable test rows."""
    spark = incidents.sparkSession
    split_df, holdout = split_holdout(select_usable_rows(incidents), seed)
    model = fit_model(holdout.train, learner)
    scorable_df = split_df.filter((F.col("side") == "test") & model.knows_categories())
    permuted_df = _with_permuted_features(
        scorable_df, seed, large=holdout.n_test > max_group_rows(spark)
    )

    variants = [
        _permutation_struct(_UNSHUFFLED, None),
        *map(_permutation_struct, FEATURE_NAMES, FEATURE_COLUMNS),
    ]
    cells = aggregate_cells(
        permuted_df.select("label", F.inline(F.array(*variants))), "feature"
    )
    auc_by_feature = {
        row.feature: row.auc
        for row in compute_cell_auc([model.score_cells(cells)], ["feature"]).collect()
    }
    results = create_small_dataframe(
        spark,
        [
            (
                name,
                holdout.n_rows,
                holdout.n_test,
                auc_by_feature.get(_UNSHUFFLED),
                auc_by_feature.get(name),
            )
            for name in FEATURE_NAMES
        ],
        "feature string, n_rows bigint, n_test bigint, base_auc double, shuffled_auc double",
    )
    return results.withColumn("auc_drop", F.col("base_auc") - F.col("shuffled_auc"))


def _standard_deviations(encoded_cells: DataFrame, n_rows: int) -> list[float | None]:
    """Compute the sample standard deviation of each encoded feature, weighting cells by their row counts."""
    weight = F.col(WEIGHT_COLUMN).cast("double")
    means = encoded_cells.agg(
        *(F.sum(weight * F.col(name)) / n_rows for name in VECTOR_COLUMNS)
    ).first()
    sums_of_squares = (
        F.sum(weight * (F.col(name) - mean) ** 2)
        for name, mean in zip(VECTOR_COLUMNS, means)
    )
    return [
        math.sqrt(total / (n_rows - 1)) if n_rows > 1 else None
        for total in encoded_cells.agg(*sums_of_squares).first()
    ]


def _with_permuted_features(df: DataFrame, seed: int, large: bool) -> DataFrame:
    """Order rows randomly and add the previous row's features as ``donor``, wrapping around for the first row.

    This circular shift uses every row exactly once, so it permutes all rows without a join.
    """
    order_cols = ["place", *FEATURE_COLUMNS]
    keyed_df = df.select(
        uniform(SPLIT_KEY, "shuffle", seed).alias("place"), *FEATURE_COLUMNS, "label"
    )
    shift_aggs = {
        "previous": RunningAggregate("max", F.struct(*order_cols), "before"),
        "last": RunningAggregate("max", F.struct(*order_cols), "all"),
    }
    return with_running_aggregates(
        keyed_df, [], order_cols, shift_aggs, large_groups=large
    ).withColumn("donor", F.coalesce("previous", "last"))


def _permutation_struct(name: str, shuffled: str | None) -> Column:
    values = (
        F.col(f"donor.{column}" if column == shuffled else column).alias(column)
        for column in FEATURE_COLUMNS
    )
    return F.struct(F.lit(name).alias("feature"), *values)
