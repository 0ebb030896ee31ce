"""Tree model explanations: decision rules and per-prediction feature contributions."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.models.cells import (
    WEIGHT_COLUMN,
    get_feature_combinations,
    aggregate_cells,
)
from beatbook.models.learners import TREE_DEPTH, Forest
from beatbook.models.training import fit_model
from beatbook.models.tree_paths import Leaf, PathStep, extract_leaves, with_leaf_indices
from beatbook.operators.bounded import create_small_dataframe
from beatbook.operators.keys import deduplicate_by_key
from beatbook.schema import FEATURE_COLUMNS
from beatbook.sources.model_rows import select_usable_rows
from beatbook.storage.scratch import materialize

CONTRIBUTION_COLUMNS = (
    "district_contribution",
    "type_contribution",
    "hour_contribution",
    "domestic_contribution",
)

_RULE_SCHEMA = (
    "rule_no int, primary_types array<string>, domestic_values array<boolean>, "
    "district_min int, district_max int, hour_min int, hour_max int"
)


def extract_arrest_rules(incidents: DataFrame, depth: int = TREE_DEPTH) -> DataFrame:
    """Fit a decision tree and return one rule per leaf, with its row count and arrest rate.

    Each rule lists the types and domestic values it covers, and inclusive ranges for district and hour.
    Every usable row matches exactly one rule.
    """
    spark = incidents.sparkSession
    cells = aggregate_cells(select_usable_rows(incidents))
    tree = fit_model(cells, Forest(trees=1, depth=depth))
    categories = tree.categories()
    district_range = cells.agg(F.min("district"), F.max("district")).first()
    rules = [
        (
            leaf.leaf_no + 1,
            _get_leaf_categories(leaf, "primary_type", categories),
            [
                flag == "true"
                for flag in _get_leaf_categories(leaf, "domestic_str", categories)
            ],
            *_get_leaf_range(leaf, "district", *district_range),
            *_get_leaf_range(leaf, "hour_of_day", 0, 23),
        )
        for leaf in extract_leaves(spark, tree)
    ]
    rule_stats = (
        with_leaf_indices(tree, cells)
        .groupBy((F.col("leaves")[0] + 1).alias("rule_no"))
        .agg(
            F.sum(WEIGHT_COLUMN).alias("total"),
            (F.sum(F.col("label") * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)).alias(
                "arrest_rate"
            ),
        )
    )
    return create_small_dataframe(spark, rules, _RULE_SCHEMA).join(
        rule_stats, "rule_no"
    )


def compute_feature_contributions(
    incidents: DataFrame, learner: Forest = Forest()
) -> DataFrame:
    """Return each usable incident's features and forest ``score``, decomposed into ``base_rate`` plus `CONTRIBUTION_COLUMNS`.

    Uses the Saabas method: the change in arrest rate at each split on the root-to-leaf path is attributed
    to the split feature, and the contributions are averaged over the trees. The forest is trained on all
    usable rows, and contributions are computed once per distinct feature combination.
    """
    spark = incidents.sparkSession
    usable_df = select_usable_rows(incidents)
    cells = aggregate_cells(usable_df)
    forest = fit_model(cells, learner)
    component_cols = ["base_rate", *CONTRIBUTION_COLUMNS]
    leaf_contributions = create_small_dataframe(
        spark,
        [
            (
                leaf.tree_no,
                leaf.leaf_no,
                leaf.root_share,
                *_get_leaf_contributions(leaf),
            )
            for leaf in extract_leaves(spark, forest)
        ],
        ", ".join(
            [
                "tree_no int",
                "leaf_no int",
                *(f"{name} double" for name in component_cols),
            ]
        ),
    )
    explanations = (
        with_leaf_indices(forest, get_feature_combinations(cells))
        .select(
            *FEATURE_COLUMNS,
            "score",
            F.posexplode("leaves").alias("tree_no", "leaf_no"),
        )
        .join(leaf_contributions, ["tree_no", "leaf_no"])
        .groupBy(*FEATURE_COLUMNS, "score")
        .agg(*(F.avg(name).alias(name) for name in component_cols))
    )
    return (
        deduplicate_by_key(usable_df, "incident_id", *FEATURE_COLUMNS)
        .join(materialize(explanations, "explanations"), list(FEATURE_COLUMNS))
        .select("incident_id", *FEATURE_COLUMNS, *component_cols, "score")
    )


def _get_feature_splits(leaf: Leaf, column: str) -> list[PathStep]:
    return [step for step in leaf.steps if step.column == column]


def _get_leaf_contributions(leaf: Leaf) -> list[float]:
    return [
        math.fsum(step.change for step in _get_feature_splits(leaf, column))
        for column in FEATURE_COLUMNS
    ]


def _get_leaf_categories(
    leaf: Leaf, column: str, categories: Mapping[str, list[str]]
) -> list[str]:
    steps = _get_feature_splits(leaf, column)
    return sorted(
        category
        for index, category in enumerate(categories[column])
        if all((index in step.test) == step.goes_left for step in steps)
    )


def _get_leaf_range(
    leaf: Leaf, column: str, min_value: int, max_value: int
) -> tuple[int, int]:
    steps = _get_feature_splits(leaf, column)
    lower_bounds = (
        math.floor(step.test[0]) + 1 for step in steps if not step.goes_left
    )
    upper_bounds = (math.floor(step.test[0]) for step in steps if step.goes_left)
    return max([min_value, *lower_bounds]), min([max_value, *upper_bounds])
