"""Parse MLlib decision trees into plain data and compile them to Spark SQL expressions."""

import re
from typing import NamedTuple

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.regression import DecisionTreeRegressionModel


class Split(NamedTuple):
    """An internal node. Each child is another split or a leaf prediction."""

    feature: int
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | float


def read_tree(
    model: DecisionTreeClassificationModel | DecisionTreeRegressionModel,
) -> Tree:
    """Parse a fitted decision tree over continuous features."""
    # The debug string lists the nodes in preorder, with numbers at full precision.
    nodes = re.finditer(
        r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", model.toDebugString
    )

    def read_node() -> Tree:
        feature, threshold, prediction = next(nodes).groups()
        if prediction:
            return float(prediction)
        return Split(int(feature), float(threshold), read_node(), read_node())

    return read_node()


def tree_to_sql(tree: Tree, features_col: str) -> str:
    """Compile a tree's prediction to a SQL expression over the array column `features_col`."""
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    branches = ", ".join(
        tree_to_sql(child, features_col) for child in (tree.at_most, tree.above)
    )
    return f"if({features_col}[{tree.feature}] <= {tree.threshold!r}D, {branches})"
