"""A random forest for two classes that is grown and applied with built-in functions only.

See Breiman, "Random Forests" (Machine Learning, 2001). All trees grow together, a level per job:
the examples are counted per node, feature and value, and running sums give every possible split.
Only the best split of each node is collected.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from runledger.llm.corpus import collection_literal, uniform

_NODES_TYPE = "array<struct<feature:int,threshold:double,left:int,share:double>>"


def _leaf(share: float) -> dict:
    return {"share": share}


def _bootstrap_weight(lot: Column) -> Column:
    """How often an example is drawn with replacement: Poisson with mean 1, from a uniform lot."""
    chances = [math.exp(-1) / math.factorial(times) for times in range(8)]
    return sum(
        (lot > sum(chances[: times + 1])).cast("int") for times in range(len(chances))
    )


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees, of which the first ``trees`` are the roots.

    A node has the ``share`` of positive examples that reached it. Unless it is a leaf, it also has
    a ``feature``, a ``threshold`` and the number of its ``left`` child; the right one is next.
    """

    nodes: list[dict]
    trees: int
    depth: int

    def _node(self, number: Column) -> Column:
        return F.get(collection_literal(self.nodes, _NODES_TYPE), number)

    def leaf_of(self, features: Column, tree: Column) -> Column:
        """The number of the leaf that an array of features reaches in a tree."""

        def descend(number: Column, _level: Column) -> Column:
            node = self._node(number)
            goes_right = F.get(features, node["feature"]) > node["threshold"]
            return F.coalesce(node["left"] + goes_right.cast("int"), number)

        return F.aggregate(F.array_repeat(F.lit(0), self.depth), tree, descend)

    def probability(self, features: Column) -> Column:
        """The mean share of positive examples in the leaves that an array of features reaches."""
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(self.trees - 1)),
            F.lit(0.0),
            lambda total, tree: total
            + self._node(self.leaf_of(features, tree))["share"],
            lambda total: total / self.trees,
        )

    def split(self, splits: list[Row]) -> "Forest":
        """The forest with one more level."""
        nodes = list(self.nodes)
        for split in sorted(splits):
            branch = {
                "feature": split.feature,
                "threshold": split.threshold,
                "left": len(nodes),
            }
            nodes[split.node] = nodes[split.node] | branch
            nodes += [_leaf(split.left_share), _leaf(split.right_share)]
        return replace(self, nodes=nodes, depth=self.depth + 1)


def _best_splits(cells: DataFrame, min_leaf: int) -> DataFrame:
    """For each impure node, the split of a feature's values with the lowest Gini impurity."""
    whole = Window.partitionBy("tree", "node", "feature")
    upward = whole.orderBy("value")
    left, left_positive = (F.sum(name).over(upward) for name in ("weight", "positive"))
    total, positive = (F.sum(name).over(whole) for name in ("weight", "positive"))
    sides = cells.withColumns(
        {
            "threshold": (F.col("value") + F.lead("value").over(upward)) / 2,
            "left": left,
            "right": total - left,
            "left_share": left_positive / left,
            "right_share": F.try_divide(positive - left_positive, total - left),
        }
    )
    impurity = sum(
        F.col(side) * F.col(f"{side}_share") * (1 - F.col(f"{side}_share"))
        for side in ("left", "right")
    )
    choice = F.struct(
        impurity.alias("gini"), "feature", "threshold", "left_share", "right_share"
    )
    return (
        sides.filter(F.least("left", "right") >= min_leaf)
        .filter(F.col("left_share") != F.col("right_share"))
        .groupBy("tree", "node")
        .agg(F.min(choice).alias("best"))
        .select("node", "best.*")
    )


def train_forest(
    examples: DataFrame,
    trees: int = 32,
    depth: int = 8,
    min_leaf: int = 2,
    seed: int = 0,
) -> Forest:
    """Learn from a stored table of ``example`` (an id), ``features`` (numbers) and ``label``.

    Each tree sees a bootstrap sample, and each node the square root of the number of features. A
    tree's examples meet in one task, so callers bound their number. Equally good splits go to the
    first feature and the lowest threshold. Without examples, every probability is 1.
    """
    label = F.col("label").cast("int")
    share, width = examples.agg(F.avg(label), F.max(F.size("features"))).first()
    forest = Forest([_leaf(1.0 if share is None else share)] * trees, trees, 0)
    bagged = (
        examples.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        .withColumn(
            "weight", _bootstrap_weight(uniform(F.lit(seed), "example", "tree"))
        )
        .filter(F.col("weight") > 0)
        .repartition(trees, "tree")
    )
    for level in range(depth if width else 0):
        tried = uniform(F.lit(seed), F.lit(level), "node", "feature") < width**-0.5
        cells = (
            bagged.withColumn("node", forest.leaf_of(F.col("features"), F.col("tree")))
            .select("*", F.posexplode("features").alias("feature", "value"))
            .filter(tried)
            .groupBy("tree", "node", "feature", "value")
            .agg(
                F.sum("weight").alias("weight"),
                F.sum(label * F.col("weight")).alias("positive"),
            )
        )
        forest = forest.split(_best_splits(cells, min_leaf).collect())
    return forest
