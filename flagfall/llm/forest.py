"""A random forest trained with Spark ML and evaluated as a single SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, col, expr, lit

from flagfall.sources.files import FileSystemClient
from flagfall.sources.scratch import temporary_folder


@dataclass(frozen=True)
class SqlForest:
    """Stores each tree as SQL that maps a row's feature columns to the fraction of positive examples in its leaf."""

    trees: tuple[str, ...]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        feature_cols: Sequence[str],
        label_col: str,
        trees: int,
        depth: int,
    ) -> SqlForest:
        """Train on the boolean ``label_col``. Single-class input always predicts that class; empty input predicts true."""
        classes = {row[0] for row in examples.select(label_col).distinct().collect()}
        if len(classes) < 2:
            return cls(("0D" if False in classes else "1D",))
        assembled = VectorAssembler(
            inputCols=list(feature_cols), outputCol="features"
        ).transform(examples)
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=2, seed=0
        )
        model = classifier.fit(
            assembled.select("features", col(label_col).cast("double").alias("label"))
        )
        # Tree nodes are only accessible from Python through the saved model.
        with temporary_folder(examples.sparkSession, "forest") as model_dir:
            model.save(model_dir)
            node_rows = examples.sparkSession.read.parquet(
                FileSystemClient.literal(f"{model_dir}/data")
            ).collect()
        nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

        def node_to_sql(tree_id: int, node_id: int) -> str:
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                return f"{node.impurityStats[1] / sum(node.impurityStats)!r}D"
            condition = f"`{feature_cols[node.split.featureIndex]}` <= {node.split.leftCategoriesOrThreshold[0]!r}D"
            return f"if({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

        return cls(
            tuple(
                node_to_sql(tree_id, 0)
                for tree_id in range(trees)
                if sum(nodes[tree_id, 0].impurityStats)
            )
        )

    def probability(self) -> Column:
        """Return the mean tree score. Aggregating an array bypasses codegen, for which the trees are too large."""
        scores = array(*map(expr, self.trees))
        return aggregate(scores, lit(0.0), lambda acc, score: acc + score) / len(
            self.trees
        )
