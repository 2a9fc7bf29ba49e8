"""Secret detection and redaction using only native Spark expressions.

A broad regex finds candidates, and a random forest trained on labelled findings filters out false
positives. The forest is compiled to a SQL expression, so a scan is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    char_length,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from skyledger.llm.columns import struct_except
from skyledger.llm.secret_findings import (
    extract_features,
    find_candidates,
    detect_format,
    to_findings,
)
from skyledger.llm.tables import materialize_table

SAMPLE_FINDINGS = 200_000
NUM_TREES = 25
DEPTH = 10
THRESHOLD = 0.5
REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class SecretForest:
    """A random forest stored as one SQL expression per tree, each predicting 0 or 1 from a feature array `f`."""

    trees: tuple[str, ...]

    @classmethod
    def of_model(cls, model: RandomForestClassificationModel) -> Self:
        """Parse the trees from a fitted model's debug string. Raises ValueError unless every node is parsed."""
        parsed_nodes = re.findall(
            r"If \(feature (\d+) <= ([^)]+)\)|Predict: (\d)", model.toDebugString
        )
        nodes = iter(parsed_nodes)
        trees = tuple(_tree_sql(nodes) for _ in range(model.getNumTrees))
        if len(parsed_nodes) != model.totalNumNodes or next(nodes, None):
            raise ValueError("the listing of the forest was not understood")
        return cls(trees)

    def scores(self, features_column: str) -> Column:
        """Return the fraction of trees that predict a secret for each feature array in `features_column`."""
        return expr(
            f"transform({features_column}, f -> ({' + '.join(self.trees)}) / {len(self.trees)})"
        )


def _tree_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
    """Build the next tree's SQL from preorder nodes, each either a (feature, threshold) split or a leaf prediction."""
    feature, threshold, prediction = next(nodes)
    return (
        prediction
        or f"IF(f[{feature}] <= {threshold}D, {_tree_sql(nodes)}, {_tree_sql(nodes)})"
    )


def train_secret_forest(
    findings: DataFrame,
    sample_size: int = SAMPLE_FINDINGS,
    num_trees: int = NUM_TREES,
    max_depth: int = DEPTH,
) -> SecretForest:
    """Train a random forest on findings with `value`, `before`, `after`, `path` and the label `is_secret`.

    Uses a hash-based sample of at most `sample_size` findings. Unlabelled findings are ignored.
    Raises ValueError if there are no labelled findings.
    """
    input_columns = [col(name) for name in ("value", "before", "after", "path")]
    sample_df = materialize_table(
        findings.filter(col("is_secret").isNotNull())
        .orderBy(xxhash64(*input_columns), "is_secret")
        .limit(sample_size)
        .select(
            extract_features(*input_columns).alias("features"),
            col("is_secret").cast("double").alias("label"),
        ),
        "findings",
    )
    if sample_df.isEmpty():
        raise ValueError("there are no labelled findings to learn from")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=1
    )
    return SecretForest.of_model(
        classifier.fit(sample_df.withColumn("features", array_to_vector("features")))
    )


def scan_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path_column: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Redact secrets in the full `text` of each document. `path_column` optionally names the source path column.

    Returns every row with its other columns, the redacted `text`, `n_candidates` and `secrets`,
    overwriting any existing columns with those names. `secrets` holds the `start` (0-based code point
    offset in the original text), `length`, `kind` and `score` of each candidate scoring at least `threshold`.

    A null text stays null and has no secrets; a null path is treated as empty. Duplicate rows get the
    same result, and empty input produces empty output. Runtime is linear in the text length.
    """
    path = col(path_column) if path_column else lit(None)
    values = col("candidates.values")
    gaps = col("candidates.gaps")
    scores = col("scores")

    def build_features(finding: Column) -> Column:
        return extract_features(
            finding.value, finding.before, finding.after, col("path")
        )

    def to_secret_struct(finding: Column, score: Column) -> Column:
        span = finding.start.alias("start"), char_length(finding.value).cast(
            "long"
        ).alias("length")
        secret = struct(
            *span, detect_format(finding.value).alias("kind"), score.alias("score")
        )
        return when(score >= threshold, secret)

    # If `scores` were referenced inside a lambda, Spark could inline it and recompute it for every candidate.
    masked = zip_with(
        values,
        scores,
        lambda value, score: when(score >= threshold, REDACTION).otherwise(value),
    )
    redacted_text = array_join(
        zip_with(gaps, masked, lambda gap, value: concat_ws("", gap, value)), ""
    )
    return (
        documents.select(
            struct_except(documents, "text", "n_candidates", "secrets").alias("row"),
            col("text").isNotNull().alias("has_text"),
            path.cast("string").alias("path"),
            find_candidates(coalesce("text", lit(""))).alias("candidates"),
        )
        .withColumn("findings", to_findings(values, gaps))
        .withColumn("features", transform("findings", build_features))
        .withColumn("scores", forest.scores("features"))
        .select(
            "row",
            when(col("has_text"), redacted_text).alias("text"),
            size(values).alias("n_candidates"),
            array_compact(zip_with("findings", scores, to_secret_struct)).alias(
                "secrets"
            ),
        )
        .select("row.*", "text", "n_candidates", "secrets")
    )
