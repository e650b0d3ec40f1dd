"""Train, score and backtest a binary classifier."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.operators.frames import create_local_df, union_all
from tillmark.operators.ordered import with_running_aggregates, total
from tillmark.storage.workspace import materialize

_NUM_HASHED_FEATURES = 1 << 12


def train(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    prior_strength: float,
) -> PipelineModel:
    """Fit a logistic regression on numeric and categorical features, allowing null or unseen values at scoring time.

    Features are hashed, so the model has a fixed size. They are not standardised: a rare category's coefficient
    should stay near zero until its rows outweigh `prior_strength`. Keep numeric features near unit scale.
    """
    # Collapse duplicate examples into one weighted row, so duplicates add no cost to solver iterations.
    deduplicated = examples.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    ).agg(F.count("*").alias("weight"))
    # Add one low-weight example per class, so training succeeds even if a class is missing from the data.
    pseudo_examples = create_local_df(
        examples.sparkSession, [(0.0, 1e-3), (1.0, 1e-3)], "label double, weight double"
    )
    weighted = materialize(union_all([deduplicated, pseudo_examples]).hint("rebalance"))
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=prior_strength / weighted.agg(F.sum("weight")).first()[0],
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted)


def score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Return `df` with the positive-class probability added as `output_col`."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def backtest(
    scored: DataFrame, label_col: str, score_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the exact ROC AUC, mean score and observed positive rate for each named score column.

    Null scores are treated as 0. The AUC is null unless both classes are present.
    """
    label = F.col(label_col)
    counts_by_score = (
        scored.select(
            label,
            *[F.zeroifnull(column).alias(name) for name, column in score_cols.items()]
        )
        .unpivot(label_col, list(score_cols), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(F.count_if(label).alias("yes"), F.count_if(~label).alias("no"))
    )
    positives, negatives = F.col("yes"), F.col("no")
    ranked = with_running_aggregates(
        counts_by_score, ["scorer"], ["score"], before={"no_below": total(negatives)}
    )
    # AUC is the fraction of positive-negative pairs that are ranked correctly, with ties counting as half.
    concordant_pairs = F.sum(positives * (F.col("no_below") + negatives / 2))
    return ranked.groupBy("scorer").agg(
        F.sum(positives + negatives).alias("row_count"),
        F.sum(positives).alias("positive_count"),
        F.try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        (
            F.sum(F.col("score") * (positives + negatives))
            / F.sum(positives + negatives)
        ).alias("mean_score"),
        (F.sum(positives) / F.sum(positives + negatives)).alias("positive_share"),
    )
