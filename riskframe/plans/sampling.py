"""Splitting, sampling and class balancing of applications. All sampling is reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import resampling, splits
from riskframe.operators.neighbors import APPROX_RECALL, nearest_neighbors
from riskframe.operators.resampling import ClassCounts
from riskframe.operators.scaling import zero_gaps
from riskframe.sources.schemas import NUMERIC_COLUMNS
from riskframe.sources.scratch import materialize
from riskframe.sources.tables import read_applications, read_labelled_applications


def class_balance(spark: SparkSession, data: str) -> DataFrame:
    """Compute the row count and balanced class weight for each target class."""
    return resampling.class_weights(read_labelled_applications(spark, data, []))


def stratified_split(spark: SparkSession, data: str) -> DataFrame:
    """Create a random train/test split with an exact 80/20 ratio in each class."""
    return splits.stratified_split(_load_labels(spark, data))


def stable_holdout_split(spark: SparkSession, data: str) -> DataFrame:
    """Create a roughly 80/20 train/test split whose assignments stay fixed as the table grows."""
    return splits.stable_split(read_labelled_applications(spark, data, []))


def stratified_folds(spark: SparkSession, data: str) -> DataFrame:
    """Assign applications to three stratified cross-validation folds."""
    return splits.stratified_folds(_load_labels(spark, data))


def sample_applications(spark: SparkSession, data: str) -> DataFrame:
    """Sample 1,000 applications for model explanation and flag 100 as the background set."""
    keys_df = read_applications(spark, data, [])
    return splits.sample_rows(read_applications(spark, data), keys=keys_df)


def minority_neighbors(spark: SparkSession, data: str) -> DataFrame:
    """Find each minority-class application's five nearest neighbors within that class."""
    return nearest_neighbors(_load_minority_vectors(spark, data), NUMERIC_COLUMNS)


def minority_neighbors_approx(spark: SparkSession, data: str) -> DataFrame:
    """Approximate ``minority_neighbors`` with at least 90% recall."""
    return nearest_neighbors(
        _load_minority_vectors(spark, data), NUMERIC_COLUMNS, recall=APPROX_RECALL
    )


def smote_oversample(spark: SparkSession, data: str) -> DataFrame:
    """Add synthetic minority rows to the applications with SMOTE until class sizes are equal."""
    return resampling.oversample(_load_vectors(spark, data), NUMERIC_COLUMNS)


def smote_oversample_approx(spark: SparkSession, data: str) -> DataFrame:
    """Oversample like ``smote_oversample``, using neighbors from ``minority_neighbors_approx``."""
    return resampling.oversample(
        _load_vectors(spark, data), NUMERIC_COLUMNS, recall=APPROX_RECALL
    )


def undersample_majority(spark: SparkSession, data: str) -> DataFrame:
    """Undersample the majority class to a minority-to-majority ratio of 0.8."""
    return resampling.undersample(_load_labels(spark, data))


def rebalance_training_set(spark: SparkSession, data: str) -> DataFrame:
    """Split the data, then oversample and undersample the training set; the test set is unchanged."""
    split_df = splits.stratified_split(_load_vectors(spark, data))
    train_df = resampling.rebalance(split_df.where(splits.IS_TRAIN), NUMERIC_COLUMNS)
    test_df = resampling.mark_non_synthetic(
        split_df.where(splits.IS_TEST), NUMERIC_COLUMNS
    )
    return train_df.select(F.lit(splits.TRAIN).alias("split"), "*").unionByName(
        test_df.withColumn("split", F.lit(splits.TEST))
    )


def _load_labels(spark: SparkSession, data: str) -> DataFrame:
    return materialize(read_labelled_applications(spark, data, []))


def _load_vectors(spark: SparkSession, data: str) -> DataFrame:
    return materialize(
        zero_gaps(
            read_labelled_applications(spark, data, NUMERIC_COLUMNS), NUMERIC_COLUMNS
        )
    )


def _load_minority_vectors(spark: SparkSession, data: str) -> DataFrame:
    vectors_df = _load_vectors(spark, data)
    return ClassCounts.of(vectors_df).minority_rows(vectors_df)
