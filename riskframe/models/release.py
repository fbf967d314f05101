"""Save and load model releases: fitted models and their preprocessor, stored as tables in a folder.

``model_features`` lists the inputs with their scales and categories, ``model_trees`` holds the
boosted model and ``model_logistic`` the linear one. Releases trained by this package also include
``model_codes``, which supports any number of categories, and ``preparation.json``. If a feature's
categories are too large for ``model_features``, ``CODE_TABLE_PLACEHOLDER`` is stored there instead.
Only numeric features have an empty category list.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from riskframe.kernels.predictors import LEAF, Forest, Linear, Tree
from riskframe.models.preparation import Feature, Preprocessor
from riskframe.operators.encoding import CodeBook
from riskframe.operators.scaling import Scale
from riskframe.session import run_concurrently
from riskframe.sources import files
from riskframe.sources.schemas import to_ddl
from riskframe.sources.tables import find_table, create_small_df, write_tables
from riskframe.sources.versions import get_current_version

FEATURES_TABLE = "model_features"
TREES_TABLE = "model_trees"
LOGISTIC_TABLE = "model_logistic"
CODES_TABLE = "model_codes"
OPTIONS_FILE = "preparation.json"
INTERCEPT = "(intercept)"
CODE_TABLE_PLACEHOLDER = [f"(listed in {CODES_TABLE})"]

# Models are sent to every task, so stored tables larger than this are rejected.
MAX_TABLE_BYTES = 64 << 20

_NODE_SCHEMA = {
    "node": "int",
    "feature": "string",
    "threshold": "double",
    "left_node": "int",
    "right_node": "int",
    "leaf_value": "double",
    "cover": "double",
    "gain": "double",
}
_SCHEMAS = {
    FEATURES_TABLE: {
        "feature": "string",
        "ordinal": "int",
        "categories": "array<string>",
        "scale_mean": "double",
        "scale_std": "double",
    },
    TREES_TABLE: {
        "tree_id": "bigint",
        "nodes": f"array<struct<{to_ddl(_NODE_SCHEMA)}>>",
    },
    LOGISTIC_TABLE: {"term": "string", "weight": "double"},
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRelease:
    """The preprocessor and fitted models required for scoring."""

    preparation: Preprocessor
    boosted: Forest | None = None
    logistic: Linear | None = None

    @property
    def model(self) -> Forest | Linear:
        """The model used for scoring: boosted if available, otherwise logistic."""
        return self.logistic if self.boosted is None else self.boosted

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write all artifacts to ``folder``, which should be a version not yet marked complete."""
        preprocessor = self.preparation
        rows = []
        max_list_bytes = MAX_TABLE_BYTES // (2 * len(preprocessor.codes.sizes) + 1)
        for name, ordinal, scale in preprocessor.features:
            categories = preprocessor.codes.listed(name, max_list_bytes)
            rows.append(
                (
                    name,
                    ordinal,
                    CODE_TABLE_PLACEHOLDER if categories is None else categories,
                    *scale,
                )
            )
        tables = {
            FEATURES_TABLE: create_small_df(spark, rows, _SCHEMAS[FEATURES_TABLE])
        }
        if self.boosted is not None:
            tables[TREES_TABLE] = forest_to_df(spark, self.boosted, preprocessor.names)
        if self.logistic is not None:
            tables[LOGISTIC_TABLE] = linear_to_df(
                spark, self.logistic, preprocessor.names
            )
        write_tables(folder, tables | {CODES_TABLE: preprocessor.codes.table})
        options = {
            "smoothed_ratios": preprocessor.smoothed_ratios,
            "zero_gaps": preprocessor.zero_gaps,
        }
        files.write_json(spark, f"{folder}/{OPTIONS_FILE}", options)


def load_release(
    spark: SparkSession, location: str, models: Sequence[str] = (TREES_TABLE,)
) -> ModelRelease:
    """Load the preprocessor and the named models. Raise if any of them is missing or empty."""
    folder = get_current_version(spark, location)
    table_names = [FEATURES_TABLE, *models]
    readers = [partial(_load_arrow_table, spark, folder, name) for name in table_names]
    tables = dict(zip(table_names, run_concurrently(spark, readers)))
    preprocessor = _load_preprocessor(spark, folder, tables[FEATURES_TABLE])
    return ModelRelease(
        preprocessor,
        (
            _parse_forest(tables[TREES_TABLE], preprocessor.names)
            if TREES_TABLE in tables
            else None
        ),
        (
            _parse_linear(tables[LOGISTIC_TABLE], preprocessor.names)
            if LOGISTIC_TABLE in tables
            else None
        ),
    )


def load_release_with_fallback(spark: SparkSession, location: str) -> ModelRelease:
    """Load a release, falling back to its logistic model if the trees are missing or unreadable."""
    try:
        return load_release(spark, location)
    except (FileNotFoundError, ValueError) as error:
        log.warning("%s; looking for a model without trees", error)
        return load_release(spark, location, [LOGISTIC_TABLE])


def load_trees_only(
    spark: SparkSession, location: str, columns: Sequence[str]
) -> ModelRelease:
    """Load trees without feature metadata, using ``columns`` and all split features unscaled."""
    trees = _load_arrow_table(spark, location, TREES_TABLE)
    split_features = set(
        pc.struct_field(pc.list_flatten(trees["nodes"]), "feature")
        .drop_null()
        .to_pylist()
    )
    names = [*columns, *sorted(split_features.difference(columns))]
    features = [Feature(name, ordinal) for ordinal, name in enumerate(names)]
    return ModelRelease(
        Preprocessor(features, CodeBook.from_lists(spark, {})),
        _parse_forest(trees, names),
    )


def read_model_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one of a release's tables as a DataFrame for analysis."""
    return spark.read.schema(to_ddl(_SCHEMAS[name])).parquet(
        find_table(spark, location, name)
    )


def forest_to_df(
    spark: SparkSession, forest: Forest, features: Sequence[str]
) -> DataFrame:
    """Convert a forest to a DataFrame with the ``model_trees`` schema."""
    nodes = Tree(*map(np.concatenate, zip(*forest.trees)))
    tree_sizes = [len(tree.feature) for tree in forest.trees]
    is_leaf = nodes.feature == LEAF
    fields = [
        np.concatenate([np.arange(size) for size in tree_sizes]),
        pa.array(features).take(pa.array(nodes.feature, mask=is_leaf)),
        *[
            pa.array(values, mask=is_leaf)
            for values in (nodes.threshold, nodes.left, nodes.right)
        ],
        pa.array(nodes.value, mask=~is_leaf),
        nodes.cover,
        pa.array(nodes.gain, mask=is_leaf),
    ]
    node_structs = pa.StructArray.from_arrays(fields, list(_NODE_SCHEMA))
    node_lists = pa.ListArray.from_arrays(np.cumsum([0, *tree_sizes]), node_structs)
    table = pa.table({"tree_id": np.arange(len(tree_sizes)), "nodes": node_lists})
    return spark.createDataFrame(table, to_ddl(_SCHEMAS[TREES_TABLE])).coalesce(1)


def linear_to_df(
    spark: SparkSession, linear: Linear, features: Sequence[str]
) -> DataFrame:
    """Convert a linear model to a DataFrame with the ``model_logistic`` schema."""
    terms = [(features[i], weight) for i, weight in linear.weights.items()]
    return create_small_df(
        spark, [(INTERCEPT, linear.intercept), *terms], _SCHEMAS[LOGISTIC_TABLE]
    )


def _load_arrow_table(spark: SparkSession, folder: str, name: str) -> pa.Table:
    path = find_table(spark, folder, name)
    if files.size_in_bytes(spark, path) > MAX_TABLE_BYTES:
        raise ValueError(
            f"{path} is larger than the {MAX_TABLE_BYTES} bytes that a task may load"
        )
    try:
        table = spark.read.schema(to_ddl(_SCHEMAS[name])).parquet(path).toArrow()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        raise ValueError(f"{path} cannot be read as a table of its kind") from error
    if not len(table) or any(column.null_count for column in table.columns):
        raise ValueError(
            f"{path} must have rows with all of {', '.join(_SCHEMAS[name])}"
        )
    return table


def _load_preprocessor(
    spark: SparkSession, folder: str, table: pa.Table
) -> Preprocessor:
    rows = table.sort_by("ordinal").to_pylist()
    features = [
        Feature(
            row["feature"], row["ordinal"], Scale(row["scale_mean"], row["scale_std"])
        )
        for row in rows
    ]
    if not files.exists(spark, f"{folder}/{OPTIONS_FILE}"):
        categories = {row["feature"]: row["categories"] for row in rows}
        return Preprocessor(features, CodeBook.from_lists(spark, categories))
    codebook = CodeBook.load(spark, find_table(spark, folder, CODES_TABLE))
    return Preprocessor(
        features, codebook, **files.read_json(spark, f"{folder}/{OPTIONS_FILE}")
    )


def _parse_forest(table: pa.Table, features: Sequence[str]) -> Forest:
    node_lists = table.sort_by("tree_id")["nodes"]
    nodes = pa.Table.from_struct_array(pc.list_flatten(node_lists))
    feature_indices = pc.index_in(nodes["feature"], pa.array(features))
    if feature_indices.null_count > nodes["feature"].null_count:
        raise ValueError(
            f"{TREES_TABLE} splits on features that {FEATURES_TABLE} lacks"
        )
    fields = ["threshold", "left_node", "right_node", "leaf_value", "cover", "gain"]
    columns = [
        feature_indices.fill_null(LEAF),
        *[nodes[name].fill_null(0) for name in fields],
    ]
    tree_offsets = np.cumsum(pc.list_value_length(node_lists))[:-1]
    return Forest(
        list(
            map(
                Tree, *[np.split(column.to_numpy(), tree_offsets) for column in columns]
            )
        )
    )


def _parse_linear(table: pa.Table, features: Sequence[str]) -> Linear:
    weights = dict(zip(*table.to_pydict().values()))
    if weights.keys() - set(features) != {INTERCEPT}:
        raise ValueError(
            f"{LOGISTIC_TABLE} must hold {INTERCEPT} and otherwise only {FEATURES_TABLE}"
        )
    weights_by_index = {
        i: weights[name] for i, name in enumerate(features) if name in weights
    }
    return Linear(weights[INTERCEPT], weights_by_index)
