"""How the columns of a table become a model's inputs."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskframe.functions.numbers import finite_or_default
from riskframe.functions.sql import array, literal, quote_identifier
from riskframe.operators.encoding import NULL_AS_TEXT, CodeBook
from riskframe.operators.features import TRAINING_RATIOS, with_smoothed_ratios
from riskframe.operators.frames import with_columns
from riskframe.operators.scaling import Scale, fit_scales, zero_gaps
from riskframe.sources.schemas import KEY, LABEL, string_columns

# Array columns with one number per feature, before and after scaling.
VALUES_COLUMN = "feature_values"
INPUTS_COLUMN = "model_inputs"


class Feature(NamedTuple):
    """One input of a model."""

    name: str
    ordinal: int
    scale: Scale = Scale()


@dataclass(frozen=True)
class Preprocessor:
    """A model's ordered features with their scales, category codes and derivation.

    ``smoothed_ratios`` says that the ratio features are derived afresh from the amounts.
    ``zero_gaps`` says that training saw 0 and 'nan' where numbers and text were missing.
    """

    features: Sequence[Feature]
    codes: CodeBook
    smoothed_ratios: bool = True
    zero_gaps: bool = False

    @classmethod
    def fit(cls, df: DataFrame, smoothed_ratios: bool = False) -> Preprocessor:
        """Take all columns but key and target as features, with text coded in sorted order."""
        columns = (
            (with_smoothed_ratios(df) if smoothed_ratios else df)
            .drop(KEY, LABEL)
            .columns
        )
        texts = string_columns(df)
        codes = CodeBook.sorted_order(df.fillna(NULL_AS_TEXT, texts), texts)
        features = [Feature(name, ordinal) for ordinal, name in enumerate(columns)]
        return cls(features, codes, smoothed_ratios, zero_gaps=True)

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def scales(self) -> Mapping[str, Scale]:
        return {feature.name: feature.scale for feature in self.features}

    @property
    def column_types(self) -> dict[str, str]:
        """The type of each feature's column: text if it has categories, else double."""
        return {
            name: "string" if self.codes.size(name) else "double" for name in self.names
        }

    def standardized(self, values: DataFrame, columns: Sequence[str]) -> Preprocessor:
        """This preparation with the scales of ``columns`` measured on ``numeric`` rows."""
        scales = self.scales | fit_scales(values, columns)
        return replace(
            self, features=[f._replace(scale=scales[f.name]) for f in self.features]
        )

    def restricted(self, names: Collection[str]) -> Preprocessor:
        """This preparation with only the named features, in their present order."""
        kept = [feature for feature in self.features if feature.name in names]
        return replace(
            self, features=[f._replace(ordinal=at) for at, f in enumerate(kept)]
        )

    def with_gaps_as_mean(self) -> Preprocessor:
        """For a model trained on a table without gaps, to which 0 would be an extreme value."""
        return replace(self, zero_gaps=False)

    def absent(self, df: DataFrame) -> list[str]:
        """The features that a table has no column for."""
        columns = set(df.columns)
        return [name for name in self.names if name not in columns]

    def among(self, columns: Collection[str]) -> list[str]:
        """The features that are among a table's columns. Fails if there is none."""
        present = [name for name in self.names if name in columns]
        if not present:
            raise ValueError(
                f"none of the columns {', '.join(columns)} is a feature of the model"
            )
        return present

    def numeric(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """The table with its feature columns as training saw them before scaling."""
        if self.smoothed_ratios:
            used = {
                name: pair
                for name, pair in TRAINING_RATIOS.items()
                if name in self.names
            }
            df = with_smoothed_ratios(df, used)
        texts = self._texts(df)
        if self.zero_gaps:
            numbers = [
                name for name in df.columns if name in self.names and name not in texts
            ]
            df = zero_gaps(df, numbers).fillna(NULL_AS_TEXT, texts)
        return self.codes.encode(df, texts, key)

    def as_trained(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """``numeric`` rows with ``feature_values``, ``model_inputs`` and ``n_unseen`` texts.

        A value that is still missing counts as the training mean. No row depends on another.
        """
        unseen = [
            f"int({quote_identifier(name)} <=> {self.codes.size(name)})"
            for name in self._texts(df)
        ]
        counted = with_columns(
            self.numeric(df, key), {"n_unseen": " + ".join(["0", *unseen])}
        )
        return self._with_arrays(
            counted, self.names, [f.scale.mean for f in self.features]
        )

    def aligned(self, df: DataFrame, key: str = KEY) -> DataFrame:
        """The unchanged table with ``feature_values`` and ``model_inputs``, taken as they stand.

        Absent features and gaps have the value 0, and text is numbered by first appearance in
        this table instead of by the stored codes. Scores then differ from ``as_trained`` ones.
        """
        copy_of = {name: f"_coded_{name}" for name in self._texts(df)}
        copies = list(copy_of.values())
        if copies:
            df = with_columns(
                df, {copy: quote_identifier(name) for name, copy in copy_of.items()}
            )
            df = CodeBook.first_appearance(df, copies, key).encode(df, copies, key)
        columns = [copy_of.get(name, name) for name in self.names]
        return self._with_arrays(df, columns, [0.0] * len(columns)).drop(*copies)

    def by_feature(self, df: DataFrame, **arrays: str) -> DataFrame:
        """One row per row and ``feature``, with its ``ordinal`` and its item of each array."""
        listed = [
            f"({literal(f.name)} AS feature, {f.ordinal} AS ordinal)"
            for f in self.features
        ]
        items = [f"{column}[_place] AS {name}" for name, column in arrays.items()]
        rows = df.selectExpr("*", f"posexplode({array(listed)}) AS (_place, _feature)")
        return rows.selectExpr("* EXCEPT (_place, _feature)", "_feature.*", *items)

    def _texts(self, df: DataFrame) -> list[str]:
        return [name for name in string_columns(df) if name in self.names]

    def _with_arrays(
        self, df: DataFrame, columns: Sequence[str], gaps: Sequence[float]
    ) -> DataFrame:
        """Add both arrays, given each feature's column and its value where that has none.

        These are loops because, written out per feature, the code is too long to be compiled.
        """
        given = array(
            quote_identifier(name) if name in df.columns else "double(NULL)"
            for name in columns
        )
        fill = f"(x, gap) -> nvl({finite_or_default('x')}, gap)"
        values = f"zip_with({given}, {array(map(literal, gaps))}, {fill})"
        scales = array(array(map(literal, feature.scale)) for feature in self.features)
        inputs = f"zip_with({VALUES_COLUMN}, {scales}, (x, scale) -> (x - scale[0]) / scale[1])"
        return with_columns(
            with_columns(df, {VALUES_COLUMN: values}), {INPUTS_COLUMN: inputs}
        )
