"""Numeric scaling and categorical encoding, fitted once and reused on new claims."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    concat_ws,
    count,
    lit,
    posexplode,
    stddev_pop,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from claimsift.errors import InvalidDataError
from claimsift.functions.basic import flag, snap_to_zero
from claimsift.operators.features import INTERMEDIATE_VALUES, RATIO_FEATURES
from claimsift.operators.ordering import running_totals
from claimsift.operators.skew import lookup
from claimsift.schema import (
    LABEL,
    NUMERIC_FIELDS,
    RULE_FLAGS,
    SERVICE_DATE,
    SERVICE_TIME,
)
from claimsift.sources.files import Location
from claimsift.sources.scratch import inline_if_small, create_local_df

# Identifiers, ingestion metadata and columns that would leak the label.
_IDENTIFIER_COLUMNS = (
    "claim_id",
    "provider_id",
    "patient_id",
    SERVICE_DATE,
    SERVICE_TIME,
)
_METADATA_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "message_id",
    "received_at",
    "change_kind",
)
_DECISION_COLUMNS = (
    "reason_code",
    "claim_status",
    "outcome",
    "follow_up_required",
    "ar_status",
)
_DERIVED_COLUMNS = ("verdict", *RULE_FLAGS, *INTERMEDIATE_VALUES)
NON_FEATURE_COLUMNS = (
    *_IDENTIFIER_COLUMNS,
    *_METADATA_COLUMNS,
    *_DECISION_COLUMNS,
    *_DERIVED_COLUMNS,
)

# Names reserved for the internal columns that jobs add during training and scoring.
_RESERVED_NAME_PATTERN = re.compile(
    r"indicators|n_unseen|\w+_level|row_no|row_key|subset|fold|is_synthetic|synthetic_no|base_id"
    r"|neighbor_id|step_share|class_weight|fraud_probability|predicted\w*|threshold|batch|inputs"
)

# Session config limiting indicators: a model stores each one's name, and each node a count for it.
MAX_INDICATORS_CONFIG_KEY = "spark.claimsift.maxModelIndicators"
DEFAULT_MAX_INDICATORS = 100_000

_LEVEL_SCHEMA = (
    "column_name string, level_value string, n_claims bigint, level_no int, "
    "indicator_name string, indicator_index int"
)


def sanitize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns whose names need quoting or collide with reserved names.

    The new name depends only on the original, so it is consistent between training and scoring.
    """

    def sanitize(name: str) -> str:
        if re.fullmatch(
            r"[a-z][a-z0-9_]*", name
        ) and not _RESERVED_NAME_PATTERN.fullmatch(name):
            return name
        return f"extra_{re.sub('[^a-z0-9]+', '_', name.lower())}_{zlib.crc32(name.encode()):08x}"

    return df.toDF(*map(sanitize, df.columns))


def infer_column_roles(
    df: DataFrame, label: str = LABEL, excluded: Sequence[str] = NON_FEATURE_COLUMNS
) -> dict[str, str]:
    """Classify each column as label, excluded, numeric or text. The last two are features."""
    roles = {}
    for field in df.schema:
        if field.name == label:
            roles[field.name] = "label"
        elif field.name in excluded:
            roles[field.name] = "excluded"
        elif isinstance(field.dataType, (NumericType, BooleanType)):
            roles[field.name] = "numeric"
        else:
            roles[field.name] = "text"
    return roles


def describe_columns(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Return each column's ``role`` and ``n_features``, the number of model inputs it produces."""
    roles = infer_column_roles(df, label)
    roles_df = create_local_df(
        df.sparkSession,
        [(name, role, int(role == "numeric")) for name, role in roles.items()],
        "column_name string, role string, n_features bigint",
    )
    levels = fit_levels(df, [name for name, role in roles.items() if role == "text"])
    indicators = levels.select("column_name", lit("text"), flag(col("level_no") > 0))
    grouped = roles_df.union(indicators).groupBy("column_name", "role")
    return grouped.agg(F.sum("n_features").alias("n_features"))


class Moments(NamedTuple):
    """Mean and population standard deviation; ``None`` for a column without values."""

    mean: float | None
    std: float | None


@dataclass(frozen=True)
class Scaler:
    """Standardizes columns to zero mean and unit variance. NaN and infinity are treated as null."""

    moments: Mapping[str, Moments]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        stats = df.agg(struct(*map(_moments, columns))).first()[0]
        return cls({name: Moments(*values) for name, values in zip(columns, stats)})

    def scaled(self, name: str) -> Column:
        """Return the standardized column. Columns that were constant at fit are only centered."""
        mean, std = self.moments[name]
        return snap_to_zero((_finite_or_null(name) - lit(mean)) / (std or 1.0), 1e-12)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.moments})


def _finite_or_null(name: str) -> Column:
    value = col(name).cast("double")
    return when(F.abs(value) < math.inf, value)


def _moments(name: str) -> Column:
    value = _finite_or_null(name)
    # Special-case constant columns so floating-point error is not mistaken for variance.
    constant_moments = array(F.min(value), lit(0.0))
    computed_moments = array(avg(value), stddev_pop(value))
    return when(F.min(value) == F.max(value), constant_moments).otherwise(
        computed_moments
    )


def fit_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per text column and distinct value.

    ``level_no`` is zero-based, in code point order. Level 0 is the baseline and has no indicator.
    Other levels have an ``indicator_name`` and an ``indicator_index`` contiguous across columns.
    """
    if not columns:
        return create_local_df(df.sparkSession, [], _LEVEL_SCHEMA)
    values = array(*(col(name).cast("string") for name in columns))
    levels = (
        df.select(posexplode(values).alias("column_no", "level_value"))
        .filter(col("level_value").isNotNull())
        .groupBy("column_no", "level_value")
        .agg(count("*").alias("n_claims"), lit(1).alias("one"))
    )
    ranked = running_totals(
        inline_if_small(levels), ["level_value"], {"rank": "one"}, ["column_no"]
    )
    indicator_counts = dict(ranked.groupBy("column_no").agg(count("*") - 1).collect())
    offsets = [
        sum(indicator_counts.get(i, 0) for i in range(end))
        for end in range(len(columns))
    ]

    column_name = lit(list(columns))[col("column_no")]
    level_no = (col("rank") - 1).cast("int")
    name = concat_ws("_", column_name, "level_value")
    index = lit(offsets)[col("column_no")] + level_no - 1
    return ranked.select(
        column_name.alias("column_name"),
        "level_value",
        "n_claims",
        level_no.alias("level_no"),
        when(level_no > 0, name).alias("indicator_name"),
        when(level_no > 0, index).alias("indicator_index"),
    )


def level_column(text_column: str) -> str:
    """Return the name of the encoded column for a text column."""
    return f"{text_column}_level"


def encode_levels(
    df: DataFrame, levels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """One-hot encode text columns in sparse form by adding each value's level number.

    Baseline, null and unseen values are encoded as 0. ``indicators`` holds the ``|``-delimited
    names of the active indicators, and ``n_unseen`` counts the values missing from ``levels``.
    """
    indicator_names, unseen_flags = [], []
    for name in columns:
        level_lookup = levels.filter(col("column_name") == name).select(
            col("level_value").alias(name), col("level_no").alias(level_column(name))
        )
        df = lookup(df.withColumn(name, col(name).cast("string")), level_lookup, [name])
        level_no = col(level_column(name))
        indicator_names.append(when(level_no > 0, concat(lit(f"{name}_"), name)))
        unseen_flags.append(flag(col(name).isNotNull() & level_no.isNull()))
    encoded = df.withColumns(
        {
            "indicators": concat_ws("|", *indicator_names),
            "n_unseen": sum(unseen_flags, lit(0)),
        }
    )
    return encoded.fillna(0, [level_column(name) for name in columns])


def encode_indicators_long(
    df: DataFrame, levels: DataFrame, columns: Sequence[str], key: str = "claim_id"
) -> DataFrame:
    """One-hot encode in long format: one row per active indicator, with its index and name."""
    unpivoted = df.unpivot(key, list(columns), "column_name", "level_value")
    indicators = levels.filter(col("level_no") > 0)
    matched = lookup(unpivoted, indicators, ["column_name", "level_value"], "inner")
    return matched.select(key, "indicator_index", "indicator_name")


@dataclass(frozen=True)
class FeatureLayout:
    """A model's input columns: numeric features, and level columns with their indicator names."""

    numeric: Sequence[str]
    indicators: Mapping[str, Sequence[str]]

    @classmethod
    def of_numbers(cls, columns: Sequence[str]) -> FeatureLayout:
        return cls(list(columns), {})

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, *self.indicators]

    @property
    def feature_names(self) -> list[str]:
        return [
            *self.numeric,
            *(name for names in self.indicators.values() for name in names),
        ]


# Layouts for models that use only unscaled, row-level claim features.
NUMERIC_LAYOUT = FeatureLayout.of_numbers(NUMERIC_FIELDS)
NUMERIC_AND_RATIO_LAYOUT = FeatureLayout.of_numbers([*NUMERIC_FIELDS, *RATIO_FEATURES])


@dataclass(frozen=True)
class FeatureEncoder:
    """Fitted preprocessing state that transforms claim features into model inputs."""

    scaler: Scaler
    text_columns: Sequence[str]
    levels: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, label: str = LABEL) -> FeatureEncoder:
        """Fit on every column that is neither the label nor excluded."""
        roles = infer_column_roles(df, label)
        numeric_columns = [name for name, role in roles.items() if role == "numeric"]
        text_columns = [name for name, role in roles.items() if role == "text"]
        return cls(
            Scaler.fit(df, numeric_columns), text_columns, fit_levels(df, text_columns)
        )

    @classmethod
    def load(cls, directory: Location) -> FeatureEncoder:
        state = (directory / "columns.json").require("the saved encoder").read_json()
        scaler = Scaler(
            {name: Moments(**values) for name, values in state["numeric"].items()}
        )
        levels = directory.spark.read.schema(_LEVEL_SCHEMA).parquet(
            (directory / "levels").path
        )
        return cls(scaler, state["text"], levels)

    def save(self, directory: Location) -> None:
        numeric = {
            name: moments._asdict() for name, moments in self.scaler.moments.items()
        }
        (directory / "columns.json").write_json(
            {"numeric": numeric, "text": self.text_columns}
        )
        self.levels.write.parquet((directory / "levels").path)

    @property
    def output_columns(self) -> list[str]:
        return [*self.scaler.moments, *map(level_column, self.text_columns)]

    def require(self, columns: Sequence[str]) -> None:
        """Raise ``InvalidDataError`` if any fitted column is missing from ``columns``."""
        missing = sorted({*self.scaler.moments, *self.text_columns} - {*columns})
        if missing:
            raise InvalidDataError(
                f"The claims lack columns that were fitted on: {missing}."
            )

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the numeric columns in place and add the encoded text columns."""
        self.require(df.columns)
        return encode_levels(self.scaler.transform(df), self.levels, self.text_columns)

    def feature_names(self) -> DataFrame:
        """Return ``feature_index`` and ``feature_name`` for numeric features, then indicators."""
        numeric = list(enumerate(self.scaler.moments))
        indicators = self.levels.filter(col("level_no") > 0).select(
            col("indicator_index") + len(numeric), "indicator_name"
        )
        schema = "feature_index int, feature_name string"
        return create_local_df(self.levels.sparkSession, numeric, schema).union(
            indicators
        )

    def layout(self) -> FeatureLayout:
        """Return the feature layout of the encoded output."""
        conf = self.levels.sparkSession.conf
        limit = int(conf.get(MAX_INDICATORS_CONFIG_KEY, str(DEFAULT_MAX_INDICATORS)))
        level_rows = (
            self.levels.filter(col("level_no") > 0)
            .orderBy("indicator_index")
            .take(limit + 1)
        )
        if len(level_rows) > limit:
            raise InvalidDataError(
                f"The text columns {list(self.text_columns)} have over {limit} values. Leave out "
                f"those that hold ids or free text, or raise {MAX_INDICATORS_CONFIG_KEY}."
            )
        indicators: dict[str, list[str]] = {}
        for level in level_rows:
            indicators.setdefault(level_column(level.column_name), []).append(
                level.indicator_name
            )
        return FeatureLayout(list(self.scaler.moments), indicators)
