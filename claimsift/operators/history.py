"""Features computed from the claim history of a patient or provider.

Each feature has two equivalent implementations. A window function needs one shuffle, shared by
features with the same leading key, but sends all claims for a key to one task. Aggregating first
and joining back is more expensive, but scales to keys of any size. Regular keys therefore use
windows, while skewed keys, such as a laboratory or a placeholder id, use aggregate-and-join.

Claims are ordered by service date, or by ``service_time`` if that column is present.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_add,
    timestamp_diff,
    unix_date,
    when,
)

from claimsift.functions.basic import flag, precise_mean
from claimsift.operators.skew import find_skewed_keys, lookup, filter_by_keys
from claimsift.schema import SERVICE_DATE, SERVICE_TIME
from claimsift.sources.scratch import materialize

_COPY_TAG = "_copy_tag"
_IS_WANTED = "_is_wanted"
_IS_UNCOUNTED = "_is_uncounted"
_MICROS_PER_DAY = 86_400 * 10**6

# Tie-breakers for claims on the same day. Columns missing from the input are skipped.
_SAME_DAY_ORDER = (SERVICE_TIME, "claim_id", "line_id", _COPY_TAG)


class GroupFeature(Protocol):
    """A feature column ``name`` computed over claims grouped by ``keys``."""

    name: str
    keys: tuple[str, ...]
    default: ClassVar[int | None]
    tells_copies_apart: ClassVar[bool]

    def over_window(self, claims: DataFrame) -> Column:
        """Return the feature as a window expression over ``claims``."""

    def summary(self, claims: DataFrame) -> DataFrame:
        """Aggregate the feature to one row per join key. Unmatched claims get the ``default``."""


@dataclass(frozen=True)
class TrailingCount:
    """Rolling count of claims with the same keys in the preceding ``days``; 0 if a key is null."""

    name: str
    keys: tuple[str, ...]
    days: int
    default: ClassVar[int] = 0
    tells_copies_apart: ClassVar[bool] = False

    def within(self, key: str) -> "TrailingCount":
        """Return a copy of this feature with an additional grouping key."""
        return replace(self, keys=(*self.keys, key))

    def over_window(self, claims: DataFrame) -> Column:
        prior_count = self.trailing_sum(
            _row_weight(claims), timed=SERVICE_TIME in claims.columns
        )
        return when(_all_not_null(self.keys), prior_count).otherwise(0)

    def summary(self, claims: DataFrame) -> DataFrame:
        daily_counts = self.per_day(claims).drop("n_claims")
        if SERVICE_TIME not in claims.columns:
            return daily_counts
        # Apply intraday deltas: the current day's claims enter the window as the oldest day's expire.
        weight = _row_weight(claims)
        expires_at = timestamp_add("DAY", lit(self.days), SERVICE_TIME)
        deltas = claims.select(*self.keys, SERVICE_TIME, weight.alias("step"))
        deltas = deltas.union(claims.select(*self.keys, expires_at, -weight))
        net_deltas = deltas.groupBy(*self.keys, SERVICE_TIME).agg(
            F.sum("step").alias("step")
        )
        day_keys = [*self.keys, SERVICE_DATE]
        offset = F.sum("step").over(
            Window.partitionBy(*day_keys).orderBy(SERVICE_TIME)
        ) - col("step")
        joined = net_deltas.withColumn(
            SERVICE_DATE, col(SERVICE_TIME).cast("date")
        ).join(daily_counts, day_keys)
        return joined.select(
            *self.keys, SERVICE_TIME, (col(self.name) + offset).alias(self.name)
        )

    def per_day(self, claims: DataFrame) -> DataFrame:
        """Return one row per key and service date, with that day's ``n_claims`` and the feature."""
        grouped = claims.filter(_all_not_null(self.keys)).groupBy(
            *self.keys, SERVICE_DATE
        )
        counts = grouped.agg(F.sum(_row_weight(claims)).alias("n_claims"))
        return counts.withColumn(self.name, self.trailing_sum(col("n_claims")))

    def trailing_sum(self, count: Column, timed: bool = False) -> Column:
        """Sum ``count`` per key over the lookback window."""
        # Subtracting two cumulative sums is linear; a sliding frame is recomputed at every step.
        time_col = (
            _epoch_micros(col(SERVICE_TIME)) if timed else unix_date(SERVICE_DATE)
        )
        window = Window.partitionBy(*self.keys).orderBy(time_col)
        prior_sum, expired_sum = (
            coalesce(
                F.sum(count).over(
                    window.rangeBetween(Window.unboundedPreceding, -offset)
                ),
                lit(0),
            )
            for offset in (1, self.days * (_MICROS_PER_DAY if timed else 1) + 1)
        )
        return prior_sum - expired_sum


@dataclass(frozen=True)
class DaysSincePrevious:
    """Whole days since the group's previous claim; 0 for the first claim or if a key is null.

    Among same-day or duplicate claims, only the first can have a nonzero gap.
    """

    name: str
    keys: tuple[str, ...]
    default: ClassVar[int] = 0
    tells_copies_apart: ClassVar[bool] = True

    def over_window(self, claims: DataFrame) -> Column:
        window = Window.partitionBy(*self.keys).orderBy(
            SERVICE_DATE, *_same_day_order(claims)
        )
        if SERVICE_TIME in claims.columns:
            previous_ts = lag(SERVICE_TIME).over(window)
            gap = timestamp_diff("DAY", previous_ts, SERVICE_TIME).cast("int")
        else:
            gap = datediff(SERVICE_DATE, lag(SERVICE_DATE).over(window))
        return coalesce(when(_all_not_null(self.keys), gap), lit(0))

    def summary(self, claims: DataFrame) -> DataFrame:
        time_col = SERVICE_TIME if SERVICE_TIME in claims.columns else SERVICE_DATE
        service_ts = col(time_col).cast("timestamp_ntz")
        previous_ts = lag(F.max(service_ts)).over(
            Window.partitionBy(*self.keys).orderBy(SERVICE_DATE)
        )
        gap = (
            timestamp_diff("DAY", previous_ts, F.min(service_ts))
            .cast("int")
            .alias(self.name)
        )
        grouped = claims.filter(_all_not_null(self.keys)).groupBy(
            *self.keys, SERVICE_DATE
        )
        first_of_day = grouped.agg(
            F.min(struct(*_same_day_order(claims))).alias("first"), gap
        )
        return first_of_day.select(*self.keys, SERVICE_DATE, "first.*", self.name)


@dataclass(frozen=True)
class GroupMean:
    """Mean of ``value`` over all claims with the same keys; null if a key is null."""

    name: str
    keys: tuple[str, ...]
    value: str
    default: ClassVar[None] = None
    tells_copies_apart: ClassVar[bool] = False

    def over_window(self, claims: DataFrame) -> Column:
        mean = precise_mean(self.value, Window.partitionBy(*self.keys))
        return when(_all_not_null(self.keys), mean)

    def summary(self, claims: DataFrame) -> DataFrame:
        grouped = claims.filter(_all_not_null(self.keys)).groupBy(*self.keys)
        return grouped.agg(precise_mean(self.value).alias(self.name))


PATIENT_GAP = DaysSincePrevious("days_since_last_patient_claim", ("patient_id",))
PAIR_COUNT = TrailingCount(
    "patient_provider_claims_365d", ("patient_id", "provider_id"), days=365
)
PROVIDER_COUNT = TrailingCount("provider_claims_30d", ("provider_id",), days=30)
USUAL_BILL = GroupMean(
    "avg_billed_per_proc_by_provider",
    ("provider_id", "procedure_code"),
    "billed_amount",
)


def add_group_features(
    claims: DataFrame, features: Sequence[GroupFeature], source: DataFrame | None = None
) -> DataFrame:
    """Add group features to ``claims``, using the same claims as the history.

    The first feature's keys must be a subset of every other feature's keys. If ``claims`` is
    expensive to compute, pass the same rows before transformation as ``source``.
    """
    source = claims if source is None else source
    skewed_keys = find_skewed_keys(source, features[0].keys)
    if skewed_keys is not None and source is not claims:
        # Materialize so that the skewed and non-skewed branches don't each recompute the input.
        claims = source = materialize(claims)

    regular_claims = claims if skewed_keys is None else skewed_keys.light_rows(claims)
    for feature in features:
        regular_claims = regular_claims.withColumn(
            feature.name, feature.over_window(claims)
        )
    if skewed_keys is None:
        return regular_claims

    skewed_claims = skewed_keys.heavy_rows(claims)
    history = skewed_keys.heavy_rows(source)
    if any(feature.tells_copies_apart for feature in features):
        with_row_ids = skewed_claims.withColumn(
            _COPY_TAG, monotonically_increasing_id()
        )
        skewed_claims = history = materialize(with_row_ids)
    for feature in features:
        skewed_claims = _join_summary(skewed_claims, feature, feature.summary(history))
    return regular_claims.unionByName(skewed_claims.drop(_COPY_TAG))


def add_group_features_with_context(
    claims: DataFrame,
    others: DataFrame,
    features: Sequence[GroupFeature],
    source: DataFrame | None = None,
    prefilter: bool = True,
) -> DataFrame:
    """Like :func:`add_group_features`, but with ``others`` as extra history that is not returned.

    If ``prefilter`` is set, ``others`` is filtered to the keys in ``claims`` before windowing.
    """
    source = claims if source is None else source
    context = filter_by_keys(others, source, features[0].keys) if prefilter else others
    combined_claims, combined_source = (
        df.withColumn(_IS_WANTED, lit(True)).unionByName(
            context, allowMissingColumns=True
        )
        for df in (claims, source)
    )
    enriched = add_group_features(combined_claims, features, combined_source).filter(
        col(_IS_WANTED)
    )
    return enriched.select(*claims.columns, *(feature.name for feature in features))


def add_history_counts(
    incoming: DataFrame,
    history: DataFrame,
    features: Sequence[TrailingCount] = (PAIR_COUNT, PROVIDER_COUNT),
    prefilter: bool = True,
) -> DataFrame:
    """Add rolling counts to ``incoming`` claims, counting only the claims in ``history``."""
    enriched = source = incoming.withColumn(_IS_UNCOUNTED, lit(True))
    for feature in features:
        context = history.select(
            *feature.keys, SERVICE_DATE, *aligned_service_time(history, incoming)
        )
        enriched = add_group_features_with_context(
            enriched, context, [feature], source, prefilter
        )
    return enriched.drop(_IS_UNCOUNTED)


def aligned_service_time(others: DataFrame, claims: DataFrame) -> list[Column]:
    """Select the service time of ``others`` if ``claims`` has one, using midnight for date-only input."""
    time_col = SERVICE_TIME if SERVICE_TIME in others.columns else SERVICE_DATE
    service_ts = col(time_col).cast("timestamp_ntz").alias(SERVICE_TIME)
    return [service_ts] if SERVICE_TIME in claims.columns else []


def _epoch_micros(timestamp: Column) -> Column:
    return timestamp_diff(
        "MICROSECOND", lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )


def _join_summary(
    claims: DataFrame, feature: GroupFeature, summary: DataFrame
) -> DataFrame:
    joined = lookup(
        claims, summary, [name for name in summary.columns if name != feature.name]
    )
    return joined.withColumn(feature.name, coalesce(feature.name, lit(feature.default)))


def _row_weight(claims: DataFrame) -> Column:
    """Return each row's contribution to a claim count: 0 if marked as uncounted, otherwise 1."""
    return (
        flag(col(_IS_UNCOUNTED).isNull()) if _IS_UNCOUNTED in claims.columns else lit(1)
    )


def _all_not_null(keys: Sequence[str]) -> Column:
    return reduce(and_, (col(key).isNotNull() for key in keys))


def _same_day_order(claims: DataFrame) -> list[str]:
    return [name for name in _SAME_DAY_ORDER if name in claims.columns]
