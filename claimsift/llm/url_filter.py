"""Allow or block pages using host and path rules and a potentially very large URL blocklist.

The blocklist is indexed in a blocked Bloom filter (Putze, Sanders and Singler, 2007), which rules
out most pages map-side. Only candidate matches are shuffled for the exact join with the blocklist.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from claimsift.functions.basic import record
from claimsift.operators.skew import SALT, salt_skewed_keys
from claimsift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = r"^(utm_[^=]*|ref|fbclid|gclid)(=|$)"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# A block is one cache line of eight 64-bit words. Each URL sets one bit per word.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_BLOCK_BYTES = 8 * len(_BLOOM_WORD_COLUMNS)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not '{self.verdict}'."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        host_matches = concat(lit("."), host).endswith(f".{self.host.lower()}")
        return host_matches & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    return translate(_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slashes, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), r"(?<!/)/++\z", "")
    parameters = F.filter(
        split(_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETERS),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS, group_index), lit(""))


@dataclass(frozen=True)
class Blocklist:
    """Canonical blocklisted URLs and their Bloom filter of ``n_blocks`` blocks."""

    urls: DataFrame
    blocks: DataFrame
    n_blocks: int

    def screen(self, df: DataFrame) -> DataFrame:
        """Add ``suspect``, the Bloom filter result for ``canonical_url`` (no false negatives)."""
        probed = _add_bloom_hashes(df, self.n_blocks).join(
            broadcast(self.blocks), "block", "left"
        )
        bits_set = (
            col(word).bitwiseAND(_bloom_bit_mask(word)) != 0
            for word in _BLOOM_WORD_COLUMNS
        )
        is_candidate = reduce(and_, bits_set, col("canonical_url").isNotNull())
        return probed.select(
            *df.columns, coalesce(is_candidate, lit(False)).alias("suspect")
        )


def build_blocklist(
    blocked_urls: DataFrame,
    *,
    bits_per_url: float = 12,
    max_filter_bytes: int = 64 * 2**20,
    url_column: str = "url",
) -> Blocklist:
    """Build a blocklist from a table of URLs, dropping duplicates and URLs without a host.

    The Bloom filter is broadcast, so its size is capped at ``max_filter_bytes``. Beyond the cap,
    more false positives reach the exact join, but the verdicts are unchanged.
    """
    canonical = canonical_url(col(url_column)).alias("canonical_url")
    urls = materialize(blocked_urls.select(canonical).dropna().distinct())
    n_bytes = min(urls.count() * bits_per_url / 8, max_filter_bytes)
    n_blocks = max(1, math.floor(n_bytes / _BLOCK_BYTES))
    word_aggs = (
        bit_or(_bloom_bit_mask(word)).alias(word) for word in _BLOOM_WORD_COLUMNS
    )
    blocks = _add_bloom_hashes(urls, n_blocks).groupBy("block").agg(*word_aggs)
    return Blocklist(urls, materialize(blocks), n_blocks)


def _add_bloom_hashes(df: DataFrame, n_blocks: int) -> DataFrame:
    digest = xxhash64("canonical_url")
    return df.withColumns(
        {"block": pmod(digest, lit(n_blocks)), "bits": xxhash64(digest)}
    )


def _bloom_bit_mask(word: str) -> Column:
    position = (
        shiftrightunsigned("bits", 6 * _BLOOM_WORD_COLUMNS.index(word))
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("long"), position)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: Blocklist,
    *,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``.

    The longest matching rule determines the verdict, and block rules win ties. If no rule matches,
    a page is blocked if and only if it is blocklisted. A null URL, or one without ``://``, has an
    empty host and path and is allowed. URLs are never truncated. All rows are preserved, including
    duplicates, and input columns are kept unless an added column has the same name. Empty input
    gives empty output, and an empty blocklist blocks nothing.
    """
    url = col(url_column)
    parsed = pages.select(
        struct("*").alias("page"),
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        canonical_url(url).alias("canonical_url"),
    )
    probed = blocklist.screen(parsed)
    blocked_urls = blocklist.urls.withColumn("listed", lit(True))
    candidates, blocked_urls, join_keys = salt_skewed_keys(
        probed.filter("suspect"), blocked_urls, ["canonical_url"]
    )
    joined = candidates.join(blocked_urls.hint("shuffle_hash"), join_keys, "left").drop(
        SALT
    )
    annotated = probed.filter("NOT suspect").unionByName(
        joined, allowMissingColumns=True
    )
    annotated = annotated.fillna({"listed": False}).withColumn(
        "best", _longest_matching_rule(rules)
    )

    verdict = coalesce("best.verdict", when(col("listed"), BLOCK).otherwise(ALLOW))
    new_columns = {
        name: col(name) for name in ("host", "path", "canonical_url", "listed")
    }
    new_columns |= {"rule": col("best.rule"), "verdict": verdict}
    input_columns = {
        name: col("page")[name]
        for name in pages.columns
        if name.lower() not in new_columns
    }
    return annotated.select(
        *(column.alias(name) for name, column in (input_columns | new_columns).items())
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    rule_matches = (
        when(rule.fits(host, path), record(rule=rule.name, verdict=rule.verdict))
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
