"""Mix sources to target weights by pivotal dependent rounding, using only Spark expressions.

All documents in a source have the same, usually fractional, expected number of copies. Rounding
each independently would let the source's total drift. The pivotal method (Deville and Tillé, 1998)
randomly shifts fractional mass between two documents until one has an integer count, preserving
both the total and each document's expectation. Documents are paired within small blocks, and each
block passes its one unresolved document up a reduction tree.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
)

from claimsift.errors import InvalidDataError
from claimsift.functions.basic import record, divide_or_zero, sum_or_zero
from claimsift.functions.draws import SEED, random_bits, random_uniform
from claimsift.llm.frames import join_results, with_row_keys
from claimsift.llm.text import WORD_PATTERN
from claimsift.operators.ordering import number_rows
from claimsift.operators.skew import lookup
from claimsift.sources.scratch import create_local_df, materialize


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select(col(source_column).alias("source")).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "number")
    weight = lit([float(value) for value in cycle])[(col("number") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_share: float = 1.5,
    max_copies: int = 2,
    *,
    fan_in: int = 256,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``total_share`` times the total word count is split across sources by ``weights``,
    a mapping or a DataFrame of ``source`` and ``weight``. Each target is capped at ``max_copies``
    times the source's size, and the excess is redistributed by weight. Adds or replaces ``size``
    (in words), ``source_size``, the source's ``target`` and ``copies``. Each source is less than
    one document off its target, and the same seed gives the same mix regardless of partitioning.

    Null is treated as its own source. Sources without a weight and null or empty texts get no
    copies. Texts are never truncated. Duplicate rows and rows with a null id count as separate
    documents, and ties in size are broken by id. Empty input returns an empty plan.
    """
    if fan_in < 2 or max_copies < 1 or total_share < 0:
        raise ValueError("Need fan_in >= 2, max_copies >= 1 and total_share >= 0.")
    if isinstance(weights, Mapping):
        weights = create_local_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    keyed, key_column = with_row_keys(docs, id_column, text_column)
    size = coalesce(regexp_count(text_column, lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = materialize(
        keyed.select(
            col(key_column).alias("key"),
            _null_safe_source_key(source_column),
            size.alias("size"),
        )
    )
    targets = _compute_source_targets(sizes, weights, total_share, max_copies)
    rate = when(col("size") > 0, divide_or_zero(col("target"), col("source_size")))
    doc_rates = lookup(sizes, targets, ["source"]).withColumn(
        "rate", rate.otherwise(0.0)
    )

    max_source_docs = targets.agg(F.max("n_docs")).first()[0] or 0
    rounded_up = _select_rounded_up_keys(
        doc_rates, max_source_docs, fan_in, seed
    ).withColumn("extra", lit(1))
    copies = (floor("rate") + coalesce("extra", lit(0))).cast("int").alias("copies")
    plan = doc_rates.join(rounded_up, "key", "left")
    return join_results(
        keyed, key_column, plan.select("key", "size", "source_size", "target", copies)
    )


def repeat_documents(plan: DataFrame) -> DataFrame:
    """Explode each row from :func:`plan_mix` into ``copies`` rows, numbered by ``copy_no``."""
    selected = plan.filter(col("copies") > 0)
    return selected.withColumn("copy_no", explode(sequence(lit(1), "copies")))


def _null_safe_source_key(source_column: str) -> Column:
    """Encode the source as a null-safe join key."""
    prefixed = concat(lit(":"), col(source_column).cast("string"))
    return coalesce(prefixed, lit("")).alias("source")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Compute target word counts by water-filling, iterating until no new source hits its cap."""
    weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.max("weight").alias("weight")
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    sources = materialize(totals.join(weights, "source", "left"))
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_copies)

    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_words, remaining_weight, n_invalid = sources.agg(
            sum_or_zero("source_size") * float(total_share)
            - sum_or_zero(when(is_capped, cap)),
            sum_or_zero(when(~is_capped, weight)),
            count_if((weight < 0) | (weight >= float("inf"))),
        ).first()
        if n_invalid:
            raise InvalidDataError("Weights must be finite and not negative.")
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / remaining_weight


def _select_rounded_up_keys(
    doc_rates: DataFrame, max_source_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys of documents whose fractional copy count is rounded up.

    ``mass`` is the fractional part measured in words, so each step preserves the source's total.
    """
    leaf = pmod(random_bits(seed, "leaf", "key"), ceil(col("n_docs") / fan_in))
    mass = col("size") * (col("rate") - floor("rate"))
    unresolved = doc_rates.withColumns({"node": leaf, "mass": mass}).filter(
        col("mass") > 0
    )

    keys_by_level = []
    while not keys_by_level or fan_in ** len(keys_by_level) < max_source_docs:
        blocks = materialize(
            _pivotal_sample_blocks(unresolved, seed, height=len(keys_by_level))
        )
        keys_by_level.append(blocks.select(explode("rounded_up").alias("key")))
        unresolved = blocks.withColumn("node", floor(col("node") / fan_in))
    is_rounded_up = random_uniform(seed, "root", "key") * col("size") < col("mass")
    return reduce(
        DataFrame.union, keys_by_level, unresolved.filter(is_rounded_up).select("key")
    )


def _pivotal_sample_blocks(unresolved: DataFrame, seed: int, height: int) -> DataFrame:
    """Return one row per tree node with its unresolved document and the keys it rounded up."""
    draw = random_uniform(seed, f"duel {height}", "key").alias("draw")
    # Process long documents first, so a short one tends to remain for the final draw at the root.
    candidates = sort_array(
        collect_list(struct("size", "key", "mass", draw)), asc=False
    )
    blocks = unresolved.groupBy("source", "node").agg(candidates.alias("entrants"))
    first = col("entrants")[0]
    rest = F.slice("entrants", 2, F.size("entrants"))
    initial = _candidate_struct(first, first["mass"], array().cast("array<long>"))
    outcome = aggregate(rest, initial, _pivotal_step).alias("outcome")
    return blocks.select("source", "node", outcome).select(
        "source", "node", "outcome.*"
    )


def _pivotal_step(acc: Column, candidate: Column) -> Column:
    """Randomly shift mass to one of two documents, up to its size, preserving both expectations."""
    mass = acc["mass"] + candidate["mass"]
    gain = least(acc["size"], mass) - acc["mass"]
    loss = least(candidate["size"], mass) - candidate["mass"]

    def transfer(recipient: Column, donor: Column) -> Column:
        rounded_up = array_append(acc["rounded_up"], recipient["key"])
        return when(
            mass >= recipient["size"],
            _candidate_struct(donor, mass - recipient["size"], rounded_up),
        ).otherwise(_candidate_struct(recipient, mass, acc["rounded_up"]))

    is_acc_selected = candidate["draw"] * (gain + loss) < loss
    return when(is_acc_selected, transfer(acc, candidate)).otherwise(
        transfer(candidate, acc)
    )


def _candidate_struct(document: Column, mass: Column, rounded_up: Column) -> Column:
    return record(
        key=document["key"], size=document["size"], mass=mass, rounded_up=rounded_up
    )
