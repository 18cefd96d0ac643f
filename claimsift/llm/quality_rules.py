"""Filter texts with a cascade of quality rules, ordered by rejections per unit of CPU time.

Counts and the base check are computed for every text. Texts that pass go through the rules in
sequence, and each rule only evaluates the texts that passed all previous rules.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimsift.functions.draws import SEED
from claimsift.llm.arrays import count_per_segment, find_first_occurrences
from claimsift.llm.frames import Columns, annotate, map_batches, split_batches
from claimsift.llm.text import Words, character_class, to_code_points, to_strings

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_SCHEMA = "base_failed boolean, kept boolean, rejected_by string"
_SAMPLE_ROWS_PER_TASK = 1_000


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects texts whose metric falls outside ``[at_least, at_most]``.

    ``measure`` receives a batch with ``text`` and ``COUNT_COLUMNS``. Every text in the batch has
    at least one word.
    """

    name: str
    measure: Callable[[pa.RecordBatch], np.ndarray]
    at_least: float = 0.0
    at_most: float = np.inf

    def rejects(self, texts: pa.RecordBatch) -> np.ndarray:
        values = self.measure(texts)
        return (values < self.at_least) | (values > self.at_most)


def ratio(numerator: str, denominator: str) -> Callable:
    """Build a metric that divides one count column by another."""
    return lambda texts: np.divide(texts[numerator], texts[denominator])


def matches_per(pattern: str, denominator: str) -> Callable:
    """Build a metric that divides the number of RE2 pattern matches by a count column."""
    return lambda texts: np.divide(
        pc.count_substring_regex(texts["text"], pattern), texts[denominator]
    )


def character_share(predicate: Callable) -> Callable:
    """Build a metric for the fraction of word characters matching a ``numpy.strings`` predicate."""

    def measure(texts: pa.RecordBatch) -> np.ndarray:
        code_points, offsets = to_code_points(to_strings(texts["text"]))
        n_matching = count_per_segment(
            character_class(predicate).take(code_points), offsets
        )
        return np.divide(n_matching, texts["word_chars"])

    return measure


# The word, symbol and line thresholds come from Rae et al. (2021), appendix A.
DEFAULT_RULES = (
    QualityRule("word_length", ratio("word_chars", "n_words"), at_least=3, at_most=10),
    QualityRule("symbols", ratio("n_symbols", "n_words"), at_most=0.1),
    QualityRule("repeated_lines", ratio("n_dup_lines", "n_lines"), at_most=0.3),
    QualityRule(
        "bullet_lines", matches_per(r"\n[ \t]*[-•‣▪] ", "n_lines"), at_most=0.9
    ),
    QualityRule(
        "ellipsis_lines",
        matches_per(r"(\.\.\.|…)[ \t\r]*(\n|$)", "n_lines"),
        at_most=0.3,
    ),
    QualityRule("few_letters", character_share(np.strings.isalpha), at_least=0.5),
    QualityRule("shouting", character_share(np.strings.isupper), at_most=0.3),
    QualityRule(
        "broken_text",
        matches_per(r"[\x00-\x08\x0E-\x1F\x{FFFD}]", "word_chars"),
        at_most=0.01,
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    sample_rows: int = 5_000,
    text_column: str = "text",
) -> DataFrame:
    """Add or overwrite ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``rejected_by``.

    A text fails the base check if it has fewer than 50 words, or if more than half of them are in
    three-word windows repeated within the text. It is kept if it passes that check and every rule;
    thresholds are inclusive. A sample of about ``sample_rows`` rows is used only to order the
    rules, so it never affects ``kept``. If a text violates several rules, ``rejected_by`` reports
    the first one evaluated.

    Null or empty texts get zero counts and fail the base check. Texts are never truncated. Rows
    are evaluated independently, including duplicates, and only the text column is read. Empty
    input produces empty output.
    """
    profile = profile_rules(
        docs, rules, sample_rows=sample_rows, text_column=text_column
    )
    rejects_per_sec = {
        row["rule"]: row["rejected"] / max(row["seconds"], 1e-9)
        for row in profile.collect()
    }
    ordered_rules = sorted(rules, key=lambda rule: -rejects_per_sec.get(rule.name, 0.0))
    schema = ", ".join([*(f"{name} long" for name in COUNT_COLUMNS), _VERDICT_SCHEMA])
    return annotate(
        docs, [text_column], partial(_evaluate_rules, ordered_rules), schema
    )


def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    *,
    sample_rows: int = 5_000,
    text_column: str = "text",
) -> DataFrame:
    """Profile each ``rule`` on a sample, returning ``tried``, ``rejected`` and CPU ``seconds``.

    Each rule runs on all sampled texts that pass the base check, since only those reach the
    cascade. Timings should reflect per-text cost rather than per-call or per-worker overhead, so
    the sparse sample is repartitioned into full batches and each rule gets an untimed warm-up call.
    """

    def time_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        warmed_up = set()
        for batch in split_batches(batches, "text"):
            counts = compute_text_counts(batch["text"])
            texts = pa.record_batch({"text": batch["text"], **counts}).filter(
                ~_fails_base_check(counts)
            )
            for rule in rules if len(texts) else ():
                if rule.name not in warmed_up:
                    rule.rejects(texts[:1])
                    warmed_up.add(rule.name)
                start = time.process_time()
                n_rejected = rule.rejects(texts).sum()
                stats = {
                    "rejected": [n_rejected],
                    "seconds": [time.process_time() - start],
                }
                yield {"rule": [rule.name], "tried": [len(texts)], **stats}

    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(col(text_column).alias("text")).sample(fraction, seed=SEED)
    sample = sample.repartition(1 + sample_rows // _SAMPLE_ROWS_PER_TASK)
    timings = map_batches(
        sample, time_rules, "rule string, tried long, rejected long, seconds double"
    )
    return timings.groupBy("rule").agg(
        *(F.sum(name).alias(name) for name in timings.columns[1:])
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text, ignoring blank lines."""
    words = Words.between_white_space(texts)
    byte_offsets = words.starts[words.offsets]
    continuation_bytes = count_per_segment(words.data & 0xC0 == 0x80, byte_offsets)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": np.diff(byte_offsets) - words.counts - continuation_bytes,
        "n_symbols": count_per_segment(is_symbol.take(words.data), byte_offsets),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": count_per_segment(in_repeated_window(words), words.offsets),
    }


def in_repeated_window(words: Words) -> np.ndarray:
    """Return a mask of the words covered by a three-word window that repeats within its text."""
    first_words, text_ids = words.windows(REPEAT_WINDOW)
    spans = words.starts[first_words], words.starts[first_words + REPEAT_WINDOW]
    first_occurrences = find_first_occurrences(words.data, *spans, text_ids)
    repeat_starts = first_words[np.bincount(first_occurrences)[first_occurrences] > 1]
    is_covered = np.zeros(words.offsets[-1], bool)
    is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_ids = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    distinct = np.unique(
        text_ids << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return tuple(
        np.bincount(ids, minlength=len(texts)) for ids in (text_ids, distinct >> 32)
    )


def _fails_base_check(counts: dict[str, np.ndarray]) -> np.ndarray:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _evaluate_rules(rules: Sequence[QualityRule], texts: pa.Array) -> Columns:
    counts = compute_text_counts(texts)
    batch = pa.record_batch({"text": texts, **counts})
    base_failed = _fails_base_check(counts)
    is_kept = ~base_failed
    rejected_by = np.where(base_failed, "base", None)
    for rule in rules:
        if not is_kept.any():
            break
        rejected_rows = np.flatnonzero(is_kept)[rule.rejects(batch.filter(is_kept))]
        is_kept[rejected_rows], rejected_by[rejected_rows] = False, rule.name
    return {
        **counts,
        "base_failed": base_failed,
        "kept": is_kept,
        "rejected_by": rejected_by,
    }
