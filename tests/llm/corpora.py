"""Builders for small document DataFrames. All text is synthetic."""

import random

from tests.helpers import make_df

# Texts with no words, unusual whitespace, or multi-byte characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "12 34 !?",
    " lead and trail \n",
    "no\xa0break\u2003em\x85next\x1cfile \x00 nul",
    "ÄÖÜ straße İ 漢字 😀😀 e\u0301",
    "a\r\na\r\na\n\n \nb\n \nb\n\x1c\n\x1c",
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key id row digest count size copies chunk node page score Fingerprint n_words matches "
    "removed_spans _annotations _slice _salt shard block suspect host label n rejected"
).split()

# Two synthetic languages that share some syllables, and one that shares none.
SYLLABLES = {
    "ka": "ka lo mi nu pe ra so tu vi ze ba do fu ge",
    "st": "sta lon mir nek pel ra sor tum vik zet bar dol",
    "xy": "xy wjä hqö ycü jw qhy cxä wöj",
}


def generate_words(n_words, seed, language="ka"):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(n_words, seed, language="ka"):
    return " ".join(generate_words(n_words, seed, language))


def documents(spark, texts):
    """Create a DataFrame of the texts with sequential ids starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def make_edge_case_documents(spark, texts):
    """Create documents with null and duplicate ids and conflicting columns, keyed by ``no``."""
    rows = [(i, None if i % 5 == 4 else i // 2, text) for i, text in enumerate(texts)]
    return with_conflicting_columns(
        make_df(spark, rows, "no int, doc_id long, text string")
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_and_check_passthrough(df, *replaced_cols):
    """Collect rows sorted by ``no``, asserting that the passthrough columns are unchanged."""
    column_names = [name.lower() for name in df.columns]
    assert len(column_names) == len(set(column_names))
    rows = sorted(df.collect(), key=lambda row: row.no)
    passthrough_cols = [
        name for name in CONFLICTING_COLUMN_NAMES if name.lower() not in replaced_cols
    ]
    assert {row[name] for row in rows for name in passthrough_cols} == {"mine"}
    return rows
