"""Small synthetic test corpora. All words, languages and people are fictional."""

import random

from tests.support import make_df

SYLLABLES = {
    "north": ["thor", "en", "ing", "sh", "wa", "ble", "st", "ou"],
    "south": ["ción", "ña", "lo", "que", "mi", "rra", "do", "ie"],
    "east": ["ка", "но", "ми", "сть", "ра", "жу", "по", "ль"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "ÉCOLE\u00a0 Straße\u2003\n\n  İstanbul 😀😀 \x00 e\u0301 ΟΔΟΣ, it's\r\n漢字\u3000 。",
    "a" * 50_000,
    "Long words, again. " * 6_000,
]
# Names that the operators use for output or internal columns.
CONFLICTING_COLUMNS = [
    "id",
    "_row",
    "key",
    "score",
    "root",
    "doc",
    "spans",
    "start",
    "offset",
    "host",
    "a.b",
]


def generate_text(seed, n_words, lang="north"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(words)


def make_documents_df(spark, texts, ids=None):
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    df = make_df(
        spark, zip(ids or range(len(texts)), texts), doc_id="bigint", text="string"
    )
    return with_conflicting_columns(df).repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS])


def collect_by_id(df, id_column="doc_id"):
    rows = df.collect()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
