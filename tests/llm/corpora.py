"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

SYLLABLES = {
    "north": "th er on an re he in ed nd ha at en es of or nt ea ti to it st".split(),
    "south": "ción la os ñe que mi do ar as ra co ta í ue ja ez ó ga".split(),
    "east": "ст но то на ен ов ни ра во ко пр ли ре по".split(),
    "island": "κα το ου αι να τη ει με πο ρα".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row_no row_key row rest times size position hash length prefix kept keep_id fingerprint root carry bucket depth "
    "score found spans blocks words draw label origin weight target taken piece start offset owner _word _bits _route"
).split()


def generate_text(seed, n_words: int, lang: str = "north") -> str:
    """Generate deterministic, punctuated text in a synthetic language."""
    rng = random.Random(f"{lang} {seed}")
    syllables = SYLLABLES[lang]
    weights = [1 / rank for rank in range(2, len(syllables) + 2)]
    words = (
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    text = "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    )
    return text.rstrip(", .\n") + "."


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and long texts, ties, duplicates and an ID collision."""
    return [
        (901, None, "north", "web"),
        (902, "", None, "web"),
        (903, " \t\r\n\x0b\x0c", "south", None),
        (None, generate_text("no id", 30), "north", "books"),
        (None, generate_text("no id either", 40), "north", None),
        (None, None, None, None),
        *[(904, generate_text("thrice", 25), "north", "web")] * 3,
        (905, generate_text("one", 20), "north", "books"),
        (905, generate_text("other", 20, "south"), "south", "books"),
        (906, generate_text("long", 70_000), "north", "Web"),
        (
            907,
            "İ. K ÀÉ 😀 a\u00a0b\u2003c\x1cd e\u0301 漢字 \x00 don't <|endoftext|> 12,5",
            None,
            "é",
        ),
        (908, "12 34 + 56 = 90", "north", ""),
    ]


def corpus(spark, rows, add_conflicting_columns: bool = True):
    """Build a multi-partition documents DataFrame from null-padded tuples, optionally adding conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    extras = {name: lit("extra") for name in CONFLICTING_COLUMNS} | {
        "notes": create_map(lit("a"), lit(1))
    }
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(extras if add_conflicting_columns else {})
    )


def collect_multiset(df, *columns) -> Counter:
    """Collect a DataFrame's rows as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
