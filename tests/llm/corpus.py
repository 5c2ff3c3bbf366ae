"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random

import pyarrow as pa

_SYLLABLES = "ka lo mi ren tu sha vo pel dri on qua zi fen bo ule gar".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İstanbul ΣΑΣ 😀 \u00a0e\u0301\0",
    "a" * 30_000,
    "many words here " * 8_000,
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document key line place size count hash shingles label kept start a.b".split()
)


def generate_text(rng: random.Random, num_words: int, syllables=_SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def reworded(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé😀 "
) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_deleted, num_inserted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def table(spark, partitions=3, **columns):
    """Build a DataFrame from lists of column values. ID and quality columns are integers; all others are strings."""
    column_types = {
        name: pa.int64() if name.endswith("_id") or name == "quality" else pa.string()
        for name in columns
    }
    arrow_table = pa.table(
        {name: pa.array(values, column_types[name]) for name, values in columns.items()}
    )
    return spark.createDataFrame(arrow_table).repartition(partitions)


def documents(spark, texts, **columns):
    return table(spark, **{"doc_id": range(len(texts)), "text": texts, **columns})


def make_edge_case_documents(spark):
    """Build the edge-case documents (IDs from 0), a duplicate row (ID 90) and a null-ID row, with null and conflicting columns."""
    ids = [*range(len(EDGE_CASE_TEXTS)), 90, 90, None]
    texts = [
        *EDGE_CASE_TEXTS,
        "this row is here twice over",
        "this row is here twice over",
        "this one has no id at all",
    ]
    extra_columns = dict.fromkeys(
        ["lang", "source"], [None] * len(ids)
    ) | dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(ids))
    return documents(spark, texts, doc_id=ids, **extra_columns)
