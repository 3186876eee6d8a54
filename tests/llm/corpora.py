"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc version row rest size count tag base start length spans content score node group "
    "sequence_id offset shard checksum"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "\x00",
    "é漢字 🙂 ß İ ΟΔΟΣ é",
]


def words(rng, count, vocab_size=5000):
    return [f"{rng.choice('wéx')}{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(rng, tokens, num_edits):
    tokens = list(tokens)
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return tokens


def make_repetitive_corpus(seed=0):
    """Build rows with exact and near duplicates, a shared passage, periodic texts and edge cases."""
    rng = random.Random(seed)
    passage, base = words(rng, 90), words(rng, 160)
    texts = [words(rng, rng.randrange(1, 200)) for _ in range(15)]
    for _ in range(14):
        excerpt = passage[rng.randrange(12) : 90 - rng.randrange(12)]
        texts.append(
            words(rng, rng.randrange(40)) + excerpt + words(rng, rng.randrange(40))
        )
    texts += [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(14)]
    texts += [texts[0], texts[1] * 2, words(rng, 3) * 60, rng.choices("ab", k=3000)]
    docs = [
        "".join(word + rng.choice([" "] * 300 + ["\n", " \t"]) for word in t)
        for t in texts
    ]
    docs += [*EDGE_CASE_TEXTS, "z" * 5000, docs[2], docs[3].upper()]
    rng.shuffle(docs)
    return [(3 * i - 20, text) for i, text in enumerate(docs)]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def collect_by_id(df, *columns):
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
