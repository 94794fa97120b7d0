"""Small synthetic corpora for the tests. All words and texts are made up."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "\0" * 300,
    "é" * 400,
    "x" * 30_000,
    "Zu 😀 und so\r\nfort " * 900,
]

# Names that collide with columns the operators create.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "id_key",
    "start",
    "repeats",
    "score",
    "shard",
    "copies",
    "node",
    "nth",
    "label",
    "others",
]


def generate_text(seed, num_words=80):
    """Generate sentences of random words with a skewed frequency distribution."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "er",
        "th",
        "ou",
        "ing",
        "ble",
        "ré",
        "st",
        "ka",
        "mi",
        "lo",
        "ve",
    ]
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows():
    """Return rows with edge-case texts, null, duplicate and negative ids, and a triplicate row."""
    rows = [
        (1000 + n, text, [None, "a", "é"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, generate_text(-n), "a") for n in (101, 102)] + [
        (-5, generate_text(-n), None) for n in (103, 104)
    ]
    return rows + [(2000, generate_text(-105), "b")] * 3


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text, source) rows, adding columns with conflicting names."""
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(num_partitions)
    return df.selectExpr(
        "*", *(f"'kept' as {name}" for name in CONFLICTING_COLUMN_NAMES)
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
