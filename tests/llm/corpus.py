"""Small synthetic text corpora for tests."""

import random
import re

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic languages, each defined by a set of syllables.
SYLLABLES = {
    "aa": ["th", "er", "ing", "wh", "ou", "ly", "ed", "on"],
    "bb": ["sch", "ung", "ei", "ä", "ver", "keit", "zu", "er"],
    "cc": ["eau", "é", "que", "oi", "ment", "ç", "le", "on"],
}

# Null, empty, blank, no letters, unusual whitespace and scripts, a NUL byte, a very long word, and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 34 !?",
    "One",
    "  Two  WORDS\n",
    "É é İ ß x\x1cy\x85z",
    "你好世界 😀 Привет\x00мир",
    "xy" * 5_000,
    "so very long " * 40_000,
]


def tokenize_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def prose(seed, num_words=120, lang="aa"):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 1, 2, 1])[0] for word in words
    )


def documents(spark, texts, ids=None):
    """Create a (doc_id, text) DataFrame with three partitions."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        list(zip(ids, texts, strict=True)), "doc_id bigint, text string"
    ).repartition(3)


def add_conflicting_columns(df, *column_names):
    """Add the named columns, plus one with a dot in its name, using a map type that no operator expects."""
    return df.selectExpr(
        "*", *(f"map('made', 'up') AS `{name}`" for name in (*column_names, "odd.name"))
    )


def reference_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component, using naive union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
