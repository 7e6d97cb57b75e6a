"""Synthetic test text and pure-Python reference implementations of several operators."""

import random
import re
import string

import pyarrow.parquet as pq

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    key row fact spans found score exception class_id kept chunk bucket lot stripe before count
    positive drawn toxic piece length ids host digest vector node shard_fact
""".split()


def random_words(seed, num_words):
    """Generate ``num_words`` random words that are effectively unique to ``seed``."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzéüñ"
    return [
        "".join(rng.choices(letters, k=rng.randint(4, 12))) for _ in range(num_words)
    ]


def text(seed, num_words):
    return " ".join(random_words(seed, num_words))


def replace_random_words(words, seed, num_replacements):
    """Replace ``num_replacements`` randomly chosen words and return the joined text."""
    words = list(words)
    positions = random.Random(seed).sample(range(len(words)), num_replacements)
    for position, word in zip(
        positions, random_words(f"edit {seed}", num_replacements)
    ):
        words[position] = word
    return " ".join(words)


def find_word_matches(text):
    return list(WORD_PATTERN.finditer((text or "").translate(_LOWER)))


def plain_words(text):
    return [match[0] for match in find_word_matches(text)]


def documents(spark, texts):
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'own {name}' AS {name}" for name in CLASHING_COLUMNS))


def preserves_clashing_columns(df):
    actual = df.select(*CLASHING_COLUMNS).distinct().collect()
    return actual == [tuple(f"own {name}" for name in CLASHING_COLUMNS)]


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def index_by_id(df, column=None):
    """Collect the rows, or the values of ``column``, into a dict keyed by the first column."""
    return {row[0]: row[column] if column else row for row in df.collect()}


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find(src), find(dst)))
        parent[max_root] = min_root
    return {node: find(node) for node in nodes}
