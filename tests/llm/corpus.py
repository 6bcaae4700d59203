"""Synthetic documents and brute-force reference implementations shared across tests."""

import hashlib
import random
import re
import string
from itertools import combinations

import duckdb
import xxhash

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "hash",
    "size",
    "count",
    "words",
    "spans",
    "score",
    "fingerprint",
    "root",
    "shard",
    "slot",
    "kept",
    "token",
    "host",
    "section",
    "task",
    "_slot",
    "_block",
    "a.b",
)

LONG_TEXT = " ".join(f"word{i % 5003} {i}" for i in range(60_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (None, "no id"),
    (None, "twice the same row"),
    (5, "twice the same row"),
    (5, "twice the same row"),
    (6, "one id with two texts"),
    (6, "Ünïcödé ΣΑΣ \U0001f600 a\u00a0b\x00c"),
    (-7, LONG_TEXT),
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, length=80):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sha", "ve", "or", "ni", "pel"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def simhash(text, shingle_words=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    starts = range(max(1, len(words) - shingle_words + 1)) if words else []
    shingles = [" ".join(words[i : i + shingle_words]).encode() for i in starts]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def cluster_fingerprints(fingerprints, max_distance=2):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints, [(a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance]
    )


def tokenize_for_benchmark(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_contaminated_words(text, benchmark_items, window_words=10):
    """Return the contaminated word indices in ``text`` and the IDs of the matching benchmark items."""
    words = tokenize_for_benchmark(text)
    matched_indices = set()
    matched_ids = set()
    for item_id, item in benchmark_items:
        item = tokenize_for_benchmark(item)
        n = min(window_words, len(item))
        ngrams = (
            {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        )
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_indices.update(range(start, start + n))
                matched_ids.add(item_id)
    return matched_indices, matched_ids - {None}


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).fetchall()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def collect_ids_and_texts(filtered_df, input_df):
    """Collect ``(doc_id, text)`` tuples, asserting that the schema and other columns are unchanged."""
    assert filtered_df.dtypes == input_df.dtypes
    rows = filtered_df.collect()
    assert all(set(row[2:]) == {"mine"} for row in rows)
    return [tuple(row[:2]) for row in rows]
