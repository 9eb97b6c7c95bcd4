"""Helpers for small test corpora. All texts, addresses and notices in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_df

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    " Leading and  trailing \t spaces \n",
    "ÉCOLE école İstanbul ß no-break em ▁mark 　wide\x0bfeed\x1cend",
    "日本語のテキスト 😀 it's <|endoftext|> <s> 12,345\r\nnext \x00 line ",
    "a" * 3000,
]

_SYLLABLES = "an be co da el fi go hu in jo ka lo mi no or pa qu re st tu un ve wa xi yo za".split()


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(num_words, seed):
    return " ".join(words(num_words, seed))


def replace_random_words(text, num_edits, seed):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), num_edits)
    for position, word in zip(positions, words(num_edits, f"edit {seed}")):
        tokens[position] = word
    return " ".join(tokens)


def documents(spark, rows):
    """Create a documents DataFrame from dicts, or from tuples that may omit trailing columns."""
    return make_df(spark, DOCUMENTS, rows)


def write_corpus(folder, docs=(), pages=()):
    pq.write_table(
        make_arrow_table(DOCUMENTS, docs), Path(folder) / "documents.parquet"
    )
    pq.write_table(make_arrow_table(PAGES, pages), Path(folder) / "pages.parquet")
    return str(folder)


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(Path(data_dir) / f"{name}.parquet")).create_view(name)
        return pa.table(conn.sql(query))


def smallest_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}
