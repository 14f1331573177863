"""Small document datasets and single-machine reference implementations of the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, assert_same_rows, make_df, collect_rows

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "assessed clauses copies digest ids kept label lines part rank row score size stratum words _salt".split()

# Synthetic texts that cover edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "same words",
    "same words",
    "Émile's 𝔘ber\u00a0 naïve\u2003\n\n  日本語。 a\x00b \x1c c\u0085 d  ",
    "before <|endoftext|> after<|endoftext|>. it's 3.14, isn't it?!",
    "x" * 30_000,
    " ".join(f"w{i}" for i in range(40_000)),
]


def add_conflicting_columns(
    df: DataFrame, names: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in names})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (``doc_id``, ``text``) DataFrame with extra columns that conflict with the operators' internal names."""
    return add_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def make_edge_case_rows() -> list[tuple]:
    """Return rows for the edge case texts, plus rows with a duplicate or null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def assert_matches_statement(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``actual_df`` matches the DuckDB result of ``sql`` on the columns that the query returns."""
    conn = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "conversations"):
        conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = conn.sql(sql)
    assert actual_df.columns[: len(expected.columns)] == expected.columns
    assert_same_rows(
        collect_rows(actual_df, *expected.columns).elements(), expected.fetchall()
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(text: str | None, n: int) -> list[tuple]:
    words = words_of(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return [
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    ]


def word_shingles(text: str | None, n: int) -> set[tuple]:
    return set(word_ngrams(text, n))


def write_edge_case_embeddings(corpus_dir: str, output_dir: Path) -> list[tuple]:
    """Write the corpus embeddings plus duplicate and invalid vectors, and return the valid rows."""
    valid_rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    vector = valid_rows[0][1]
    valid_rows += [(10_000 + i, vector) for i in range(200)]
    invalid_rows = enumerate(
        [None, [None, *vector[1:]], [math.nan, *vector[1:]], [*vector[1:], -math.inf]],
        20_000,
    )
    schema = StructType.fromDDL("vec_id long, embedding array<float>")
    table = make_arrow_table(
        schema, (dict(zip(schema.names, row)) for row in (*valid_rows, *invalid_rows))
    )
    pq.write_table(table, output_dir / "embeddings.parquet")
    return valid_rows


def build_similarity_graph(
    sets: dict[int, set], threshold: Fraction
) -> dict[int, set[int]]:
    """Build an adjacency map linking overlapping sets whose Jaccard similarity is at least ``threshold``."""
    inverted_index = defaultdict(list)
    for key, elements in sets.items():
        for element in elements:
            inverted_index[element].append(key)
    return {
        key: {
            other
            for other, overlap in Counter(
                other for element in elements for other in inverted_index[element]
            ).items()
            if other != key
            and overlap >= threshold * (len(elements) + len(sets[other]) - overlap)
        }
        for key, elements in sets.items()
    }


def reference_components(adjacency: dict[int, set[int]]) -> dict[int, int]:
    component_by_node = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack += adjacency[node]
    return component_by_node
