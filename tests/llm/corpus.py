"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from riskmart.sources.local import create_local_dataframe

COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = "row doc key key_hash host lines kept size length score before offset first count node digest".split()


def generate_words(seed, count: int) -> list[str]:
    """Generate random words mixed with a few stop words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(["the", "a", "is", "of"])
            if rng.random() < 0.3
            else "".join(rng.choices("aeioutnrsé", k=6))
        )
        for _ in range(count)
    ]


def generate_text(seed, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def mutate_text(text: str, seed, num_edits: int) -> str:
    words, rng = text.split(" "), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, tiny and very long texts, null and duplicate IDs, and exact duplicates."""
    texts = [
        None,
        "",
        " \t\n",
        "x",
        "42 !",
        "日本語のテキスト 😀",
        "a\r\nb\r\n",
        "ab" * 3000,
        generate_text("long", 40_000),
    ]
    rows = [(9000 + i, text, "en", "odd") for i, text in enumerate(texts)]
    rows += [
        (None, generate_text("no id", 90), None, None),
        (None, generate_text("no id either", 90), "en", None),
    ]
    rows += [(9100, generate_text("twice", 90), "en", "odd")] * 2
    rows += [
        (9101, generate_text("one id", 90), "en", "odd"),
        (9101, generate_text("two texts", 90), "en", "other"),
    ]
    return rows


def documents(spark, rows, partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    rows_with_defaults = [
        (*row, "en", "site")[:4] if len(row) == 2 else row for row in rows
    ]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_local_dataframe(spark, rows_with_length, COLUMNS).repartition(
        partitions
    )


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]})


def to_multiset(df_or_rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(
        map(
            tuple,
            df_or_rows.collect() if hasattr(df_or_rows, "collect") else df_or_rows,
        )
    )


def find_connected_components(num_nodes: int, edges) -> list[set[int]]:
    """Return the connected component of each node, as a set of node indices."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_doc_id(rows, indices) -> int | None:
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)
