"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

SYLLABLES = "ba ce di fo gu ka le mi no pu ra sé ti vo zü".split()
# Names that the operators use for their internal columns, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = [
    "_row",
    "_salt",
    "_result",
    "_dropped",
    "_rules",
    "_host",
    "_more",
    "row",
    "key",
    "doc",
    "a.b",
]
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "\n\n", "x", "😀 ñ\x00 ▁", "y" * 20_000]


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(rng, n_words):
    """Generate sentences of random nonsense words."""
    all_words = words(rng, n_words)
    return " ".join(
        " ".join(all_words[n : n + 9]).capitalize() + "." for n in range(0, n_words, 9)
    )


def apply_random_edits(rng, text, n_edits):
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), min(n_edits, len(tokens))):
        tokens[position] = words(rng, 1)[0] + "q"
    return " ".join(tokens)


def with_edge_case_rows(texts):
    """Return ``(id, text)`` rows, adding edge-case texts, a very long text, duplicates, and null or conflicting ids."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(random.Random(0), 30_000)])
    )
    return [
        *rows,
        rows[0],
        rows[0],
        (None, texts[1]),
        (None, None),
        (None, "only this"),
        (2, "another text, same id"),
    ]


def make_documents_df(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with extra columns that collide with internal column names, each holding its own name."""
    return spark.createDataFrame(rows, schema).withColumns(
        {name: lit(name) for name in INTERNAL_COLUMN_NAMES}
    )


def collect_with_extras(df, *columns):
    """Collect the given columns as tuples, asserting that the extra columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES)
    return [tuple(row[name] for name in columns) for row in rows]


def brute_force_components(ids, has_edge):
    """Return ``(minimum id in its connected component, degree)`` for each row by comparing all pairs."""
    labels, degrees = list(range(len(ids))), Counter()
    for b in range(len(ids)):
        for a in range(b):
            if has_edge(a, b):
                degrees.update((a, b))
                if (old_label := labels[b]) != labels[a]:
                    labels = [
                        labels[a] if label == old_label else label for label in labels
                    ]
    components = [
        [i for i, other in zip(ids, labels) if other == label and i is not None]
        for label in labels
    ]
    return [
        (min(component, default=None), degrees[row])
        for row, component in enumerate(components)
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
