"""Builders for small test corpora. All texts and vectors are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

# Column names that the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = """
    id content digest buckets copies size spans score start length terms toxic guess language word
    count rank block region source_size target kept class_id offset ids row pos col
""".split()


def make_documents(spark, rows, extra_column=None, partitions=3):
    """Build a DataFrame of (doc_id, text) rows, with an optional string column ``extra_column``."""
    fields = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        **({extra_column: pa.string()} if extra_column else {}),
    }
    return _table(spark, rows, fields, partitions)


def make_embeddings(spark, rows, element_type=None, partitions=3):
    """Build a DataFrame of (vec_id, embedding) rows, each with an optional label that defaults to 0."""
    fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(element_type or pa.float64()),
        "label": pa.int32(),
    }
    return _table(spark, [(*row, 0)[:3] for row in rows], fields, partitions)


def collect_rows(df, *columns):
    table = df.select(*columns).toArrow() if columns else df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_by_key(df, *columns):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = collect_rows(df, *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] if len(row) > 2 else row[1] for row in rows}


def random_text(seed, num_words, vocab_size=5000):
    """Return a list of ``num_words`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def brute_force_components(ids, are_linked):
    """Map each id to its degree and the smallest id in its connected component, checking all pairs."""
    neighbors = {a: [b for b in ids if a != b and are_linked(a, b)] for a in ids}
    roots = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbors[node]
    return {node: (len(neighbors[node]), roots[node]) for node in ids}


def _table(spark, rows, fields, partitions):
    schema = pa.schema(fields)
    table = pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})
