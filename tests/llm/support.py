"""Helpers and small corpora for the corpus tests. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import rows
from visitlens import llm

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Output and internal column names used by the operators, plus some that require quoting.
_CONFLICTING_COLUMN_NAMES = """
    count size rate draw doc source_key _salt span spans passage row_hash fingerprint first node
    label digest n_hit keep content example tags quality toxic removed_lines a.b `c`
""".split()

_SYLLABLES = "ta ri mo ne lu sha ver in on the est al".split()


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text of random words with one to four syllables each."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of up to three partitions from ``(doc_id, text[, source])`` tuples."""
    full_rows = [
        (
            doc_id,
            text,
            "en",
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in records
    ]
    row_dicts = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in full_rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, DOCUMENT_SCHEMA)
    ).coalesce(3)


def make_edge_case_docs(rng: random.Random) -> list[tuple]:
    """Return null, empty, blank, very long and duplicate texts with null, duplicate and extreme ids."""
    duplicate_text = "\n".join(random_text(rng, 8) for _ in range(6))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r\n\n"),
        (-4, "\n".join(random_text(rng, 5) for _ in range(30_000))),
        (-5, "z" * 300_000),
        (-6, "İ \U0001f354 é\x00 ſ x"),
        (-7, duplicate_text),
        (-7, duplicate_text),
        (-8, random_text(rng, 30)),
        (-8, random_text(rng, 30)),
        (None, random_text(rng, 30)),
        (None, None),
        (-(2**63), random_text(rng, 3)),
        (2**63 - 1, duplicate_text),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add columns with conflicting names, and a map column, that could break an operator."""
    extra_cols = (lit(f"own {name}").alias(name) for name in _CONFLICTING_COLUMN_NAMES)
    return docs.select(
        "*", *extra_cols, create_map(lit("key"), lit(1)).alias("properties")
    )


def tokenize_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def as_multiset(data: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset."""
    return Counter(rows(data) if isinstance(data, DataFrame) else data)


def list_shared_files(spark: SparkSession) -> set[Path]:
    """List the data files in the session's shared checkpoint directory."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).rglob("part-*"))


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def run_sql_definition(name: str, **tables: DataFrame) -> pa.Table:
    """Run one of the package's DuckDB SQL definitions against the given tables."""
    with duckdb.connect() as connection:
        for table, df in tables.items():
            connection.register(table, df.toArrow())
        [sql_path] = Path(llm.__file__).parent.rglob(f"{name}.sql")
        return connection.sql(sql_path.read_text()).to_arrow_table()
