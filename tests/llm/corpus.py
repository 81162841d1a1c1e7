"""Small test corpora and shared helpers. All texts defined here are synthetic."""

import hashlib
import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "a",
    "12345 !!! ???",
    "it's they're  we've\n\n  I'd 'll",
    "naïve café déjà vu  Straße İstanbul ǅ",
    "日本語のテキスト、絵文字 🙂🙃 と عربى",
    "nul\x00byte \x1c\x1d \x7f\x85 end   ",
    "<|endoftext|> is only text here",
    "x" * 5000,
    "ab " * 3000,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df_with_ids(spark, list(enumerate(texts)))


def make_documents_df_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def generate_text(
    seed: int,
    num_words: int,
    function_words: Sequence[str] = ("the", "a", "is", "of", "and"),
) -> str:
    """Generate random text in which every third word is a function word."""
    rng = random.Random(seed)
    letters = "bcdfgklmnprstuvz"
    random_words = (
        "".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(num_words)
    )
    return " ".join(
        rng.choice(function_words) if i % 3 == 2 else word
        for i, word in enumerate(random_words)
    )


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame) -> dict:
    """Collect a dict mapping the first column, which must be unique, to the remaining values."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
