"""Shared zstandard dictionaries that let short inputs compress almost as well as long ones.

Dictionaries are trained on a bounded sample. The choice of sample affects only the compressed size.
"""

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, substring, xxhash64

DICTIONARY_BYTES = 256 << 10
# Training sample limits: the maximum number of documents and the maximum bytes per document.
TRAINING_DOCS = 2000
TRAINING_BYTES_PER_DOC = 4096


def sample_documents(docs: DataFrame, modulus: int) -> DataFrame:
    """Deterministically sample about one in ``modulus`` documents by hashing ``doc_id``."""
    return docs.where(pmod(xxhash64("doc_id"), lit(modulus)) == 0)


def sample_training_documents(docs: DataFrame) -> DataFrame:
    """Sample about ``TRAINING_DOCS`` documents, independently of any prior ``sample_documents``."""
    modulus = docs.count() // TRAINING_DOCS + 1
    return docs.where(pmod(F.hash("doc_id"), lit(modulus)) == 0)


def train_dictionary(sample_df: DataFrame, column: str) -> bytes:
    """Train a dictionary on a text or binary ``column`` from ``sample_training_documents``."""
    excerpt = substring(col(column).cast("binary"), 1, TRAINING_BYTES_PER_DOC).alias(
        "excerpt"
    )
    excerpts_df = sample_df.select(excerpt).dropna().orderBy(xxhash64("excerpt"))
    samples = [row.excerpt for row in excerpts_df.take(TRAINING_DOCS)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary (eight bytes minimum).
        return (bytes(8) + b"".join(samples))[:DICTIONARY_BYTES]
