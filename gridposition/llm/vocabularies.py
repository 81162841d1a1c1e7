"""Readers for tokenizer files, which only need to exist on the driver."""

import base64
import os
from pathlib import Path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Vocabularies are broadcast. The largest public ones are about a tenth of this limit.
MAX_VOCABULARY_BYTES = 256 << 20


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read a file from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} has more than {MAX_VOCABULARY_BYTES} bytes")
    return path.read_bytes()


def read_ranks(filename: str, directory: str | None = None) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which has one base64 token and rank per line."""
    lines = filter(None, read_vocabulary(filename, directory).splitlines())
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{filename} is not byte-level: it cannot spell every single byte"
        )
    return ranks
