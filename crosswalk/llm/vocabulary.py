"""Locate and read tokenizer files."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Several times the size of the largest published tokenizer. Larger files are assumed not to be tokenizers.
MAX_FILE_BYTES = 128 << 20


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return str(Path(directory) / name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, checking that it is small enough to broadcast. It only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    return Path(path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse token ranks from a ``.tiktoken`` file, where each line holds a Base64-encoded token and its rank."""
    lines = (line.partition(b" ") for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, _, rank in lines}
