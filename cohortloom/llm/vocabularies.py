"""Tokenizer file lookup. Files are read once and shipped with the tasks, so executors need no local copy."""

import os
from pathlib import Path


def resolve_tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return Path(directory) / filename
