"""Path resolution for the vocabulary files of public tokenizers."""

import os
from pathlib import Path


def resolve_vocabulary_file(filename: str, folder: str | None = None) -> Path:
    """Return the path to ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the machine that submits the job needs the file; its contents are sent to the executors.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return Path(folder, filename)
