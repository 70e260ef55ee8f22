"""Reading the vocabulary files that the tokenizing operators need."""

from __future__ import annotations

import os


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """The bytes of one vocabulary file, read once where the job is planned.

    ``folder`` defaults to the environment variable TOKENIZER_DIR. The bytes
    travel with the function that uses them (Spark broadcasts functions over
    1 MB), so executors need no copy of the file. Vocabulary files have a fixed
    size of a few MB, whatever the size of the corpus.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
