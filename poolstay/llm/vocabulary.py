"""Read tokenizer files. The files are only needed on the driver."""

from __future__ import annotations

import os
from pathlib import Path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


def read_tokenizer(path: str) -> str:
    """Read a ``tokenizers`` JSON file as a string, resolving relative paths against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
