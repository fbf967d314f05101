"""Load tokenizers for the operators that work on token ids."""

from __future__ import annotations

import os
from pathlib import Path

from riskframe.llm.kernels.tokens import Encoder

MAX_DEFINITION_BYTES = 64 << 20


def load_encoder(filename: str, end_id: int, folder: str | None = None) -> Encoder:
    """Load an encoder from a ``tokenizers`` JSON file in ``folder`` (default: ``$TOKENIZER_DIR``).

    The file is only needed on the driver. Its size is checked because its contents are broadcast.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
    return Encoder(path.read_text(encoding="utf-8"), end_id)
