"""Load a SentencePiece model."""

from __future__ import annotations

import os
from pathlib import Path

from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"

_DEFAULT_MODEL = "piece_bpe_32k.model"


def load_tokenizer(model_path: str | None) -> SentencePieceProcessor:
    """Load the model from a local file, defaulting to `piece_bpe_32k.model` in the `TOKENIZER_DIR` directory."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a model's path, or set TOKENIZER_DIR to the folder that holds {_DEFAULT_MODEL}"
        )
    path = (
        Path(model_path)
        if model_path
        else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )
    return SentencePieceProcessor(model_proto=path.read_bytes())


def text_pieces(tokenizer: SentencePieceProcessor) -> list[bytes]:
    """Return the vocabulary as UTF-8 with plain spaces, excluding control, unknown and byte-fallback pieces."""
    return [
        tokenizer.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
        for piece_id in range(tokenizer.get_piece_size())
        if not (
            tokenizer.is_control(piece_id)
            or tokenizer.is_unknown(piece_id)
            or tokenizer.is_byte(piece_id)
        )
    ]
