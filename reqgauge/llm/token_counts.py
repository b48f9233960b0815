"""Compute exact token counts, running the tokenizer only once per distinct pre-token.

Tokens never cross pre-token boundaries, so a document's token count is the sum over its pre-tokens and its token IDs
are never materialized. A `.json` tokenizer defines its own pre-tokenization. For SentencePiece, a pre-token is either
a newline, or a run of spaces and the non-space characters that follow it.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reqgauge.llm.frames import map_chunks, materialize_and_clean_shuffles, text_bytes
from reqgauge.llm.json_tokenizer import JsonTokenizer
from reqgauge.llm.pieces import SPACE_MARK, load_tokenizer, text_pieces
from reqgauge.llm.terms import (
    MAX_COMMON_TERMS,
    Splitter,
    collect_common_terms,
    count_terms,
    sum_term_values,
)
from reqgauge.llm.texts import Terms, Texts

_ENCODED_BYTES = 256 << 10


def count_tokens(
    docs: DataFrame,
    model_path: str | None = None,
    broadcast_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, without BOS/EOS tokens, truncation or padding.

    `model_path` points to a `tokenizers` `.json` file or a SentencePiece model, which must preserve its input text
    and use byte fallback. Models whose tokenization depends on context outside a pre-token are rejected.
    `broadcast_terms` limits how much of the vocabulary is sent to each task and does not affect the result.

    Null and empty texts have zero tokens. Duplicate rows and rows with a null ID are counted independently.
    No other columns are read or returned.
    """
    splitter, count_pieces = _load_token_counter(model_path)

    def add_token_counts(terms: Texts, occurrences):
        return (
            terms.to_arrow(),
            occurrences,
            np.array(count_pieces(terms.to_arrow().to_pylist()), np.int64),
        )

    schema = "term binary, occurrences long, n_tokens long"
    vocabulary = materialize_and_clean_shuffles(
        map_chunks(
            count_terms(docs, splitter), add_token_counts, schema, _ENCODED_BYTES
        )
    )
    docs_with_size = docs.select(
        "doc_id", F.length(text_bytes()).cast("long").alias("n_bytes"), "text"
    )
    common_terms = collect_common_terms(vocabulary, broadcast_terms)
    return sum_term_values(
        docs_with_size, splitter, vocabulary, common_terms, ["n_tokens"]
    ).drop("n_terms")


def pre_tokens(texts: Texts) -> Terms:
    """Pre-tokenize texts for SentencePiece, prepending a space and treating its whitespace marker as a space."""
    if SPACE_MARK.encode() in texts.raw:
        texts = Texts.of(pc.replace_substring(texts.to_arrow(), SPACE_MARK, " "))
    texts = texts.indented()
    is_space = texts.data == 0x20
    is_newline = texts.data == 0x0A
    is_boundary = np.zeros(len(is_space) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_newline[1:] | is_newline[:-1]
    )
    is_boundary[texts.bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return Texts(texts.raw, offsets).as_terms(np.searchsorted(offsets, texts.bounds))


def _load_token_counter(
    model_path: str | None,
) -> tuple[Splitter, Callable[[list[bytes]], list[int]]]:
    """Load a model and return its pre-tokenizer and a function that counts the tokens in each pre-token."""
    if str(model_path).endswith(".json"):
        json_tokenizer = JsonTokenizer(str(model_path))
        return json_tokenizer.pre_tokens, json_tokenizer.piece_counts
    tokenizer = load_tokenizer(model_path)
    _require_separable(tokenizer)
    # The tokenizer prepends a space to every input. A leading newline stops it from merging with the pre-token.
    n_prefix_tokens = len(tokenizer.encode("\n"))

    def count_pieces(terms: list[bytes]) -> list[int]:
        return [
            len(ids) - n_prefix_tokens
            for ids in tokenizer.encode([b"\n" + term for term in terms], num_threads=1)
        ]

    return pre_tokens, count_pieces


def _require_separable(tokenizer: SentencePieceProcessor) -> None:
    probe = "A  ﬁＡ\t\n\U000f0000 "
    is_lossless = tokenizer.decode(tokenizer.encode(probe)) == probe
    adds_prefix_space = tokenizer.encode(probe, out_type=str)[0].startswith(SPACE_MARK)
    has_cross_boundary_piece = any(
        re.search(rb"(?s)[^ ] |.\n|\n.", piece) for piece in text_pieces(tokenizer)
    )
    if has_cross_boundary_piece or not (is_lossless and adds_prefix_space):
        raise ValueError(
            "This model's tokens cannot be counted one pre-token at a time"
        )
