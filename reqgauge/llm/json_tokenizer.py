"""Run the two stages of a `tokenizers` model separately: pre-tokenization and subword tokenization."""

from __future__ import annotations

import re
from itertools import chain

import pyarrow as pa
from tokenizers import Tokenizer

from reqgauge.llm.texts import Terms, Texts, lengths_to_offsets

# Pre-tokens are never empty, so the empty string is a safe placeholder for any added token, such as a special token.
_ADDED_TOKEN = ""


class JsonTokenizer:
    """Tokenizer loaded from a local `.json` file. Rejects models that are stochastic or context-dependent."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if (
            self.tokenizer.pre_tokenizer is None
            or getattr(self.tokenizer.model, "dropout", None)
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
            or '"prepend_scheme":"first"' in self.tokenizer.to_str()
        ):
            raise ValueError(
                "This model's tokens cannot be counted one pre-token at a time"
            )
        self.added_as_written = _compile_alternation(
            [token.content for token in added_tokens if not token.normalized]
        )
        self.added_normalised = _compile_alternation(
            [
                self._normalised(token.content)
                for token in added_tokens
                if token.normalized
            ]
        )

    def pre_tokens(self, texts: Texts) -> Terms:
        """Return each text's added-token placeholders, then its pre-tokens. Invalid UTF-8 is decoded as U+FFFD."""
        terms_by_text = [
            self._split(text.decode(errors="replace"))
            for text in texts.to_arrow().to_pylist()
        ]
        flat_terms = pa.array(chain.from_iterable(terms_by_text), pa.large_string())
        return Texts.of(flat_terms).as_terms(
            lengths_to_offsets([len(terms) for terms in terms_by_text])
        )

    def piece_counts(self, terms: list[bytes]) -> list[int]:
        model = self.tokenizer.model
        return [
            1 if term == _ADDED_TOKEN else len(model.tokenize(term))
            for term in map(bytes.decode, terms)
        ]

    def _normalised(self, text: str) -> str:
        return (
            text
            if self.tokenizer.normalizer is None
            else self.tokenizer.normalizer.normalize_str(text)
        )

    def _split(self, text: str) -> list[str]:
        sections = map(self._normalised, self.added_as_written.split(text))
        parts = [
            part
            for section in sections
            for part in self.added_normalised.split(section)
        ]
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return [_ADDED_TOKEN] * (len(parts) - 1) + [
            term for part in parts if part for term, _ in pre_tokenize(part)
        ]


def _compile_alternation(literals: list[str]) -> re.Pattern:
    """Compile a regex matching any non-empty string in `literals`, longest first. Never matches if there are none."""
    return re.compile(
        "|".join(map(re.escape, sorted(filter(None, literals), key=len, reverse=True)))
        or "(?!)"
    )
