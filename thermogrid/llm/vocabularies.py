"""Split texts into parts that a `tokenizers` tokenizer processes independently, so repeated parts can be memoized."""

import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from thermogrid.llm import batches

# Mixes letters, digits, punctuation and whitespace to detect pre-tokenizer patterns that match across a split point.
_PROBE_TEXT = (
    "One two,  three's 45 6.\n\nSeven!\n é? ... x\ny 8\n9 ΟΔΟΣ end \n"
    + "word".join(string.punctuation)
)


class TextSplitter:
    """Splits text before whitespace and between a Latin letter and punctuation.

    Splitting is enabled only if a probe confirms that the tokenizer also splits at these boundaries.
    Otherwise, texts are left unsplit.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        punctuation = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self.is_mark = np.isin(np.arange(256), [ord(char) for char in punctuation])
        parts, _ = self._cut(*batches.flatten_text_bytes(pa.array([_PROBE_TEXT])))
        split_pre_tokens = [
            pre_token
            for part in parts.to_pylist()
            for pre_token in self.pre_tokens(part.decode())
        ]
        spans_whitespace = any(
            token.rstrip or token.content.split() != [token.content]
            for token in added_tokens
        )
        self.may_cut = not spans_whitespace and split_pre_tokens == self.pre_tokens(
            _PROBE_TEXT
        )

    def parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the parts of all texts, and each text's offsets into it."""
        data, offsets = batches.flatten_text_bytes(texts)
        return (
            self._cut(data, offsets)
            if self.may_cut
            else batches.cut(data, offsets, offsets)
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the units that the tokenizer's model operates on."""
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        if self.pre_tokenizer is not None:
            return [
                pre_token for pre_token, _ in self.pre_tokenizer.pre_tokenize_str(text)
            ]
        return [text] if text else []

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        punct_offsets = np.flatnonzero(self.is_mark[data[2:]]) + 2
        prev_byte = data[punct_offsets - 1] | 0x20
        # UTF-8 characters with lead byte C3 are letters, except for the symbols × (97) and ÷ (B7).
        follows_letter = ((prev_byte >= ord("a")) & (prev_byte <= ord("z"))) | (
            (data[punct_offsets - 2] == 0xC3) & (prev_byte != 0xB7)
        )
        return batches.cut(
            data,
            offsets,
            np.concatenate(
                [batches.find_word_ends(data), punct_offsets[follows_letter]]
            ),
        )
