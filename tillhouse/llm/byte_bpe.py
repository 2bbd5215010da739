"""Encode texts with the tokenizers library, tokenizing each distinct word once per batch."""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.texts import (
    concat_lists,
    build_list_array,
    get_values_and_offsets,
    split_buffer,
)

# UTF-8 lead bytes of whitespace characters, plus the other control characters.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
# In a byte-level vocabulary these bytes map to themselves, and the rest to code points from 256 up.
_PRINTABLE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, range(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"


class BatchEncoder:
    """Produces the same token IDs as encoding whole texts without adding special tokens.

    A byte-level tokenizer never merges across a space that starts a word or past the end of a run
    of letters, so texts are pre-split at those boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, path: str | Path):
        self.tokenizer = Tokenizer.from_file(str(path))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self.dtype = np.min_scalar_type(self.size - 1)

        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        reserved_bytes = "".join(
            token.content for token in added_tokens.values()
        ).encode()
        self.cuts_words = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and not any(
                " " in t.content or t.rstrip or t.single_word
                for t in added_tokens.values()
            )
        )
        all_bytes = np.arange(256)
        lead_bytes = [token.content.encode()[0] for token in added_tokens.values()]
        self.opens_word = ~np.isin(all_bytes, [*_WHITESPACE_LEAD_BYTES, *lead_bytes])
        self.ends_word = (
            (all_bytes < 0x80)
            & ~_is_letter(all_bytes)
            & ~np.isin(all_bytes, list(reserved_bytes))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text. Texts must not be null."""
        data, text_offsets = get_values_and_offsets(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self.cuts_words:
            spaces = np.flatnonzero(data[:-1] == 0x20)
            split_mask[spaces] = self.opens_word[data[spaces + 1]]
            split_mask[text_offsets - 1] = False
            letter_mask = _is_letter(data)
            letter_run_ends = np.flatnonzero(letter_mask[:-1] & ~letter_mask[1:]) + 1
            split_mask[letter_run_ends] |= self.ends_word[data[letter_run_ends]]
        split_mask[text_offsets] = True
        word_starts = np.flatnonzero(split_mask[:-1])
        words = split_buffer(data, word_starts).dictionary_encode()
        token_ids = self._encode_words(words.dictionary.cast(pa.large_string()))
        return concat_lists(
            token_ids.take(words.indices), np.searchsorted(word_starts, text_offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, skipping pre-tokenization for Latin words that need no further split."""
        data, word_offsets = get_values_and_offsets(words)
        byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        model = self.tokenizer.model
        fast_path_mask = (
            np.asarray(pc.match_substring_regex(words, _LATIN_WORD)) & self.cuts_words
        )
        token_ids, token_offsets = [], [0]
        for use_fast_path, (start, end) in zip(
            fast_path_mask.tolist(), pairwise(word_offsets.tolist())
        ):
            if use_fast_path:
                token_ids += [
                    token.id for token in model.tokenize(byte_level_text[start:end])
                ]
            else:
                text = data[start:end].tobytes().decode()
                token_ids += self.tokenizer.encode(text, add_special_tokens=False).ids
            token_offsets.append(len(token_ids))
        return build_list_array(token_offsets, np.array(token_ids, self.dtype))


def _is_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))
