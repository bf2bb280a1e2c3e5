"""Encode text as packed binary token ids, with a fast path for tokenizers that encode words independently."""

import re
import struct
from collections.abc import Sequence

from tokenizers import Tokenizer

from plumbline.llm.words import WordCache, iter_word_batches

ID_TYPE = "<u4"
ID_BYTES = 4

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_SYMBOLS = [
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
]

_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
_PROBE_TEXT = " The Éclair's  naïve, STRASSE straße?!\n\tIt costs 12.50... "


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenIds:
    """Encode full texts as token ids using a ``tokenizer.json``, without adding special tokens.

    A tokenizer that marks word ends, lowercases and drops whitespace encodes each word independently,
    so its output is cached per distinct word. Any other tokenizer receives the text unchanged.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = WordCache(self._encode_word)
        self._by_word = bool(getattr(self._tokenizer.model, "end_of_word_suffix", None))
        self._by_word &= self.of(_PROBE_TEXT.encode()) == self._encode(_PROBE_TEXT)

    def of(self, text: bytes) -> bytes:
        """Return the packed token ids for UTF-8 encoded text."""
        if not self._by_word:
            return self._encode(text.decode(errors="replace"))
        return b"".join(
            [
                b"".join(map(self._word_ids.__getitem__, words))
                for words in iter_word_batches(text)
            ]
        )

    def _encode(self, text: str) -> bytes:
        return pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        plain_match = _PLAIN_WORD.fullmatch(text)
        if not plain_match:
            return self._encode(text)
        # Normalization and pre-tokenization cost twice as much as the BPE merges, and plain words need neither.
        symbols = (
            plain_match[1].lower().encode().decode("latin-1").translate(BYTE_SYMBOLS)
        )
        ids = pack_ids([token.id for token in self._tokenizer.model.tokenize(symbols)])
        return ids + self._word_ids[plain_match[2].encode()]
