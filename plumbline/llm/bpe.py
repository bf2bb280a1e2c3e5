"""Streaming byte-level BPE encoder and decoder.

A merge depends only on a bounded lookahead, which can be computed from the merge list (Berglund
and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore emits every token
that ends more than this lookahead before the end of the input read so far, and buffers at most a
few hundred bytes, even inside an arbitrarily long word. The decoder buffers at most the first
three bytes of an incomplete character.

Encoding and decoding need no shuffle, and only the vocabulary is broadcast. Token ids are packed
into binary values as little-endian uint32, the layout that training jobs memory-map.
"""

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from plumbline.llm.batches import bytes_udf
from plumbline.llm.token_ids import BYTE_SYMBOLS, ID_BYTES, ID_TYPE, pack_ids
from plumbline.llm.words import WordCache

_CHUNK_BYTES = 1 << 16
_NO_MERGE = 1 << 30
# A word boundary can depend on this many following characters, as in "'ll".
_WORD_LOOKAHEAD = 2
_NON_BMP_PATTERN = re.compile("[\U00010000-\U0010ffff]")
_ROUND_TRIP_TYPE = pa.struct([("ids", pa.binary()), ("decoded", pa.string())])


class ByteBpe:
    """Byte-level BPE tokenizer built from a vocabulary, merges in priority order, and special tokens.

    Each merge must create a new token from previously defined tokens, as in any trained merge list.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: Mapping[str, int],
    ) -> None:
        self.lookahead = sufficient_lookahead(merges)
        self._longest_token = max(map(len, ids))
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self._merged = [ids[left + right] for left, right in merges]
        self._special = dict(special_tokens)
        names = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile("|".join(map(re.escape, names)) or "(?!)")
        self._special_lookahead = max(map(len, names), default=1) - 1

        id_to_bytes = {
            **{i: token for token, i in ids.items()},
            **{i: name.encode() for name, i in special_tokens.items()},
        }
        # The last entry is an empty placeholder for all out-of-range ids.
        self._tokens = np.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)], object
        )
        self._word_ids = WordCache(self._encode_word)

    @classmethod
    def from_file(cls, path: str) -> "ByteBpe":
        """Load a plain byte-level BPE ``tokenizer.json``, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        token_bytes = {
            token: bytes(map(symbol_to_byte.get, token))
            for token in model["vocab"]
            if token not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(token_bytes[left], token_bytes[right]) for left, right in pairs]
        return cls(
            {data: model["vocab"][token] for token, data in token_bytes.items()},
            merges,
            special_tokens,
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        return b"".join(
            self.encode_stream(
                codecs.iterdecode(_iter_chunks(text), "utf-8", "replace")
            )
        )

    def decode(self, ids: bytes) -> str:
        """Decode packed token ids to text."""
        return "".join(self.decode_stream(_iter_chunks(ids)))

    def encode_stream(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """For each text chunk, yield the packed ids that later input cannot change, then flush the rest."""
        # ``buffer`` is text not yet split into words. ``prefix`` is the unencoded earlier part of its first word.
        prefix, buffer = b"", ""
        for chunk in chunks:
            ids, prefix, buffer = self._advance(prefix, buffer + chunk, is_last=False)
            yield ids
        yield self._advance(prefix, buffer, is_last=True)[0]

    def decode_stream(self, chunks: Iterable[bytes]) -> Iterator[str]:
        """For each chunk of packed ids, yield the characters it completes, then flush the rest.

        Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        pending = b""
        for chunk in chunks:
            ids = np.frombuffer(chunk, ID_TYPE, len(chunk) // ID_BYTES)
            data = pending + b"".join(self._tokens.take(ids, mode="clip").tolist())
            text, consumed = codecs.utf_8_decode(data, "replace", False)
            pending = data[consumed:]
            yield text
        yield pending.decode(errors="replace")

    def _advance(
        self, prefix: bytes, text: str, is_last: bool
    ) -> tuple[bytes, bytes, str]:
        output = []
        stable_end = len(text) if is_last else len(text) - self._special_lookahead
        start = 0
        for match in self._special_pattern.finditer(text):
            if match.start() >= stable_end:
                break
            output.append(
                self._encode_words(prefix, _words(text[start : match.start()]))
            )
            output.append(pack_ids([self._special[match[0]]]))
            prefix, start = b"", match.end()
        stop = max(start, stable_end)
        words = _words(text[start:stop])
        pending_words = []
        while words and not is_last and sum(map(len, pending_words)) < _WORD_LOOKAHEAD:
            pending_words.insert(0, words.pop())
        if words:
            output.append(self._encode_words(prefix, words))
            prefix = b""
        if (
            pending_words
            and len(pending_words[0]) > self.lookahead + 2 * _WORD_LOOKAHEAD
        ):
            # A long word is a run of one character class, so its last few characters are enough to resume matching.
            split_at = len(pending_words[0]) - 2 * _WORD_LOOKAHEAD
            ids, prefix = self._stable_ids(
                prefix + pending_words[0][:split_at].encode()
            )
            output.append(ids)
            pending_words[0] = pending_words[0][split_at:]
        return b"".join(output), prefix, "".join(pending_words) + text[stop:]

    def _encode_words(self, prefix: bytes, words: list[str]) -> bytes:
        if prefix:
            return self._encode_word(words[0], prefix) + self._encode_words(
                b"", words[1:]
            )
        return b"".join(map(self._word_ids.__getitem__, words))

    def _encode_word(self, word: str, prefix: bytes = b"") -> bytes:
        ids, remainder = self._stable_ids(prefix + word.encode())
        return ids + pack_ids(self._merge(remainder))

    def _stable_ids(self, data: bytes) -> tuple[bytes, bytes]:
        """Encode a word prefix with a sliding window. Return the finalized ids and the remaining bytes."""
        window = 2 * self.lookahead + self._longest_token
        ids, start = [], 0
        while len(data) - start > window:
            stable_end = start + window - self.lookahead
            for token in self._merge(data[start : start + window]):
                if start + len(self._tokens[token]) > stable_end:
                    break
                ids.append(token)
                start += len(self._tokens[token])
        return (pack_ids(ids), data[start:]) if ids else (b"", data)

    def _merge(self, data: bytes) -> list[int]:
        """Repeatedly apply the highest-priority merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        merged_ids = self._merged
        ids = list(map(self._byte_ids.__getitem__, data))
        ranks = [*map(get_rank, zip(ids, ids[1:]), repeat(_NO_MERGE)), _NO_MERGE]
        while (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            del ids[index], ranks[index]
            token = ids[index] = merged_ids[rank]
            if index:
                ranks[index - 1] = get_rank((ids[index - 1], token), _NO_MERGE)
            if index + 1 < len(ids):
                ranks[index] = get_rank((token, ids[index + 1]), _NO_MERGE)
        return ids


def sufficient_lookahead(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return a lookahead in bytes such that appending text cannot change tokens ending that far before the end.

    Consider encoding a text with and without a continuation, one merge at a time. Both encodings
    agree up to some boundary, which moves left by one token whenever either encoding merges across
    it. It is therefore enough to track, for each token, the maximum distance the boundary can have
    moved while that token is immediately to its right.
    """
    max_shift = {bytes([byte]): 0 for byte in range(256)}
    for left, right in merges:
        if left not in max_shift or right not in max_shift or left + right in max_shift:
            raise ValueError(
                f"The merge of {left!r} and {right!r} doesn't make a new token from earlier ones"
            )
        max_shift[left] = max_shift[left + right] = max(
            max_shift[left], max_shift[right] + len(left)
        )
    return max(max_shift.values())


def encode(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add or replace an ``ids`` column with the packed token ids of the full text.

    Special token strings are encoded as special tokens. Null and empty texts produce no ids, and
    invalid UTF-8 is treated as U+FFFD. Duplicate rows are preserved, and empty input gives empty output.
    """
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)
    encode_udf = bytes_udf(
        docs.sparkSession, lambda data: broadcast_bpe.value.encode(data), pa.binary()
    )
    return docs.withColumn("ids", encode_udf(text_col))


def decode(df: DataFrame, bpe: ByteBpe, ids: str = "ids") -> DataFrame:
    """Decode packed ids into a ``decoded`` column, keeping special tokens. Null ids give an empty string."""
    broadcast_bpe = df.sparkSession.sparkContext.broadcast(bpe)
    decode_udf = bytes_udf(
        df.sparkSession, lambda data: broadcast_bpe.value.decode(data), pa.string()
    )
    return df.withColumn("decoded", decode_udf(ids))


def round_trip(docs: DataFrame, bpe: ByteBpe, text_col: str = "text") -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single Python UDF."""
    broadcast_bpe = docs.sparkSession.sparkContext.broadcast(bpe)

    def encode_and_decode(data: bytes) -> tuple[bytes, str]:
        ids = broadcast_bpe.value.encode(data)
        return ids, broadcast_bpe.value.decode(ids)

    result = bytes_udf(docs.sparkSession, encode_and_decode, _ROUND_TRIP_TYPE)(text_col)
    return docs.withColumns(
        {field.name: result[field.name] for field in _ROUND_TRIP_TYPE}
    )


def _iter_chunks(data: bytes) -> Iterator[bytes]:
    return (
        data[start : start + _CHUNK_BYTES]
        for start in range(0, len(data), _CHUNK_BYTES)
    )


def _words(text: str) -> list[str]:
    # Character classes match several times faster without the rarely needed supplementary planes.
    return _word_pattern(0x40000 if _NON_BMP_PATTERN.search(text) else 0x10000).findall(
        text
    )


@cache
def _word_pattern(code_points: int) -> re.Pattern:
    """Build the byte-level BPE pre-tokenization regex for texts whose letters and digits are below ``code_points``.

    Character classes vary with the Unicode version, so they are taken from the tokenizers library.
    """
    characters = "".join(
        "\0" if 0xD800 <= code_point < 0xE000 else chr(code_point)
        for code_point in range(code_points)
    )

    def expand_char_class(char_class: str) -> str:
        runs = pre_tokenizers.Split(
            Regex(f"{char_class}+"), "removed", invert=True
        ).pre_tokenize_str(characters)
        return "".join(f"{run[0]}-{run[-1]}" for run, _ in runs)

    letter = expand_char_class(r"\p{L}")
    digit = expand_char_class(r"\p{N}")
    space = expand_char_class(r"\s")
    return re.compile(
        f" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{digit}]+| ?[^{space}{letter}{digit}]+"
        f"|[{space}]+(?![^{space}])|[{space}]+"
    )
