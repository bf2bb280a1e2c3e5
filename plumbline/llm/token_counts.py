"""Greedy WordPiece token counting in linear time.

Longest-match tokenization normally backtracks after every failed match. Here the vocabulary is a
trie in which each state also stores a failure link (the state reached after popping the longest
matching pieces of the input consumed so far) and the number of pieces popped. Counting therefore reads
each byte once and never materializes a piece (Song et al., "Fast WordPiece Tokenization", 2021).

Tokens are counted map-side, without a shuffle. Only the automaton is broadcast, and its size
depends only on the vocabulary.
"""

from collections import deque
from collections.abc import Iterable

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession

from plumbline.llm.batches import bytes_udf
from plumbline.llm.words import WordCache, iter_word_batches

_COUNTS_TYPE = pa.struct(
    [("n_words", pa.int64()), ("n_tokens", pa.int64()), ("n_unknown", pa.int64())]
)
_WORD_START, _INSIDE_WORD, _NO_STATE = 0, 1, -1
_WORD_BOUNDARY_MARKER = "▁"


class WordPieces:
    """A vocabulary of word-initial and continuation pieces.

    An empty initial piece lets a word start with a continuation piece, at the cost of one token.
    """

    def __init__(self, initial: Iterable[str], continuing: Iterable[str]) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_states = {self._insert(_WORD_START, piece) for piece in initial}
        terminal_states |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuing if piece
        }
        self._links = [_NO_STATE] * len(self._edges)
        self._popped = [0] * len(self._edges)
        self._link(terminal_states)
        self._lengths = WordCache(self.length)

    @classmethod
    def from_sentencepiece(cls, path: str) -> "WordPieces":
        """Load the vocabulary of a SentencePiece model, excluding control, unknown and byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = [
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return cls(
            (piece[1:] for piece in pieces if piece.startswith(_WORD_BOUNDARY_MARKER)),
            (piece for piece in pieces if not piece.startswith(_WORD_BOUNDARY_MARKER)),
        )

    def length(self, word: bytes) -> int:
        """Return the number of longest-match pieces in a word, or 0 if tokenization fails."""
        edges = self._edges
        links = self._links
        popped = self._popped
        state, count = _WORD_START, 0
        for byte in word:
            while (next_state := edges[state].get(byte)) is None:
                count += popped[state]
                state = links[state]
                if state == _NO_STATE:
                    return 0
            state = next_state
        while state != _INSIDE_WORD:
            count += popped[state]
            state = links[state]
            if state == _NO_STATE:
                return 0
        return count

    def count(self, text: bytes) -> tuple[int, int, int]:
        """Count the words, tokens and unknown words in a text. An unknown word counts as one token."""
        n_words = n_pieces = n_unknown = 0
        for words in iter_word_batches(text):
            lengths = list(map(self._lengths.__getitem__, words))
            n_words += len(lengths)
            n_pieces += sum(lengths)
            n_unknown += lengths.count(0)
        return n_words, n_pieces + n_unknown, n_unknown

    def _insert(self, state: int, piece: str) -> int:
        for byte in piece.encode():
            if byte not in self._edges[state]:
                self._edges[state][byte] = len(self._edges)
                self._edges.append({})
            state = self._edges[state][byte]
        return state

    def _link(self, terminal_states: set[int]) -> None:
        for state in terminal_states:
            self._links[state], self._popped[state] = _INSIDE_WORD, 1
        # Traverse breadth-first, since a failure link never points to a deeper state.
        queue = deque([_INSIDE_WORD, _WORD_START])
        while queue:
            parent = queue.popleft()
            for byte, state in self._edges[parent].items():
                queue.append(state)
                if state in terminal_states:
                    continue
                link = self._links[parent]
                popped = self._popped[parent]
                while link != _NO_STATE and byte not in self._edges[link]:
                    link, popped = self._links[link], popped + self._popped[link]
                if link != _NO_STATE:
                    self._links[state], self._popped[state] = (
                        self._edges[link][byte],
                        popped,
                    )


def token_counts(
    spark: SparkSession, vocabulary: WordPieces, text: Column | str
) -> Column:
    """Return the struct ``(n_words, n_tokens, n_unknown)`` for a text column; see :func:`count_tokens`."""
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    return bytes_udf(
        spark, lambda data: broadcast_vocab.value.count(data), _COUNTS_TYPE
    )(text)


def count_tokens(
    docs: DataFrame, vocabulary: WordPieces, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, replacing columns with the same names.

    Words are delimited by ASCII whitespace and may be of any length. A word that can't be tokenized
    is unknown and counts as a single token. All counts are 0 for null or empty text. Rows are processed
    independently, so duplicates are preserved and empty input produces empty output.
    """
    counts = token_counts(docs.sparkSession, vocabulary, text)
    return docs.withColumns({field.name: counts[field.name] for field in _COUNTS_TYPE})
