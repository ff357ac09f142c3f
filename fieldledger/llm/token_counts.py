"""Token counts under a unigram vocabulary, computed once for every shared beginning of a word.

The most probable split of a word is found by forward scores: the best score of its first k characters comes
from those of shorter beginnings. Words that begin alike share those scores, so the distinct words of a batch
are put in a trie and the scores are worked out once a trie node, a whole depth at a time. The node where a
word ends holds its token count.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldledger.llm.bytebatch import read_texts
from fieldledger.llm.tokenizing import TOKENIZER_DIR

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
UNKNOWN = -30.0
MOST_WORDS = 500_000


def ranked_pieces(path: str | None = None) -> dict[str, float]:
    """The pieces of a sentencepiece file with log-probabilities that fall off with rank, as word counts do.

    The file orders its pieces by frequency but holds no probabilities.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ[TOKENIZER_DIR], VOCABULARY))
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scores = -np.log(np.arange(len(pieces)) + 2.0)
    scores -= np.log(np.exp(scores).sum())
    return dict(zip(pieces, scores.tolist(), strict=True))


class UnigramCounter:
    """Counts the tokens of words. A character in no piece counts as one token a UTF-8 byte."""

    def __init__(self, pieces: dict[str, float]):
        states, edges, scores = {"": 0}, {}, {0: -np.inf}
        for piece, score in pieces.items():
            for k in range(1, len(piece) + 1):
                state = states.setdefault(piece[:k], len(states))
                edges[states[piece[:k - 1]] << 21 | ord(piece[k - 1])] = state
                scores.setdefault(state, -np.inf)
            scores[state] = score
        self.keys = np.array(sorted(edges), np.int64)
        self.next = np.array([edges[k] for k in self.keys.tolist()], np.int64)
        self.scores = np.array([scores[k] for k in range(len(states))] + [-np.inf])
        self.longest = max(map(len, pieces), default=1)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}

    def _step(self, state: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The piece-trie state after one more character; -1 where no piece goes on."""
        key = state << 21 | char
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((state >= 0) & (self.keys[at] == key), self.next[at], -1)

    def count(self, words: list[str]) -> np.ndarray:
        """The tokens of each of some distinct words."""
        order = sorted(range(len(words)), key=words.__getitem__)
        text = "".join(WORD_START + words[i] for i in order)
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(words[i]) + 1 for i in order], np.int64)
        starts = np.cumsum(sizes) - sizes
        found = np.zeros(len(words), np.int64)
        # One row a live word: its node at the last depth. One row a node: scores and counts of its last
        # beginnings, and the states of pieces that began there.
        live, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        best = np.full((1, self.longest), -np.inf)
        best[0, 0] = 0
        tokens, states = np.zeros((1, self.longest), np.int64), np.full((1, self.longest), -1)
        states[0, 0] = 0
        depth = 0
        while len(live):
            char = chars[starts[live] + depth]
            fresh = np.ones(len(live), bool)
            fresh[1:] = (node[1:] != node[:-1]) | (char[1:] != char[:-1])
            above, own = node[fresh], char[fresh]
            node = np.cumsum(fresh) - 1
            state = states[above]
            alive = np.nonzero(state >= 0)
            state[alive] = self._step(state[alive], own[alive[0]])
            score = best[above] + self.scores[state]
            split = score.argmax(axis=1)
            row = np.arange(len(own))
            top, number = score[row, split], tokens[above][row, split] + 1
            unknown = best[above, 0] + UNKNOWN
            size = 1 + (own > 0x7F) + (own > 0x7FF) + (own > 0xFFFF)
            number = np.where(unknown > top, tokens[above, 0] + size, number)
            best = np.column_stack((np.maximum(top, unknown), best[above][:, :-1]))
            tokens = np.column_stack((number, tokens[above][:, :-1]))
            states = np.column_stack((np.zeros(len(own), np.int64), state[:, :-1]))
            depth += 1
            ended = sizes[live] == depth
            found[live[ended]] = number[node[ended]]
            live, node = live[~ended], node[~ended]
        result = np.empty(len(words), np.int64)
        result[order] = found
        return result

    def count_texts(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """(words, tokens) of each text, split at white space."""
        if len(self.known) > MOST_WORDS:
            self.clear()
        split = [(text or "").split() for text in texts]
        fresh = list({word for words in split for word in words} - self.known.keys())
        if fresh:
            self.known.update(zip(fresh, self.count(fresh).tolist(), strict=True))
        look = self.known.__getitem__
        return [(len(words), sum(map(look, words))) for words in split]


def count_tokens(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """(doc_id, n_words, n_tokens) of every row of (doc_id, text); a null text has none.

    Repeated rows each give a row. Other columns are left aside.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(shared.value)
        for batch in batches:
            for low in range(0, len(batch), 2000):
                part = batch.slice(low, 2000)
                counts = np.array(counter.count_texts(part.column(1).to_pylist()), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts[:, 0].copy()), pa.array(counts[:, 1].copy())],
                                                 names=["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counted, "doc_id long, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """The words and tokens of every text of the ``documents`` table."""
    return count_tokens(read_texts(spark, root, "documents", ["doc_id", "text"]), ranked_pieces())
