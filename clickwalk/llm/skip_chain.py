"""A skip-chain conditional random field for document-level token labelling (Sutton and McCallum, 2004).

In addition to the linear chain between adjacent tokens, a *skip edge* links every later mention of a name-like or
number-like token to its first mention, at any distance. All skip edges share one table of potentials. They create
cycles, so inference uses loopy belief propagation, vectorized over all tokens in a batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickwalk.llm.arrays import counts_to_offsets, runs, scramble

# (start, end, label), with offsets in code points. Label 0 marks tokens outside all spans.
Span = tuple[int, int, int]

# Character class flags. A token's flags are the bitwise OR of its characters' flags.
_LOWER, _UPPER, _DIGIT, _MARK = 1, 2, 4, 8
_CAPITALIZED_FLAG = 16
# Appended to every text so that features never cross into the next one.
_PADDING = "\n\0\0\0\0\n"
_SHAPE_WINDOWS = ((0, 0), (-1, 0), (0, 1), (-2, 0), (-1, 1), (0, 2))
# Each feature template is a conjunction of (token attribute, relative offset) pairs.
_FEATURES = (
    (("word", 0),),
    (("hint", 0),),
    (("role", 0), ("case", 0)),
    (("role", -1), ("is_joined", 0), ("role", 0), ("case", 0)),
    *((("word", offset), ("case", 0)) for offset in (-4, -3, -1, 1, 2)),
    (("word", -2), ("case", -1), ("case", 0)),
    (("word", -2), ("word", -1), ("case", 0)),
    (("word", -3), ("word", -2), ("case", -1), ("case", 0)),
    *(
        tuple(("shape", offset) for offset in range(first, last + 1))
        for first, last in _SHAPE_WINDOWS
    ),
)
# Minimum document frequency in the training set. Rarer feature values share the out-of-vocabulary weights.
_MIN_FEATURE_TEXTS = 8
# Skip edges are enabled once chain messages span a whole mention, or they would spread and reinforce partial evidence.
_ROUNDS, _CHAIN_ROUNDS = 6, 3
_BATCH_SIZE = 32
_LEARNING_RATE, _EDGE_LEARNING_RATE = 2.0, 1.0
# A weight stays 0 while its gradient sum is within this bound. Spurious weights would add up over repeated mentions.
_L1_PENALTY = 10.0


def _encode_characters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's lowercase code point and character class (0 for whitespace)."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    code_counts = np.bincount(codes)
    lowered = np.zeros(len(code_counts), np.uint32)
    classes = np.zeros(len(code_counts), np.uint8)
    for code in np.flatnonzero(code_counts):
        char = chr(code)
        lowered[code] = ord(char.lower()[0])
        if char.isalnum():
            classes[code] = (
                _DIGIT if char.isdigit() else _UPPER if char.isupper() else _LOWER
            )
        elif not char.isspace():
            classes[code] = _MARK
    classes = classes[codes]
    # Treat the hyphen in a hyphenated name as a letter.
    hyphens = np.flatnonzero(codes == ord("-"))
    classes[
        hyphens[
            np.isin(classes[hyphens - 1], (_LOWER, _UPPER))
            & (classes[hyphens + 1] == _UPPER)
        ]
    ] = _UPPER
    return lowered[codes], classes


class TokenGraph:
    """A batch of texts as one token sequence with skip edges. A token is an alphanumeric run or a punctuation mark.

    ``hints`` are spans known in advance, which the model uses as a feature.
    """

    def __init__(self, texts: Sequence[str], hints: Sequence[Sequence[Span]]) -> None:
        lowered, classes = _encode_characters(
            "".join(text + _PADDING for text in texts)
        )
        in_word = (classes & (_LOWER | _UPPER | _DIGIT)) > 0
        is_continuation = in_word & np.roll(in_word, 1)
        self.starts = np.flatnonzero((classes > 0) & ~is_continuation)
        self.ends = np.flatnonzero((classes > 0) & ~np.roll(is_continuation, -1)) + 1
        self.origins = counts_to_offsets(
            np.array([len(text) + len(_PADDING) for text in texts])
        )
        self.openers = np.searchsorted(self.starts, self.origins[:-1])
        self.text_of = np.repeat(
            np.arange(len(texts)), np.diff(self.openers, append=len(self.starts))
        )

        lengths = self.ends - self.starts
        token_offsets = counts_to_offsets(lengths)[:-1]
        chars = lowered[classes > 0]
        char_positions = np.arange(len(chars)) - np.repeat(token_offsets, lengths)
        hash_terms = chars * scramble(np.arange(lengths.max()))[char_positions]
        word = np.add.reduceat(hash_terms, token_offsets)
        case = np.bitwise_or.reduceat(classes, self.starts)
        case[(case == _LOWER | _UPPER) & (classes[self.starts] == _UPPER)] = (
            _CAPITALIZED_FLAG
        )
        self.is_mark = case == _MARK
        has_digit = (case & _DIGIT) > 0

        # Mentions match if they differ only in case or a trailing s, as in Miller, MILLER and Millers.
        trailing_s = np.where(
            lowered[self.ends - 1] == ord("s"),
            hash_terms[token_offsets + lengths - 1],
            0,
        )
        stem = word - trailing_s + scramble(self.text_of)
        is_candidate = np.where(
            has_digit, lengths >= 4, (classes[self.starts] == _UPPER) & (lengths >= 3)
        )
        # Consecutive duplicate words add no evidence, and their short cycles would be self-reinforcing.
        word_indices = np.flatnonzero(~self.is_mark)
        is_duplicate = np.zeros(len(stem), bool)
        duplicates = np.flatnonzero(stem[word_indices[1:]] == stem[word_indices[:-1]])
        is_duplicate[word_indices[duplicates]] = is_duplicate[
            word_indices[duplicates + 1]
        ] = True
        mentions = np.flatnonzero(is_candidate & ~is_duplicate)
        self._link(mentions, stem[mentions])

        capped_length = np.where(
            has_digit, np.minimum(lengths, 20), np.minimum(lengths, 3)
        )
        detail = np.where(self.is_mark, lowered[self.starts], capped_length)
        gap = (classes[self.starts - 1] == 0).astype(np.int64) + (
            lowered[self.starts - 1] == ord("\n")
        )
        attributes = {
            "word": word,
            "case": case,
            "shape": detail << 7 | gap << 5 | case,
            "hint": self.labels(hints),
        }
        role = is_duplicate.astype(np.int8)
        role[self.firsts], role[self.repeats] = 2, 3
        # Tokens with no space between them, and consecutive capitalized words or numbers, use separate chain potentials.
        initial = classes[self.starts] & (_UPPER | _DIGIT)
        is_joined = (gap == 0) | (gap == 1) & (initial > 0) & (
            initial == np.roll(initial, 1)
        )
        is_joined &= ~self.is_mark | (np.roll(gap, -1) == 0)
        self.joints = np.flatnonzero(is_joined[1:])
        attributes |= {"role": role, "is_joined": is_joined}
        self._attributes = {
            name: scramble(values) for name, values in attributes.items()
        }

    def _link(self, mentions: np.ndarray, keys: np.ndarray) -> None:
        """Build skip edges: store each repeated key's first mention, its fan-out, and the repeats in matching order."""
        order = np.argsort(keys, kind="stable")
        group_starts, sizes = runs(keys[order])
        self.firsts, self.fan = (
            mentions[order][group_starts[sizes > 1]],
            sizes[sizes > 1] - 1,
        )
        self.repeats = np.delete(mentions[order], group_starts)

    def features(self) -> Iterator[np.ndarray]:
        """Yield one array of per-token hashed values for each feature template."""
        for feature in _FEATURES:
            parts = (
                np.roll(self._attributes[name], -offset) for name, offset in feature
            )
            yield reduce(lambda acc, part: acc * np.uint64(1_000_003) + part, parts)

    def labels(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to token labels. Tokens that overlap no span get label 0."""
        labels = np.zeros(len(self.starts), np.int64)
        for offset, text_spans in zip(self.origins, spans, strict=False):
            for start, end, label in text_spans:
                labels[
                    self.ends.searchsorted(
                        offset + start, "right"
                    ) : self.starts.searchsorted(offset + end)
                ] = label
        return labels

    def spans(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert runs of tokens with the same nonzero label to per-text spans, skipping punctuation-only runs."""
        labels = np.where(
            self.starts < self.origins[self.text_of + 1] - len(_PADDING), labels, 0
        )
        result: list[list[Span]] = [[] for _ in self.openers]
        run_starts, run_lengths = runs(labels)
        is_span = (labels[run_starts] > 0) & ~np.logical_and.reduceat(
            self.is_mark, run_starts
        )
        for first, last in zip(
            run_starts[is_span], (run_starts + run_lengths - 1)[is_span], strict=True
        ):
            text_id = self.text_of[first]
            offset = self.origins[text_id]
            result[text_id].append(
                (
                    int(self.starts[first] - offset),
                    int(self.ends[last] - offset),
                    int(labels[first]),
                )
            )
        return result


def _normalize(weights: np.ndarray) -> np.ndarray:
    weights /= weights.sum(axis=0)
    return weights


def _softmax(scores: np.ndarray) -> np.ndarray:
    # Clamp the exponent so that products avoid subnormal floats, which are many times slower.
    return _normalize(np.exp(np.maximum(scores - scores.max(axis=0), -40)))


@dataclass(frozen=True)
class Beliefs:
    """Label distributions, one per column, for each token and for each edge's endpoints excluding that edge."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


def run_belief_propagation(
    graph: TokenGraph,
    scores: np.ndarray,
    chain: np.ndarray,
    skip: np.ndarray,
    rounds: int = _ROUNDS,
) -> Beliefs:
    """Run loopy belief propagation on the log potentials of tokens, unjoined and joined chain edges, and skip edges.

    The number of rounds is fixed so that a text's labels never depend on the other texts in its batch.
    """
    (unjoined, joined), skip = np.exp(chain), np.exp(skip)
    firsts = graph.firsts
    repeats = graph.repeats
    joints = graph.joints
    local = _softmax(scores)
    forward = np.ones_like(scores)
    backward = np.ones_like(scores)
    # A first mention may have thousands of edges, so their messages are summed in log space.
    first_scores = scores.take(firsts, 1)
    repeat_scores = scores.take(repeats, 1)
    edge_offsets = counts_to_offsets(graph.fan)[:-1]

    def get_chain_log_messages(tokens: np.ndarray) -> np.ndarray:
        return np.log(forward.take(tokens, 1) * backward.take(tokens, 1))

    for iteration in range(1, rounds + 1):
        left = _normalize(local * forward)[:, :-1]
        right = _normalize(local * backward)[:, 1:]
        forward[:, 1:], backward[:, :-1] = unjoined.T @ left, unjoined @ right
        forward[:, joints + 1], backward[:, joints] = (
            joined.T @ left[:, joints],
            joined @ right[:, joints],
        )
        forward[:, graph.openers] = backward[:, graph.openers - 1] = 1
        if iteration < _CHAIN_ROUNDS:
            continue
        repeat_beliefs = _softmax(repeat_scores + get_chain_log_messages(repeats))
        skip_messages = np.log(skip @ repeat_beliefs)
        total_scores = first_scores + np.add.reduceat(
            skip_messages - skip_messages[0], edge_offsets, axis=1
        )
        first_beliefs = _softmax(
            np.repeat(total_scores + get_chain_log_messages(firsts), graph.fan, axis=1)
            - skip_messages
        )
        local[:, firsts], local[:, repeats] = _softmax(total_scores), _softmax(
            repeat_scores + np.log(skip.T @ first_beliefs)
        )
    return Beliefs(
        _normalize(local * forward * backward),
        (left, right),
        (first_beliefs, repeat_beliefs),
    )


def _compute_edge_gradient(
    potentials: np.ndarray, beliefs: Sequence[np.ndarray], labels: Sequence[np.ndarray]
) -> np.ndarray:
    """Return observed minus expected label-pair counts for a set of edges, given the beliefs at their endpoints."""
    (left, right), factors, size = beliefs, np.exp(potentials), len(potentials)
    expected = factors * ((left / (left * (factors @ right)).sum(axis=0)) @ right.T)
    return (
        np.bincount(labels[0] * size + labels[1], minlength=size * size).reshape(
            size, size
        )
        - expected
    )


@dataclass(frozen=True)
class SkipChainModel:
    """A skip-chain CRF with a vocabulary per feature, label weights per feature value, and edge log potentials."""

    vocabularies: list[pa.Array]
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def _rows(self, graph: TokenGraph) -> Iterator[np.ndarray]:
        row_offset = 0
        for vocabulary, values in zip(self.vocabularies, graph.features(), strict=True):
            yield pc.index_in(values, vocabulary).fill_null(
                len(vocabulary)
            ).to_numpy() + row_offset
            row_offset += len(vocabulary) + 1

    def _beliefs(self, graph: TokenGraph, rows: Iterator[np.ndarray]) -> Beliefs:
        scores = np.zeros((len(graph.starts), len(self.skip)), np.float32)
        for feature_rows in rows:
            scores += self.weights.take(feature_rows, axis=0)
        return run_belief_propagation(
            graph, np.ascontiguousarray(scores.T), self.chain, self.skip
        )

    def predict(self, graph: TokenGraph, confidence: float = 0.7) -> np.ndarray:
        """Return each token's most probable label, or 0 if its probability of being in a span is below ``confidence``."""
        beliefs = self._beliefs(graph, self._rows(graph)).tokens
        labels = np.zeros(len(graph.starts), np.int64)
        span_tokens = np.flatnonzero(1 - beliefs[0] >= confidence)
        labels[span_tokens] = beliefs[:, span_tokens].argmax(axis=0)
        return labels

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Span], Sequence[Span]]],
        n_labels: int,
        epochs: int,
    ) -> SkipChainModel:
        """Fit on (text, hints, true spans) examples by maximum likelihood, approximating marginals with beliefs.

        Uses AdaGrad with dual averaging (Duchi et al., 2011), which keeps the weights sparse.
        The returned parameters are averaged over all steps, with later steps weighted more heavily.
        """
        batches = []
        for start in range(0, len(examples), _BATCH_SIZE):
            texts, hints, spans = zip(
                *examples[start : start + _BATCH_SIZE], strict=True
            )
            graph = TokenGraph(texts, hints)
            batches.append((graph, graph.labels(spans)))
        vocabularies = _build_feature_vocabularies([graph for graph, _ in batches])
        n_rows = sum(len(vocabulary) + 1 for vocabulary in vocabularies)
        params = [
            np.zeros((*shape, n_labels), np.float32)
            for shape in ([n_rows], [2, n_labels], [n_labels])
        ]
        model = cls(vocabularies, *params)
        state = [(np.zeros_like(param), np.ones_like(param)) for param in params]
        rates = (_LEARNING_RATE, _EDGE_LEARNING_RATE, _EDGE_LEARNING_RATE)
        batches = [
            (graph, labels, np.array(list(model._rows(graph))))
            for graph, labels in batches
        ] * epochs
        averages = [np.zeros_like(param) for param in params]
        for step, (graph, labels, rows) in enumerate(batches):
            gradients = model._gradients(graph, labels, rows)
            for param, (grad_sum, grad_sq_sum), rate, gradient in zip(
                params, state, rates, gradients, strict=True
            ):
                grad_sum += gradient
                grad_sq_sum += gradient**2
                param[:] = (
                    rate
                    * (grad_sum - grad_sum.clip(-_L1_PENALTY, _L1_PENALTY))
                    / np.sqrt(grad_sq_sum)
                )
            for average, param in zip(averages, params, strict=True):
                average += (param - average) * 4 / (step + 4)
        return cls(vocabularies, *averages)

    def _gradients(
        self, graph: TokenGraph, labels: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        beliefs = self._beliefs(graph, iter(rows))
        errors = (np.arange(len(self.skip))[:, None] == labels) - beliefs.tokens
        weight_grads = [
            np.bincount(rows.ravel(), np.tile(error, len(rows)), len(self.weights))
            for error in errors
        ]
        unjoined = np.setdiff1d(
            np.flatnonzero(graph.text_of[:-1] == graph.text_of[1:]),
            graph.joints,
            assume_unique=True,
        )
        chain_grads = [
            _compute_edge_gradient(
                potentials,
                [end[:, edges] for end in beliefs.chain_ends],
                (labels[edges], labels[edges + 1]),
            )
            for potentials, edges in zip(
                self.chain, (unjoined, graph.joints), strict=True
            )
        ]
        skip_labels = np.repeat(labels[graph.firsts], graph.fan), labels[graph.repeats]
        return (
            np.transpose(weight_grads),
            np.array(chain_grads),
            _compute_edge_gradient(self.skip, beliefs.skip_ends, skip_labels),
        )


def _build_feature_vocabularies(graphs: Sequence[TokenGraph]) -> list[pa.Array]:
    """Build each feature's vocabulary from the values that occur in at least ``_MIN_FEATURE_TEXTS`` texts."""
    text_ids = np.concatenate(
        [
            graph.text_of + batch_index * _BATCH_SIZE
            for batch_index, graph in enumerate(graphs)
        ]
    )
    vocabularies = []
    for values in zip(*(graph.features() for graph in graphs), strict=True):
        occurrences = pa.table({"value": np.concatenate(values), "text": text_ids})
        doc_frequencies = occurrences.group_by("value", use_threads=False).aggregate(
            [("text", "count_distinct")]
        )
        frequent = doc_frequencies.filter(
            pc.field("text_count_distinct") >= _MIN_FEATURE_TEXTS
        )
        vocabularies.append(frequent["value"].combine_chunks())
    return vocabularies
