"""Toxicity scoring with support vector machines (SVMs) on subsequence string kernels.

Labels mark a sentence as toxic without identifying the toxic span, so each sentence is treated as a bag of instances
(Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002): every instance in a clean sentence
must score low, and one instance in a toxic sentence, its *witness*, must score high. The word classifier uses words as
instances and compares their characters. The phrase classifier trains on the toxic texts that the word classifier
misses. Its instances are sliding word windows, so it detects insults made of individually harmless words. See
:mod:`clickwalk.llm.string_kernels` for both kernels.

The classifiers are fitted on a bounded sample of the labelled texts. The corpus is then scored in one pass, without a
shuffle, and each text gets the maximum score of its sentences.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwalk.llm.arrays import (
    WordCache,
    byte_view,
    hash_words,
    counts_to_offsets,
    split_words,
    chunk_texts,
)
from clickwalk.llm.frames import draw, share
from clickwalk.llm.string_kernels import (
    NO_MATCH_MARGIN,
    KernelSVM,
    PhraseKernel,
    SubsequenceKernel,
)

# Documents scoring at or above this threshold are rejected.
TOXICITY_THRESHOLD = 0.7

_BATCH_BYTES = 4 << 20
# Chunk size for tokenization, which needs about ten times the input size in memory.
_READING_BYTES = 1 << 20
_HASHES_AT_ONCE = 1 << 16
# Longer words are split into chunks with 50% overlap.
_MAX_WORD_LENGTH = 40
_SENTENCE_END = r"[.!?]+\s+|\n"
# Margin of a clean sentence, also used for sentences with no words.
_CLEAN_MARGIN = NO_MATCH_MARGIN
_STEM_LENGTHS = (4, 5, 6, 7, _MAX_WORD_LENGTH)
# Assumed fraction of texts containing an insult that are mislabelled as clean.
_LABEL_NOISE = 0.02
# A word whose texts are clean at the _BAD_COMPANY rate is treated as merely co-occurring with insults, provided that
# this hypothesis beats the insult hypothesis by a log-likelihood ratio of more than _DECISIVE nats.
_BAD_COMPANY, _DECISIVE = 0.2, 5.0
# Texts of up to this many words can be similar without being duplicates.
_SENTENCE_WORDS = 24
_NEWTON_STEPS = 25
# Placeholder hash for an arbitrary word inserted into a phrase.
_STRAY_WORD = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for both SVMs. Training uses every witness in the sample and rescores every word on each refit.

    Attributes:
        landmarks: Rank of each kernel approximation.
        cost: Penalty for margin violations.
        refits: Number of training rounds, each reselecting witnesses from the latest margins.
        hard_examples: Number of hard negatives (highest-scoring clean instances) added on each refit.
        misspellings: Number of misspellings of the most frequent witnesses to generate for data augmentation.
    """

    letters: SubsequenceKernel = SubsequenceKernel()
    phrases: PhraseKernel = PhraseKernel()
    landmarks: int = 512
    cost: float = 10.0
    refits: int = 4
    hard_examples: int = 1000
    misspellings: int = 1000


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on whitespace and merge s p a c e d letters. Return the tokens and the token count per text."""
    tokens, counts = split_words(texts)
    is_single_char = pc.utf8_length(tokens).to_numpy() == 1
    text_offsets = counts_to_offsets(counts)
    merge_mask = np.zeros(len(tokens) + 1, bool)
    merge_mask[1:-1] = is_single_char[:-1] & is_single_char[1:]
    merge_mask[text_offsets] = False
    merge_mask &= np.roll(merge_mask, 1) | np.roll(merge_mask, -1)
    data, offsets = byte_view(tokens)
    offsets = offsets[~merge_mask].astype(np.int32)
    merged_tokens = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return merged_tokens, counts - np.diff(
        np.searchsorted(np.flatnonzero(merge_mask), text_offsets)
    )


def _extract_word_variants(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return each token's lowercase variants (its letter sequences and their concatenation) and their count."""
    separated = pc.ascii_trim_whitespace(
        pc.replace_substring_regex(pc.utf8_lower(tokens), r"[^\pL\pM]+", " ")
    )
    concatenated = pc.if_else(
        pc.match_substring(separated, " "), pc.replace_substring(separated, " ", ""), ""
    )
    variants = pc.binary_join_element_wise(separated, concatenated, " ")
    half_chunk_regex = f"[^ ]{{{_MAX_WORD_LENGTH // 2}}}"
    with_overlaps = pc.replace_substring_regex(
        variants, f"{half_chunk_regex}({half_chunk_regex}[^ ]+)", r"\0 \1"
    )
    return split_words(
        pc.replace_substring_regex(with_overlaps, half_chunk_regex * 2, r"\0 ")
    )


def _max_margin_per_group(margins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the maximum margin of each consecutive group of size ``counts``, floored at ``_CLEAN_MARGIN``."""
    result = np.full(len(counts), _CLEAN_MARGIN)
    result[counts > 0] = np.maximum.reduceat(
        margins, counts_to_offsets(counts)[:-1][counts > 0]
    )
    return np.maximum(result, _CLEAN_MARGIN)


@dataclass(frozen=True)
class _TokenizedTexts:
    """Texts in columnar form, with one entry per word occurrence in text order. ``word`` indexes ``vocabulary``."""

    vocabulary: pa.Array
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        chunks = [
            cls._at_once(texts[chunk]) for chunk in chunk_texts(texts, _READING_BYTES)
        ] or [cls._at_once(texts)]
        words = pa.concat_arrays(
            [chunk.vocabulary for chunk in chunks]
        ).dictionary_encode()
        columns = np.empty((3, sum(len(chunk.word) for chunk in chunks)), np.int32)
        offsets = np.zeros((3, 1), np.int32)
        for chunk, start in zip(
            chunks,
            counts_to_offsets([len(chunk.word) for chunk in chunks]),
            strict=False,
        ):
            columns[:, start : start + len(chunk.word)] = offsets + [
                chunk.word,
                chunk.sentence,
                chunk.text,
            ]
            offsets[:, 0] += [
                len(chunk.vocabulary),
                chunk.sentence.max(initial=0) + 1,
                chunk.n_texts,
            ]
        columns[0] = words.indices.to_numpy()[columns[0]]
        return cls(words.dictionary, *columns, len(texts))

    @classmethod
    def _at_once(cls, texts: pa.Array) -> _TokenizedTexts:
        sentences = pc.split_pattern_regex(texts, _SENTENCE_END)
        tokens, token_counts = _tokenize(sentences.flatten())
        tokens = tokens.dictionary_encode()
        words, word_counts = _extract_word_variants(tokens.dictionary)
        words = words.dictionary_encode()
        variants = pa.ListArray.from_arrays(
            counts_to_offsets(word_counts), words.indices
        ).take(tokens.indices)
        sentence_lengths = np.diff(
            variants.offsets.to_numpy()[counts_to_offsets(token_counts)]
        )
        sentence_ids = np.repeat(
            np.arange(len(sentence_lengths), dtype=np.int32), sentence_lengths
        )
        text_ids = (
            pc.list_parent_indices(sentences).to_numpy().astype(np.int32)[sentence_ids]
        )
        return cls(
            words.dictionary,
            variants.flatten().to_numpy(),
            sentence_ids,
            text_ids,
            len(texts),
        )

    def hashed(self) -> np.ndarray:
        """Return the word hash of each entry."""
        return hash_words(self.vocabulary)[self.word]

    def worst(
        self, margins: np.ndarray, entries: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the maximum margin per text, given margins for all entries or for a subset in ascending order."""
        return _max_margin_per_group(
            margins, np.bincount(self.text[entries], minlength=self.n_texts)
        )

    def runs_of_words(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram of ``length`` words ending at each entry."""
        word_hashes = hash_words(self.vocabulary)
        hashes = np.zeros(len(self.word), np.uint64)
        for start in range(0, len(hashes), _HASHES_AT_ONCE):
            entries = np.arange(start, min(start + _HASHES_AT_ONCE, len(hashes)))
            for lag in range(length):
                hashes[entries] += word_hashes[
                    self.word.take(entries - lag, mode="wrap")
                ] * np.uint64(3**lag)
        return hashes

    def original_texts(self) -> np.ndarray:
        """Return a mask of the texts that are not near-duplicates of earlier ones, based on word trigram overlap."""
        trigrams = self.runs_of_words(3)
        text_ids = self.text[np.argsort(trigrams, kind="stable")]
        trigrams.sort()
        duplicate_counts = np.bincount(
            text_ids[1:][trigrams[1:] == trigrams[:-1]], minlength=self.n_texts
        )
        return 2 * duplicate_counts <= np.bincount(self.text, minlength=self.n_texts)

    def witnesses(self, entries: np.ndarray, margins: np.ndarray) -> np.ndarray:
        """From ``entries`` of toxic texts, select the top-scoring one per text, and per sentence if its margin > 0."""
        order = np.argsort(-margins, kind="stable")
        top_per_sentence, top_per_text = (
            order[np.unique(bag_ids[entries[order]], return_index=True)[1]]
            for bag_ids in (self.sentence, self.text)
        )
        return entries[
            np.append(top_per_sentence[margins[top_per_sentence] > 0], top_per_text)
        ]


@dataclass(frozen=True)
class _PhraseClassifier:
    """An SVM over word windows. Windows not ending in one of the witness ``endings`` are treated as clean."""

    machine: KernelSVM
    endings: np.ndarray

    def text_margins(self, tokenized: _TokenizedTexts) -> np.ndarray:
        words = tokenized.hashed()
        ends = np.flatnonzero(np.isin(words, self.endings))
        return tokenized.worst(
            self.machine.margins(
                self.machine.kernel.windows(words, tokenized.sentence, ends)
            ),
            ends,
        )


class ToxicityModel:
    """Scores texts from 0 to 1 by applying a logistic function to their maximum sentence margin."""

    def __init__(
        self,
        word_svm: KernelSVM,
        phrase_model: _PhraseClassifier | None,
        platt_coeffs: np.ndarray,
    ) -> None:
        self._words = word_svm
        self._phrases = phrase_model
        self._curve = platt_coeffs
        self._token_margins = WordCache(self._margins, max_bytes=32 << 20)

    def _margins(self, tokens: pa.Array) -> pa.Array:
        words, counts = _extract_word_variants(tokens)
        return pa.array(_max_margin_per_group(self._words.margins(words), counts))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tokens, counts = _tokenize(texts)
        margins = _max_margin_per_group(self._token_margins(tokens).to_numpy(), counts)
        if self._phrases:
            margins = np.maximum(
                margins, self._phrases.text_margins(_TokenizedTexts.of(texts))
            )
        return _sigmoid(np.polyval(self._curve, margins))


def _deduplicate_pairs(
    text: np.ndarray, part: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.stack([part, text], axis=1, dtype="<i4").view("<i8").ravel()
    packed.sort()
    is_first = np.ones(len(packed), bool)
    is_first[1:] = packed[1:] != packed[:-1]
    unpacked = packed[is_first].view("<i4")
    return unpacked[1::2], unpacked[::2]


def _compute_log_odds(
    part: np.ndarray, is_toxic: np.ndarray, base_rate: float, parts: int
) -> np.ndarray:
    """Return each term's log odds of being an insult versus chance, given the labels of the texts containing it."""
    toxic_counts, clean_counts = (
        np.bincount(part[is_toxic == label], minlength=parts) for label in (True, False)
    )
    p_toxic_given_insult = 1 - _LABEL_NOISE * (1 - base_rate)
    vs_chance, vs_cooccurrence = (
        toxic_counts * np.log(p_toxic_given_insult / p)
        + clean_counts * np.log((1 - p_toxic_given_insult) / (1 - p))
        for p in (base_rate, 1 - _BAD_COMPANY)
    )
    return np.where(
        vs_cooccurrence < -_DECISIVE, np.minimum(vs_cooccurrence, vs_chance), vs_chance
    )


def _estimate_word_margins(
    sample: _TokenizedTexts, is_toxic: np.ndarray, is_original: np.ndarray
) -> np.ndarray:
    """Estimate each word's initial margin from its prefixes. It is positive only if the evidence exceeds chance."""
    entry_mask = is_original[sample.text]
    text_ids, word_ids = _deduplicate_pairs(
        sample.text[entry_mask], sample.word[entry_mask]
    )
    base_rate = (np.count_nonzero(is_toxic[text_ids]) + 1) / (len(text_ids) + 2)
    best_log_odds = np.full(len(sample.vocabulary), -np.inf)
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(sample.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        pa.default_memory_pool().release_unused()
        pair_text_ids, pair_stem_ids = _deduplicate_pairs(text_ids, stem_ids[word_ids])
        log_odds = _compute_log_odds(
            pair_stem_ids, is_toxic[pair_text_ids], base_rate, len(stem_ids)
        )[stem_ids]
        # A longer stem with negative log odds overrides the shorter stems.
        best_log_odds = np.where(
            log_odds < 0, log_odds, np.maximum(best_log_odds, log_odds)
        )
    return best_log_odds - np.log(len(sample.vocabulary) + 1)


def _index_candidate_hashes(hashes: np.ndarray, is_candidate: np.ndarray) -> np.ndarray:
    """Map each hash to its index among the distinct candidate hashes, or -1 if there is no match."""
    candidates = np.unique(hashes[is_candidate])
    indices = np.empty(len(hashes), np.int32)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        batch = slice(start, start + _HASHES_AT_ONCE)
        left, right = (
            candidates.searchsorted(hashes[batch], side) for side in ("left", "right")
        )
        indices[batch] = np.where(left < right, left, -1)
    return indices


def _estimate_phrase_margins(
    sample: _TokenizedTexts,
    is_toxic: np.ndarray,
    counted: np.ndarray,
    kernel: PhraseKernel,
) -> np.ndarray:
    """Estimate the initial margin of the window at each entry of the toxic texts from its trailing n-grams."""
    toxic_mask = is_toxic[sample.text]
    counted_mask = counted[sample.text]
    base_rate = (np.count_nonzero(toxic_mask & counted_mask) + 1) / (
        np.count_nonzero(counted_mask) + 2
    )
    best_log_odds = np.full(np.count_nonzero(toxic_mask), -np.inf)
    for length in kernel.lengths:
        ngrams = _index_candidate_hashes(sample.runs_of_words(length), toxic_mask)
        ngrams[sample.sentence != np.roll(sample.sentence, length - 1)] = -1
        text_ids, ngram_ids = _deduplicate_pairs(
            *(ids[counted_mask & (ngrams >= 0)] for ids in (sample.text, ngrams))
        )
        log_odds = _compute_log_odds(
            ngram_ids, is_toxic[text_ids], base_rate, ngrams.max(initial=0) + 2
        )
        best_log_odds = np.maximum(best_log_odds, log_odds[ngrams[toxic_mask]])
    return (
        best_log_odds - np.log(len(kernel.lengths) * len(sample.word) + 1) - _DECISIVE
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _generate_misspellings(words: pa.Array, count: int) -> pa.Array:
    """Return the first ``count`` misspellings made by deleting, doubling or inserting before each inner letter."""
    variants = (
        word[:pos] + replacement + word[pos + 1 :]
        for word in words.to_pylist()
        for pos in range(1, len(word) - 1)
        for replacement in ("", 2 * word[pos], f"_{word[pos]}")
    )
    return pa.array(islice(variants, count), pa.string())


def _sort_distinct_by_frequency(items: np.ndarray) -> np.ndarray:
    distinct, counts = np.unique(items, axis=0, return_counts=True)
    return distinct[np.argsort(-counts, kind="stable")]


def _fit_platt_scaling(margins: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds (Platt scaling), with balanced class weights."""
    class_counts = np.bincount(is_toxic, minlength=2)
    targets = np.where(is_toxic, len(margins) + 1, 1) / (len(margins) + 2)
    weights = 1 / class_counts[is_toxic.astype(int)]
    features = np.column_stack([margins, np.ones(len(margins))])
    coeffs = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coeffs)
        hessian = features.T @ (
            features * (weights * probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        coeffs += np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
    return coeffs


def _fit_word_classifier(
    sample: _TokenizedTexts,
    is_toxic: np.ndarray,
    margins: np.ndarray,
    training: TrainingConfig,
) -> tuple[KernelSVM, np.ndarray, np.ndarray]:
    """Fit the word SVM from initial ``margins``. Return it with its margins for the vocabulary and misspelt insults."""
    words = sample.vocabulary
    min_margin = -np.log(len(sample.vocabulary) + 1) / 2
    is_clean = (
        np.bincount(sample.word[~is_toxic[sample.text]], minlength=len(words)) > 0
    ) & (margins <= 0)
    clean_ids = np.flatnonzero(is_clean)
    negative_ids = np.random.default_rng(0).permutation(clean_ids)[
        : training.hard_examples
    ]
    for _ in range(training.refits):
        entries = np.flatnonzero(
            is_toxic[sample.text] & (~is_clean & (margins > min_margin))[sample.word]
        )
        entries = sample.witnesses(entries, margins[sample.word[entries]])
        witnesses = words.take(_sort_distinct_by_frequency(sample.word[entries]))
        misspellings = _generate_misspellings(witnesses, training.misspellings)
        misspellings = misspellings.filter(
            pc.invert(pc.is_in(misspellings, words.filter(is_clean)))
        )
        landmarks = pa.concat_arrays(
            [witnesses[: training.landmarks * 2 // 3], words.take(negative_ids)]
        )
        examples = pa.concat_arrays([witnesses, misspellings, words.take(negative_ids)])
        labels = np.repeat(
            [1.0, -1.0], [len(examples) - len(negative_ids), len(negative_ids)]
        )
        svm = KernelSVM.fit(
            training.letters,
            examples,
            labels,
            landmarks[: training.landmarks],
            training.cost,
        )

        margins = svm.margins(words)
        min_margin = _CLEAN_MARGIN / 2
        hard_negative_ids = clean_ids[
            np.argsort(-margins[clean_ids], kind="stable")[: training.hard_examples]
        ]
        negative_ids = np.append(
            hard_negative_ids, np.setdiff1d(negative_ids, hard_negative_ids)
        )
    return svm, margins, svm.margins(misspellings)


def _fit_phrase_classifier(
    sample: _TokenizedTexts,
    is_toxic: np.ndarray,
    is_missed: np.ndarray,
    is_original: np.ndarray,
    training: TrainingConfig,
) -> _PhraseClassifier | None:
    """Fit the phrase SVM on toxic texts the word SVM missed, or return None if they share no significant phrases."""
    kernel = training.phrases
    entries = np.flatnonzero(is_missed[sample.text])
    is_short = np.bincount(sample.text, minlength=sample.n_texts) <= _SENTENCE_WORDS
    margins = _estimate_phrase_margins(
        sample, is_missed, (is_original | is_short) & (is_missed | ~is_toxic), kernel
    )
    if not (margins > 0).any():
        return None
    entries = entries[margins > 0]
    margins = margins[margins > 0]
    words = sample.hashed()
    endings = np.unique(words[entries])
    candidates = kernel.windows(words, sample.sentence, entries)
    clean_entries = np.flatnonzero(~is_toxic[sample.text] & np.isin(words, endings))
    clean_windows = _sort_distinct_by_frequency(
        kernel.windows(words, sample.sentence, clean_entries)
    )
    negative_ids = np.arange(min(len(clean_windows), training.hard_examples))
    for _ in range(training.refits):
        witnesses = kernel.windows(
            words, sample.sentence, sample.witnesses(entries, margins)
        )
        # Mask out the incidental leading context, since the phrases alone make the best landmarks.
        phrases = _sort_distinct_by_frequency(
            witnesses * (np.arange(kernel.width) >= kernel.max_gaps)
        )
        gap_positions = range(kernel.max_gaps + 1, kernel.width)
        gapped = (
            np.insert(phrases, pos, _STRAY_WORD, axis=1)[:, 1:] for pos in gap_positions
        )
        landmarks = np.concatenate(
            [phrases[: training.landmarks * 2 // 3], clean_windows[negative_ids]]
        )
        examples = np.concatenate(
            [
                _sort_distinct_by_frequency(witnesses),
                phrases,
                *gapped,
                clean_windows[negative_ids],
            ]
        )
        labels = np.repeat(
            [1.0, -1.0], [len(examples) - len(negative_ids), len(negative_ids)]
        )
        svm = KernelSVM.fit(
            kernel, examples, labels, landmarks[: training.landmarks], training.cost
        )

        margins = svm.margins(candidates)
        hard_negative_ids = np.argsort(-svm.margins(clean_windows), kind="stable")[
            : training.hard_examples
        ]
        negative_ids = np.append(
            hard_negative_ids, np.setdiff1d(negative_ids, hard_negative_ids)
        )
    return _PhraseClassifier(svm, endings)


def fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, training: TrainingConfig
) -> ToxicityModel:
    """Train on labelled sentences, or on longer texts whose sentence labels are inferred during training."""
    sample = _TokenizedTexts.of(texts)
    # Arrow's memory pool would otherwise retain the tokenization buffers, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    is_original = sample.original_texts()
    word_svm, word_margins, typo_margins = _fit_word_classifier(
        sample,
        is_toxic,
        _estimate_word_margins(sample, is_toxic, is_original),
        training,
    )
    margins = sample.worst(word_margins[sample.word])
    if phrase_model := _fit_phrase_classifier(
        sample, is_toxic, is_toxic & (margins <= 0), is_original, training
    ):
        margins = np.maximum(margins, phrase_model.text_margins(sample))
    # Add the misspelt insults as positive examples so that calibration scores them as toxic.
    platt_coeffs = _fit_platt_scaling(
        np.append(margins, typo_margins),
        np.append(is_toxic, np.ones(len(typo_margins), bool)),
    )
    return ToxicityModel(word_svm, phrase_model, platt_coeffs)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> pa.Table:
    """Sample whole labelled texts in deterministic hash order, up to ``max_texts`` and ``max_bytes`` per class."""
    is_toxic = F.max(F.col("toxic").cast("int")) > 0
    labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(is_toxic.alias("toxic"))
    )
    clean_df, toxic_df = (
        draw(labels.where(F.col("toxic") == label), "doc_id", max_texts)
        for label in (False, True)
    )
    class_window = Window.partitionBy("toxic").orderBy("turn")
    return (
        docs.select("doc_id", "text")
        .where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(clean_df.union(toxic_df)), "doc_id")
        .groupBy("toxic", F.xxhash64("doc_id").alias("turn"))
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(class_window))
        .where(F.col("bytes") <= max_bytes)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("turn", "ascending")])
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 5000,
    max_bytes: int = 12 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on the sentences or longer texts in ``docs`` that have ``labels`` (``doc_id``, ``toxic``).

    Rows with a null id, text or label are dropped, and an id with conflicting labels counts as toxic.
    Rows are deduplicated and other columns are ignored. With no toxic examples every score is at most
    0.5, and with no examples at all it is 0.5.

    Args:
        max_texts: Maximum number of training texts per class. Only their ids are broadcast.
        max_bytes: Maximum total size of the training texts per class. Texts are never truncated.
    """
    sample = _sample_training_data(docs, labels, max_texts, max_bytes)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy()
    del sample
    return fit_toxicity_model(texts, is_toxic, training)


def toxicity_score(
    spark: SparkSession, text: Column | str, model: ToxicityModel
) -> Column:
    """Return a column with the probability, from 0 to 1, that ``text`` is toxic.

    Every word is scored, and an insult has the same effect regardless of text length. Identical texts get
    identical scores, and null or empty texts score as clean.
    """
    broadcast_model = share(spark, model)

    @F.arrow_udf("double")
    def score_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.score(texts[chunk])
                    for chunk in chunk_texts(texts, _BATCH_BYTES)
                ]
            )
        )

    return score_toxicity(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and predicted label, with the ``held_out`` third excluded from training."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(docs, labels.where(~held_out))
    scored_df = docs.select(
        "doc_id",
        held_out.alias("held_out"),
        toxicity_score(spark, "text", model).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def write_without_toxic(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Train a model on the labels and write the documents scoring below the threshold, with all their columns."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    docs.where(toxicity_score(spark, "text", model) < TOXICITY_THRESHOLD).write.parquet(
        output_dir
    )
