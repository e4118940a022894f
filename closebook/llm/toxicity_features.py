"""Dense document-level features for the toxicity model. Each distinct word in a chunk is processed once."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.batches import Words

# Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON_WORDS = (
    "you your yours yourself you're u ur "
    "tu toi te ton ta tes vous votre vos "
    "du dich dir dein deine ihr euch euer "
    "tú ti tus usted ustedes vosotros"
).split()
# Minimum lexicon weights for a word to count as a weak, likely or near-certain toxicity signal.
TIER_THRESHOLDS = (0.4, 0.65, 0.9)
FEATURE_NAMES = (
    "top_weight",
    "densest_passage",
    *(
        f"{measure}_{tier}"
        for tier in ("weak", "likely", "certain")
        for measure in ("hits", "density")
    ),
    "second_person_proximity",
    "second_person_rate",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "words",
)
STEM_LENGTHS = (4, 5)
PROXIMITY_WINDOW_WORDS = 4
PASSAGE_WORDS = 50
_ENCLOSING_PUNCTUATION = "!\"'()*,-.:;?[]_{}«»“”‘’¡¿…"
# Matches digits or symbols within a word, or the same letter three times in a row.
_OBFUSCATION_PATTERN = r"\pL[013457@$!*._]+\pL|^[013457@$]\pL\pL|" + "|".join(
    3 * letter for letter in string.ascii_lowercase
)
_LEETSPEAK_TRANSLATION = str.maketrans("013457@$!", "oieastasi", "*._")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Reading:
    """A tokenized, dictionary-encoded chunk of texts.

    ``written`` (raw form), ``plain`` (normalized form) and ``obfuscated`` have one entry per distinct word and are
    indexed by ``codes``.
    """

    words: Words
    codes: np.ndarray
    written: pa.Array
    plain: pa.Array
    obfuscated: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Reading":
        """Tokenize the texts and normalize each word: lowercase, trim enclosing punctuation and undo obfuscation."""
        words = Words.of(texts)
        raw_words, codes = words.distinct()
        trimmed = pc.utf8_trim(pc.utf8_lower(raw_words), _ENCLOSING_PUNCTUATION)
        is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATION_PATTERN)
        deobfuscated = [
            _REPEATED_CHAR_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TRANSLATION))
            for word in trimmed.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            trimmed, is_obfuscated, pa.array(deobfuscated, pa.string())
        )
        return cls(words, codes, raw_words, normalized, _mask_to_numpy(is_obfuscated))

    def terms(self) -> pa.Array:
        """Return candidate lexicon terms: all normalized words, then their stems of each length, ending in ``*``."""
        stems = (
            pc.utf8_slice_codeunits(self.plain, 0, length) for length in STEM_LENGTHS
        )
        return pa.concat_arrays(
            [
                self.plain,
                *(pc.binary_join_element_wise(stem, "*", "") for stem in stems),
            ]
        )

    def term_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct terms and their document frequencies."""
        terms = self.terms().dictionary_encode()
        num_texts = len(self.words.counts)
        term_ids = (
            terms.indices.to_numpy().astype(np.int64).reshape(1 + len(STEM_LENGTHS), -1)
        )
        pairs = np.sort(
            term_ids[:, self.codes] * num_texts + self.words.owners, axis=None
        )
        return terms.dictionary, np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] // num_texts
        )

    def features(self, terms: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return a row of ``FEATURE_NAMES`` per text for a lexicon. A word takes the maximum weight of its terms."""
        lexicon_indices = (
            pc.index_in(self.terms(), terms).fill_null(len(terms)).to_numpy()
        )
        word_weights = (
            np.append(weights, 0.0)[lexicon_indices]
            .reshape(1 + len(STEM_LENGTHS), -1)
            .max(axis=0)[self.codes]
        )
        text_ids = self.words.owners
        starts = self.words.starts
        counts = self.words.counts
        hits = np.flatnonzero(word_weights >= TIER_THRESHOLDS[0])
        hit_text_ids = text_ids[hits]
        lengths = np.maximum(counts, 1)

        def sum_around_hits(values: np.ndarray, radius: int) -> np.ndarray:
            prefix_sums = np.concatenate([[0], np.cumsum(values)])
            end = np.minimum(hits + radius + 1, (starts + counts)[hit_text_ids])
            return (
                prefix_sums[end]
                - prefix_sums[np.maximum(hits - radius, starts[hit_text_ids])]
            )

        def max_per_text(hit_values: np.ndarray) -> np.ndarray:
            result = np.zeros(len(counts))
            np.maximum.at(result, hit_text_ids, hit_values)
            return result

        is_second_person = _mask_to_numpy(
            pc.is_in(self.plain, pa.array(SECOND_PERSON_WORDS))
        )
        is_all_caps = _mask_to_numpy(
            pc.and_(
                pc.utf8_is_upper(self.written),
                pc.greater(pc.utf8_length(self.plain), 1),
            )
        )
        has_punctuation = _mask_to_numpy(
            pc.match_substring_regex(self.written, "[!?*#$%&@]")
        )
        hits_per_tier = [
            np.bincount(hit_text_ids, word_weights[hits] >= threshold, len(counts))
            for threshold in TIER_THRESHOLDS
        ]
        weight_pct = np.rint(100 * word_weights).astype(np.int64) * (
            word_weights >= TIER_THRESHOLDS[0]
        )
        near_second_person = (
            sum_around_hits(is_second_person[self.codes], PROXIMITY_WINDOW_WORDS) > 0
        )
        style_masks = (is_second_person, is_all_caps, has_punctuation, self.obfuscated)
        return np.column_stack(
            [
                max_per_text(word_weights[hits]),
                max_per_text(sum_around_hits(weight_pct, PASSAGE_WORDS // 2) / 100),
                *(
                    measure
                    for hit_counts in hits_per_tier
                    for measure in (hit_counts, hit_counts / lengths)
                ),
                np.bincount(
                    hit_text_ids, word_weights[hits] * near_second_person, len(counts)
                ),
                *(
                    np.bincount(text_ids[mask[self.codes]], minlength=len(counts))
                    / lengths
                    for mask in style_masks
                ),
                counts,
            ]
        )


def _mask_to_numpy(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
