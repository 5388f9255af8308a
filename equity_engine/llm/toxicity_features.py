"""Extract dense, document-level features for toxicity classification from a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from equity_engine.llm.batches import TokenizedTexts, split_words

# Common English insults. Additional terms, including those in other languages, are learnt from labels.
INSULTS = (
    "asshole bastard bitch cretin dimwit disgusting dumb dumbass fool freak garbage idiot idiotic idiots imbecile "
    "jerk loser losers moron morons pathetic scum scumbag stupid trash vermin worthless"
).split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre tú usted ustedes"
).split()
# Leetspeak digits and symbols mapped to the letters they replace.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = range(3, 8)
STEM_MARKER = " "
PROXIMITY_WINDOW = 4

LEXICONS = (
    "insults",
    "sure_words",
    "likely_words",
    "sure_stems",
    "likely_stems",
    "any_sure",
)
FEATURES = (
    *(
        f"{lexicon}_{measure}"
        for lexicon in LEXICONS
        for measure in ("density", "hits")
    ),
    "second_person_density",
    "insults_near_second_person",
    "second_person_proximity",
    "capital_share",
    "shouted_word_share",
    "punctuation_share",
    "exclamation_density",
    "obfuscation_rate",
    "obfuscated_insults",
)

_OBFUSCATED_PATTERN = r"\pL[0-9@$!*._-]+\pL"


class Lexicon(NamedTuple):
    """Learnt words and stems (ending in ``STEM_MARKER``), graded 2 (high confidence), 1 (likely) or 0 (neither)."""

    terms: pa.Array
    grades: np.ndarray

    def grade(self, terms: pa.Array) -> np.ndarray:
        """Look up the grade of each term, defaulting to 0 for unknown terms."""
        indices = pc.index_in(terms, self.terms.cast(terms.type)).fill_null(
            len(self.terms)
        )
        return np.append(self.grades, 0)[indices.to_numpy()]


def extract_terms(tokens: pa.Array) -> list[pa.Array]:
    """Return lowercased, deobfuscated tokens without outer punctuation, then their stems (null if too short)."""
    words = pc.replace_substring_regex(
        pc.utf8_lower(tokens), r"^[^\pL\pN@$]+|[^\pL\pN]+$", ""
    )
    is_obfuscated = pc.match_substring_regex(words, r"\pL[0-9@$!*._-]|[0-9@$]\pL")
    obfuscated = words.filter(is_obfuscated)
    for symbol, letter in LOOKALIKES.items():
        obfuscated = pc.replace_substring(obfuscated, symbol, letter)
    words = pc.replace_with_mask(
        words, is_obfuscated, pc.replace_substring_regex(obfuscated, r"[*._-]", "")
    )
    marker = pa.scalar(STEM_MARKER, words.type)
    separator = pa.scalar("", words.type)
    lengths = pc.utf8_length(words)
    stems = (
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), marker, separator
        )
        for n in STEM_LENGTHS
    )
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, n), stem, None)
            for n, stem in zip(STEM_LENGTHS, stems)
        ),
    ]


def build_feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of ``FEATURES`` per text (all zeros if null or empty), processing each distinct token once."""
    words = split_words(texts)
    tokens = words.distinct
    n_words = np.maximum(words.total(), 1)
    normalized, *stems = extract_terms(tokens)

    def sum_per_text(token_values: np.ndarray) -> np.ndarray:
        if token_values.dtype == bool:
            return np.bincount(
                words.owners[token_values[words.codes]], minlength=len(texts)
            )
        return words.total(token_values[words.codes])

    def count_matches(pattern: str) -> np.ndarray:
        return pc.count_substring_regex(tokens, pattern).to_numpy()

    def is_in(word_list: list[str]) -> np.ndarray:
        return np.asarray(pc.is_in(normalized, pa.array(word_list, normalized.type)))

    word_grades = lexicon.grade(normalized)
    stem_grades = np.maximum.reduce([lexicon.grade(stem) for stem in stems])
    is_builtin_insult = is_in(INSULTS)
    is_second_person = is_in(SECOND_PERSON)
    is_insult = is_builtin_insult | (word_grades == 2) | (stem_grades == 2)
    columns = []
    for is_hit in (
        is_builtin_insult,
        word_grades == 2,
        word_grades >= 1,
        stem_grades == 2,
        stem_grades >= 1,
        is_insult,
    ):
        hits = sum_per_text(is_hit)
        columns += [hits / n_words, hits]
    columns += [
        sum_per_text(is_second_person) / n_words,
        *_proximity_features(words, is_insult, is_second_person),
    ]

    lengths = pc.utf8_length(tokens).to_numpy()
    n_uppercase = count_matches(r"\p{Lu}")
    is_obfuscated = count_matches(_OBFUSCATED_PATTERN) > 0
    n_characters = np.maximum(sum_per_text(lengths), 1)
    columns += [
        sum_per_text(n_uppercase) / n_characters,
        sum_per_text((n_uppercase >= 3) & (2 * n_uppercase > lengths)) / n_words,
    ]
    columns += [
        sum_per_text(count_matches(r"[\pP\pS]")) / n_characters,
        sum_per_text(count_matches("[!?]")) / n_words,
    ]
    columns += [
        sum_per_text(is_obfuscated) / n_words,
        sum_per_text(is_obfuscated & is_insult),
    ]
    return np.column_stack(columns)


def _proximity_features(
    words: TokenizedTexts, is_insult: np.ndarray, is_second_person: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's insult count within ``PROXIMITY_WINDOW`` of a second-person word, and 1 / minimum distance."""
    insult_positions = np.flatnonzero(is_insult[words.codes])
    pronoun_positions = np.flatnonzero(is_second_person[words.codes])
    distances = np.full(len(insult_positions), np.inf)
    text_ids = words.owners[insult_positions]
    if len(pronoun_positions):
        next_indices = np.searchsorted(pronoun_positions, insult_positions)
        for nearest in (
            pronoun_positions.take(next_indices - 1, mode="clip"),
            pronoun_positions.take(next_indices, mode="clip"),
        ):
            gaps = np.where(
                words.owners[nearest] == text_ids,
                np.maximum(np.abs(nearest - insult_positions), 1),
                np.inf,
            )
            distances = np.minimum(distances, gaps)
    proximity = np.zeros(words.n_texts)
    np.maximum.at(proximity, text_ids, 1 / distances)
    return (
        np.bincount(text_ids[distances <= PROXIMITY_WINDOW], minlength=words.n_texts),
        proximity,
    )
