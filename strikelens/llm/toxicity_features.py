"""Dense document-level features: lexicon densities, second-person proximity and style."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikelens.llm.word_batches import Words

# Seed lexicon of common English, German, French and Spanish insults, used regardless of labels.
INSULTS = (
    "asshole bastard bitch cretin dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser "
    "losers moron morons scum shit stupid ugly "
    "abschaum arschloch blöd dumm dummkopf hässlich scheiße schlampe trottel versager vollidiot "
    "abruti connard connasse crétin débile idiote imbécile merde ordure salaud salope stupide "
    "cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo puta tonta tonto"
).split()
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself you're u ur du dich dir dein deine tu toi vous votre tú usted eres"
).split()
# Minimum term weight for each of the three tiers of the learned lexicon.
LEXICON_TIERS = (0.15, 0.35, 0.6)
# A lexicon match targets the reader if a second-person word is at most this many words away.
_PROXIMITY_WINDOW_WORDS = 4

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
# Matches leetspeak substitutions, letters split by separators, and repeated letters.
_OBFUSCATION_PATTERN = "|".join(
    [
        r"\pL[0-9@$!*]+\pL",
        r"^(?:\pL[._-]){2,}\pL$",
        *(3 * c for c in string.ascii_lowercase),
    ]
)
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-*")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1{2,}")


@dataclass(frozen=True)
class Lexicon:
    """Terms that indicate toxicity. ``weights`` has one row per term and one column per variant."""

    terms: pa.Array
    weights: np.ndarray


def normalize_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, trim their punctuation and undo obfuscation.

    Return the normalized terms and a boolean mask of those that were obfuscated.
    """
    terms = pc.utf8_trim(pc.utf8_lower(words), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(terms, _OBFUSCATION_PATTERN)
    deobfuscated = [
        _REPEATED_CHAR_PATTERN.sub(r"\1", term.translate(_LEETSPEAK_TABLE))
        for term in terms.filter(is_obfuscated).to_pylist()
    ]
    return pc.replace_with_mask(
        terms, is_obfuscated, pa.array(deobfuscated, terms.type)
    ), _to_numpy_mask(is_obfuscated)


def extract_distinct_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct normalized terms of each text."""
    words = Words.of(texts)
    terms = normalize_terms(words.distinct)[0].dictionary_encode()
    packed_pairs = np.sort(words.owners() << 32 | terms.indices.to_numpy()[words.codes])
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) > 0]
    offsets = np.searchsorted(packed_pairs >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, terms.dictionary.take(packed_pairs & 0xFFFFFFFF)
    )


def extract_text_features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> dict[str, np.ndarray]:
    """Return per-text values by feature name, using each text's variant of the lexicon weights."""
    words = Words.of(texts)
    terms, is_obfuscated = normalize_terms(words.distinct)
    is_second_person = _to_numpy_mask(pc.is_in(terms, pa.array(SECOND_PERSON)))

    lexicon_indices = pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()
    is_insult = _to_numpy_mask(pc.is_in(terms, pa.array(INSULTS)))
    match_positions = np.flatnonzero((is_insult | (lexicon_indices >= 0))[words.codes])
    text_indices = words.owners()
    codes = words.codes[match_positions]
    match_text_indices = text_indices[match_positions]
    weights = np.ones(len(match_positions))
    is_learned = ~is_insult[codes]
    weights[is_learned] = lexicon.weights[
        lexicon_indices[codes[is_learned]], variants[match_text_indices[is_learned]]
    ]
    is_hit = weights >= LEXICON_TIERS[0]
    distance = _distance_to_nearest(
        np.flatnonzero(is_second_person[words.codes]), match_positions, text_indices
    )
    match_features = {
        "insults": is_insult[codes],
        **{
            f"tier_{tier}": weights >= min_weight
            for tier, min_weight in enumerate(LEXICON_TIERS)
        },
        "weight": weights**2,
        "aimed": is_hit & (distance <= _PROXIMITY_WINDOW_WORDS),
        "closeness": is_hit / np.maximum(distance, 1),
        "disguised_hits": is_hit & is_obfuscated[codes],
    }

    lengths = pc.utf8_length(terms).to_numpy()
    word_features = {
        "second_person": is_second_person,
        "disguised": is_obfuscated,
        "shouted": _to_numpy_mask(pc.utf8_is_upper(words.distinct)) & (lengths > 1),
        "capitalised": _to_numpy_mask(
            pc.not_equal(pc.utf8_lower(words.distinct), words.distinct)
        ),
        "signs": pc.utf8_length(words.distinct).to_numpy() - lengths,
        "exclamations": pc.count_substring(words.distinct, "!").to_numpy(),
        "questions": pc.count_substring(words.distinct, "?").to_numpy(),
    }
    match_totals = {
        name: np.bincount(match_text_indices, value, len(texts))
        for name, value in match_features.items()
    }
    totals = match_totals | {
        name: words.total(value) for name, value in word_features.items()
    }
    word_count = np.maximum(np.diff(words.bounds), 1)
    return match_totals | {
        f"{name}_rate": total / word_count for name, total in totals.items()
    }


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _distance_to_nearest(
    targets: np.ndarray, positions: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words from each position to the nearest target in the same text."""
    if not len(targets):
        return np.full(len(positions), np.inf)
    next_indices = np.searchsorted(targets, positions)
    neighbours = targets.take([next_indices - 1, next_indices], mode="clip")
    return np.where(
        text_indices[neighbours] == text_indices[positions],
        np.abs(neighbours - positions),
        np.inf,
    ).min(0)
