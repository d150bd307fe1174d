"""English Snowball (Porter2) stemmer for single lower-case tokens.

Written from M. F. Porter's published description of the Porter2 algorithm
("The English (Porter2) stemming algorithm", Snowball project). It is a small
per-token helper: Spark feeds it whole token arrays in Arrow batches (see
``stem_token_batches``) and a per-worker cache means each distinct token is
stemmed once per Python worker.

This module imports nothing from the rest of the package, so it can be
shipped to executors by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
LI_ENDINGS = frozenset("cdeghkmnrt")

# Words with irregular stems, returned as given before any rule applies.
EXCEPTIONAL_FORMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}

# Words left unchanged once step 1a has run.
INVARIANT_AFTER_STEP_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)

# Prefixes after which region R1 starts, instead of the usual rule.
R1_PREFIXES = ("gener", "commun", "arsen")

# Step 2: suffix -> replacement, applied when the suffix lies in R1.
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}

# Step 3: suffix -> replacement, in R1 ('ative' needs R2).
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}

# Step 4: suffixes deleted when in R2 ('ion' only after s or t).
STEP_4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)


def _by_length(suffixes):
    return tuple(sorted(suffixes, key=len, reverse=True))


_STEP_2_ORDER = _by_length(STEP_2)
_STEP_3_ORDER = _by_length(STEP_3)
_STEP_4_ORDER = _by_length(STEP_4)


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _region_start(word: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, from ``start``."""
    for i in range(start + 1, len(word)):
        if not _is_vowel(word[i]) and _is_vowel(word[i - 1]):
            return i + 1
    return len(word)


def _ends_short_syllable(word: str) -> bool:
    """Whether the word ends in a short syllable."""
    n = len(word)
    if n >= 3:
        return (
            not _is_vowel(word[-3])
            and _is_vowel(word[-2])
            and not _is_vowel(word[-1])
            and word[-1] not in "wxY"
        )
    return n == 2 and _is_vowel(word[0]) and not _is_vowel(word[1])


def _longest_suffix(word: str, ordered) -> str | None:
    for suffix in ordered:
        if word.endswith(suffix):
            return suffix
    return None


def stem(word: str) -> str:
    """Porter2 stem of one lower-case word."""
    if len(word) <= 2:
        return word
    if word in EXCEPTIONAL_FORMS:
        return EXCEPTIONAL_FORMS[word]

    if word.startswith("'"):
        word = word[1:]
    # Mark y as a consonant when it starts the word or follows a vowel.
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
    word = "".join(chars)

    p1 = next((len(p) for p in R1_PREFIXES if word.startswith(p)), None)
    if p1 is None:
        p1 = _region_start(word, 0)
    p2 = _region_start(word, p1)

    def in_r1(suffix: str) -> bool:
        return len(word) - len(suffix) >= p1

    def in_r2(suffix: str) -> bool:
        return len(word) - len(suffix) >= p2

    # Step 0: possessive endings.
    for suffix in ("'s'", "'s", "'"):
        if word.endswith(suffix):
            word = word[: -len(suffix)]
            break

    # Step 1a: plurals.
    if word.endswith("sses"):
        word = word[:-2]
    elif word.endswith("ied") or word.endswith("ies"):
        word = word[:-2] if len(word) > 4 else word[:-1]
    elif word.endswith("us") or word.endswith("ss"):
        pass
    elif word.endswith("s"):
        if any(_is_vowel(ch) for ch in word[:-2]):
            word = word[:-1]

    if word in INVARIANT_AFTER_STEP_1A:
        return word

    # Step 1b: -eed, -ed, -ing and their -ly forms.
    suffix = _longest_suffix(word, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suffix in ("eed", "eedly"):
        if in_r1(suffix):
            word = word[: -len(suffix)] + "ee"
    elif suffix is not None:
        stemmed = word[: -len(suffix)]
        if any(_is_vowel(ch) for ch in stemmed):
            word = stemmed
            if word.endswith(("at", "bl", "iz")):
                word += "e"
            elif word.endswith(DOUBLES):
                word = word[:-1]
            elif len(word) <= p1 and _ends_short_syllable(word):
                word += "e"

    # Step 1c: final y after a consonant that is not the first letter.
    if len(word) > 2 and word[-1] in "yY" and not _is_vowel(word[-2]):
        word = word[:-1] + "i"

    # Step 2.
    suffix = _longest_suffix(word, _STEP_2_ORDER)
    if suffix is not None and in_r1(suffix):
        if suffix == "ogi":
            if len(word) >= 4 and word[-4] == "l":
                word = word[:-3] + "og"
        elif suffix == "li":
            if len(word) >= 3 and word[-3] in LI_ENDINGS:
                word = word[:-2]
        else:
            word = word[: -len(suffix)] + STEP_2[suffix]

    # Step 3.
    suffix = _longest_suffix(word, _STEP_3_ORDER)
    if suffix is not None and in_r1(suffix):
        if suffix == "ative":
            if in_r2(suffix):
                word = word[: -len(suffix)]
        else:
            word = word[: -len(suffix)] + STEP_3[suffix]

    # Step 4.
    suffix = _longest_suffix(word, _STEP_4_ORDER)
    if suffix is not None and in_r2(suffix):
        if suffix == "ion":
            if len(word) >= 4 and word[-4] in "st":
                word = word[:-3]
        else:
            word = word[: -len(suffix)]

    # Step 5: final e and double l.
    if word.endswith("e"):
        if in_r2("e"):
            word = word[:-1]
        elif in_r1("e") and not _ends_short_syllable(word[:-1]):
            word = word[:-1]
    elif word.endswith("l"):
        if in_r2("l") and len(word) >= 2 and word[-2] == "l":
            word = word[:-1]

    return word.replace("Y", "y")


# Distinct tokens remembered per task before the cache starts afresh.
CACHE_LIMIT = 1 << 20


def stem_token_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Stem every token of every array in an iterator of Arrow arrays.

    The body of an iterator Arrow UDF: each token array keeps its order and
    repeats. Only the distinct tokens of a batch become Python strings, and a
    bounded cache means that one is stemmed once per task, not once per batch.
    """
    cache: dict[str, str] = {}

    def stem_cached(token: str | None) -> str | None:
        if token is None:
            return None
        found = cache.get(token)
        if found is None:
            if len(cache) >= CACHE_LIMIT:
                cache.clear()
            found = cache[token] = stem(token)
        return found

    for tokens in batches:
        found = tokens.flatten().dictionary_encode()
        stems = pa.array([stem_cached(token) for token in found.dictionary.to_pylist()], pa.string())
        lengths = tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
        yield pa.ListArray.from_arrays(ends, stems.take(found.indices), mask=tokens.is_null())
