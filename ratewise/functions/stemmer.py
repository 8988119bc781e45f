"""The Snowball English (Porter2) stemmer, written from its published rules.

This is the one per-token helper of text preparation.  Spark calls it through
an Arrow-batched pandas UDF (``ratewise.operators.prepare``) with a bounded
per-worker cache, so each distinct word is stemmed about once per executor.
"""

from __future__ import annotations

from functools import lru_cache

_VOWELS = frozenset("aeiouy")
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_LI_ENDINGS = frozenset("cdeghkmnrt")

# Words stemmed as a whole, before any rule applies.
_EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie",
    "tying": "tie", "idly": "idl", "gently": "gentl", "ugly": "ugli",
    "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas",
    "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left alone once step 1a has run.
_AFTER_1A = frozenset(
    "inning outing canning herring earring proceed exceed succeed".split()
)
# Prefixes whose end marks region R1.
_R1_PREFIXES = ("gener", "commun", "arsen")

_STEP2 = (
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"),
    ("ousness", "ous"), ("iveness", "ive"), ("tional", "tion"),
    ("biliti", "ble"), ("lessli", "less"), ("entli", "ent"), ("ation", "ate"),
    ("alism", "al"), ("aliti", "al"), ("ousli", "ous"), ("iviti", "ive"),
    ("fulli", "ful"), ("enci", "ence"), ("anci", "ance"), ("abli", "able"),
    ("izer", "ize"), ("ator", "ate"), ("alli", "al"), ("bli", "ble"),
    ("ogi", "og"), ("li", ""),
)
_STEP3 = (
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"),
    ("iciti", "ic"), ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
)
_STEP4 = (
    "ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism",
    "ate", "iti", "ous", "ive", "ize", "ion", "al", "er", "ic",
)


def _region_start(word: str, start: int) -> int:
    """Index after the first non-vowel that follows a vowel, from ``start``."""
    for i in range(start + 1, len(word)):
        if word[i] not in _VOWELS and word[i - 1] in _VOWELS:
            return i + 1
    return len(word)


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n >= 3:
        return (
            word[-3] not in _VOWELS
            and word[-2] in _VOWELS
            and word[-1] not in _VOWELS
            and word[-1] not in "wxY"
        )
    return n == 2 and word[0] in _VOWELS and word[1] not in _VOWELS


class _Word:
    """A word being stemmed, with its regions R1 and R2 as start indices."""

    def __init__(self, text: str):
        self.w = text
        for prefix in _R1_PREFIXES:
            if text.startswith(prefix):
                self.r1 = len(prefix)
                break
        else:
            self.r1 = _region_start(text, 0)
        self.r2 = _region_start(text, self.r1) if self.r1 < len(text) else len(text)

    def in_r1(self, suffix: str) -> bool:
        return len(self.w) - len(suffix) >= self.r1

    def in_r2(self, suffix: str) -> bool:
        return len(self.w) - len(suffix) >= self.r2

    def replace(self, suffix: str, by: str) -> None:
        self.w = self.w[: len(self.w) - len(suffix)] + by

    def append_e(self) -> None:
        # An added "e" joins R1, and R2 when the word is long enough.
        self.w += "e"
        self.r1 = min(self.r1, len(self.w) - 1)
        if len(self.w) > 5 or len(self.w) - self.r1 >= 3:
            self.r2 = min(self.r2, len(self.w) - 1)


def _step1a(word: _Word) -> None:
    w = word.w
    if w.endswith("sses"):
        word.replace("sses", "ss")
    elif w.endswith("ied") or w.endswith("ies"):
        word.replace(w[-3:], "i" if len(w) > 4 else "ie")
    elif w.endswith("us") or w.endswith("ss"):
        pass
    elif w.endswith("s"):
        if any(c in _VOWELS for c in w[:-2]):
            word.replace("s", "")


def _step1b(word: _Word) -> None:
    w = word.w
    for suffix in ("eedly", "ingly", "edly", "eed", "ing", "ed"):
        if not w.endswith(suffix):
            continue
        if suffix in ("eed", "eedly"):
            if word.in_r1(suffix):
                word.replace(suffix, "ee")
            return
        stem = w[: len(w) - len(suffix)]
        if not any(c in _VOWELS for c in stem):
            return
        word.replace(suffix, "")
        w = word.w
        if w.endswith(("at", "bl", "iz")):
            word.append_e()
        elif w.endswith(_DOUBLES):
            word.w = w[:-1]
        elif word.r1 >= len(w) and _ends_short_syllable(w):
            word.append_e()
        return


def _step1c(word: _Word) -> None:
    w = word.w
    if len(w) > 2 and w[-1] in "yY" and w[-2] not in _VOWELS:
        word.w = w[:-1] + "i"


def _step2(word: _Word) -> None:
    w = word.w
    for suffix, by in _STEP2:
        if not w.endswith(suffix):
            continue
        if word.in_r1(suffix):
            if suffix == "ogi":
                if len(w) >= 4 and w[-4] == "l":
                    word.replace(suffix, by)
            elif suffix == "li":
                if len(w) >= 3 and w[-3] in _LI_ENDINGS:
                    word.replace(suffix, by)
            else:
                word.replace(suffix, by)
        return


def _step3(word: _Word) -> None:
    w = word.w
    for suffix, by in _STEP3:
        if not w.endswith(suffix):
            continue
        if word.in_r1(suffix):
            if suffix == "ative":
                if word.in_r2(suffix):
                    word.replace(suffix, by)
            else:
                word.replace(suffix, by)
        return


def _step4(word: _Word) -> None:
    w = word.w
    for suffix in _STEP4:
        if not w.endswith(suffix):
            continue
        if word.in_r2(suffix):
            if suffix == "ion":
                if len(w) >= 4 and w[-4] in "st":
                    word.replace(suffix, "")
            else:
                word.replace(suffix, "")
        return


def _step5(word: _Word) -> None:
    w = word.w
    if w.endswith("l") and word.in_r2("l") and len(w) >= 2 and w[-2] == "l":
        word.w = w[:-1]
    elif w.endswith("e"):
        if word.in_r2("e"):
            word.w = w[:-1]
        elif word.in_r1("e") and not _ends_short_syllable(w[:-1]):
            word.w = w[:-1]


@lru_cache(maxsize=200_000)
def stem(token: str) -> str:
    """Porter2 stem of one lower-case token (``loved`` -> ``love``)."""
    if len(token) <= 2:
        return token
    if token in _EXCEPTIONS:
        return _EXCEPTIONS[token]
    text = token[1:] if token.startswith("'") else token
    # Mark consonant y: at the start or after a vowel.
    chars = list(text)
    for i, c in enumerate(chars):
        if c == "y" and (i == 0 or chars[i - 1] in _VOWELS):
            chars[i] = "Y"
    word = _Word("".join(chars))
    for suffix in ("'s'", "'s", "'"):
        if word.w.endswith(suffix):
            word.replace(suffix, "")
            break
    _step1a(word)
    if word.w in _AFTER_1A:
        return word.w
    _step1b(word)
    _step1c(word)
    _step2(word)
    _step3(word)
    _step4(word)
    _step5(word)
    return word.w.replace("Y", "y")
