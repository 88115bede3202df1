"""Weighted abusive-term lexicon, normalization of obfuscated spellings, and Aho-Corasick matching."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

import ahocorasick

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = str.maketrans(
    "АВЕКМНОРСТУХЅІЈ" "авекмнорстухѕіј" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "αβεζηικμνορτυχ" "ıɡԁӏ",
    "abekmhopctyxsij" "abekmhopctyxsij" "abezhikmnoptyx" "abeznikuvoptux" "igdl",
)
# Maps leetspeak digits and symbols to letters. "1" can also mean "l"; see ``_spelling_variants``.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")

# English abusive terms by weight, from ambiguous to always abusive. A trailing * matches longer words with that prefix.
ABUSIVE_TERMS = {
    4.0: "clown, clowns, creep, disgusting, dumb, fool, fools, freak, garbage, jerk, pathetic, shut up, trash, ugly",
    6.0: "idiot, idiot*, imbecile, imbeciles, loser, losers, moron, moron*, scum, scumbag, stupid, worthless",
    9.0: "asshole, assholes, bastard, bastards, bitch, bitches, fuck off, fuck you, kill yourself, piece of shit",
}
# Allowlist of phrases in which those terms are harmless.
ALLOWED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb terminal",
    "feature creep",
    "freak accident",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "knee jerk",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "winners and losers",
)

_UNUSUAL_CHAR_PATTERN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_LEET_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_WORD_BYTES_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)


def fold(text: str) -> list[bytes]:
    """Split text into lowercase UTF-8 words, normalizing homoglyphs and leetspeak.

    Invisible characters are removed. Accents are preserved, since they distinguish words in most languages using them.
    """
    if not text.isascii():
        text = _UNUSUAL_CHAR_PATTERN.sub(
            _normalize_character, unicodedata.normalize("NFKC", text)
        )
    return (
        _LEET_PATTERN.sub(_decode_leet, text.lower())
        .encode()
        .translate(_WORD_BYTES_TABLE)
        .split()
    )


def _normalize_character(match: re.Match) -> str:
    category = unicodedata.category(match[0])
    if category == "Cf":
        return ""
    return match[0].translate(HOMOGLYPHS) if category[0] in "LMN" else " "


def _decode_leet(match: re.Match) -> str:
    """Decode leetspeak next to a letter. Symbols at a word boundary count as punctuation, except a leading "$"."""
    chars = match[0]
    start = match.start()
    end = match.end()
    after_letter = match.string[start - 1 : start].isalpha()
    before_letter = match.string[end : end + 1].isalpha()
    if not (after_letter or before_letter):
        return chars
    if not before_letter:
        return chars.rstrip("@$!").translate(LEET_SUBSTITUTIONS)
    return (chars if after_letter else chars.lstrip("@!")).translate(LEET_SUBSTITUTIONS)


@dataclass(frozen=True)
class Lexicon:
    """Normalized terms with their weights, and exception phrases within which matches are ignored.

    The log-odds that a text is toxic are ``bias`` plus the sum of its match weights, scaled down by text length: in a
    text of ``half_words`` words, each match contributes half its weight.
    """

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight
            for weight, terms in ABUSIVE_TERMS.items()
            for term in terms.split(", ")
        }
    )
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    bias: float = -4.0
    half_words: int = 200

    def dilution(self, n_words: int) -> float:
        return self.half_words / (self.half_words + n_words)

    def score(self, n_words: int, matches: Mapping[str, int]) -> float:
        weighted_sum = sum(
            self.weights[term] * count for term, count in matches.items()
        ) * self.dilution(n_words)
        return 0.5 + 0.5 * math.tanh((self.bias + weighted_sum) / 2)


class LexiconMatcher:
    """Matches all terms and exceptions of a lexicon in a single pass using one Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        patterns = {
            spelling: term
            for term in lexicon.weights
            for spelling in _spelling_variants(term)
        }
        patterns |= {term: term for term in lexicon.weights}
        patterns |= {
            b" ".join(fold(phrase)).decode(): None for phrase in lexicon.exceptions
        }
        self._automaton = ahocorasick.Automaton()
        for spelling, term in patterns.items():
            pattern = f" {spelling[:-1]}" if spelling.endswith("*") else f" {spelling} "
            self._automaton.add_word(pattern, (term, len(pattern)))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[int, Counter]:
        """Return the word count and the match count per term, excluding matches within exception phrases."""
        words = fold(text)
        normalized = b" ".join([b"", *words, b""]).decode()
        hits, allowed = [], set()
        for end, (term, length) in (
            self._automaton.iter(normalized) if len(self._automaton) else ()
        ):
            span = range(end - length + 2, end)
            if term is None:
                allowed.update(span)
            elif not (term.endswith("*") and normalized[end + 1] == " "):
                hits.append((term, span))
        return len(words), Counter(
            term for term, span in hits if not (allowed and allowed.issuperset(span))
        )


def _spelling_variants(term: str) -> list[str]:
    """Return the normalized spellings of a term when any of its first four "l" characters are written as "1"."""
    first, *rest = term.split("l", 4)
    return [
        first + "".join(map(str.__add__, letters, rest))
        for letters in product("li", repeat=len(rest))
    ]
