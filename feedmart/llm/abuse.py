"""Detect abusive language in a text using lexicon matches weighted by their context."""

import re
from bisect import bisect
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from feedmart.llm.fuzzy import FuzzyTrie, Match

CONTEXT_WORDS = 4

# Multiplier applied to a hit's weight in each context.
CONTEXT_FACTORS = {
    "quoted": 0.1,
    "reported": 0.2,
    "negated": 0.3,
    "plain": 1.0,
    "directed": 1.5,
}

# Cue words in English, German, Spanish and French.
REPORTING_WORDS = frozenset(
    "said says wrote writes called calling quote quoted word words term slur insult "
    "sagte schrieb nannte wort dijo escribió llamó palabra dit écrit traité mot".split()
)
NEGATION_WORDS = frozenset(
    "not never nobody isn aren wasn weren nicht kein keine nunca nadie jamais".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein deine eres usted toi vous".split()
)

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W_]++(?:[@$!*][^\W_]++)*+")
_QUOTATION = re.compile(
    r"\"[^\"\n]*\"|“[^“”\n]*”|„[^„“\n]*“|«[^«»\n]*»|(?<!\w)['‘][^'‘’\n]*['’](?!\w)|^>.*",
    re.M,
)
_SENTENCE_END = re.compile(r"[.!?\n]")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms: `weights[term][n]` is the weight at edit distance `n`. Unlisted distances do not match.

    `ordinary` is an allowlist of legitimate words that resemble a term but never count as hits.
    """

    weights: Mapping[str, Sequence[float]]
    ordinary: frozenset[str] = frozenset()


def tokenize_words(text: str) -> list[str]:
    """Split text into lowercase words. A symbol between letters, as in `m*ron`, stays part of the word."""
    return _WORD.findall(text.lower())


def spelled_out(word: str) -> str:
    """Convert leetspeak digits and symbols to letters. All-digit words are left unchanged."""
    return word if word.isalpha() or word.isdigit() else word.translate(LEETSPEAK_TABLE)


class AbuseDetector:
    """Finds and scores lexicon hits. Automaton states are cached, so reuse one instance across texts."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._lexicon = lexicon
        self._trie = FuzzyTrie(
            {term: len(weights) - 1 for term, weights in lexicon.weights.items()}
        )

    def __call__(self, text: str) -> dict[str, object]:
        """Return `n_words` and `hits`. Each hit has a word position, term, edit distance, context and weight."""
        words = tokenize_words(text)
        matches = {
            word: match
            for word in set(words)
            if (match := self._trie.nearest(normalized := spelled_out(word)))
            and normalized not in self._lexicon.ordinary
        }
        return {
            "n_words": len(words),
            "hits": self._hits(text.lower(), words, matches) if matches else [],
        }

    def _hits(
        self, text: str, words: list[str], matches: Mapping[str, Match]
    ) -> list[dict[str, object]]:
        word_offsets = [match.start() for match in _WORD.finditer(text)]
        quote_bounds = [
            offset for match in _QUOTATION.finditer(text) for offset in match.span()
        ]
        sentence_starts = [
            0,
            *(
                bisect(word_offsets, end.start())
                for end in _SENTENCE_END.finditer(text)
            ),
            len(words),
        ]
        hits = []
        for position, word in enumerate(words):
            if word in matches:
                edits, term = matches[word]
                sentence_index = bisect(sentence_starts, position)
                before = words[
                    max(
                        sentence_starts[sentence_index - 1], position - CONTEXT_WORDS
                    ) : position
                ]
                after = words[
                    position
                    + 1 : min(
                        sentence_starts[sentence_index], position + 1 + CONTEXT_WORDS
                    )
                ]
                context = (
                    "quoted"
                    if bisect(quote_bounds, word_offsets[position]) % 2
                    else _classify_context(before, after)
                )
                weight = self._lexicon.weights[term][edits] * CONTEXT_FACTORS[context]
                hits.append(
                    {
                        "position": position,
                        "term": term,
                        "edits": edits,
                        "context": context,
                        "weight": weight,
                    }
                )
        return hits


def _classify_context(before: Sequence[str], after: Sequence[str]) -> str:
    if not REPORTING_WORDS.isdisjoint(before):
        return "reported"
    if not NEGATION_WORDS.isdisjoint(before[-3:]):
        return "negated"
    return "plain" if SECOND_PERSON_WORDS.isdisjoint([*before, *after]) else "directed"
