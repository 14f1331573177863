"""A grammar for detecting abusive clauses, composed of five small weighted transducers.

A lexicon maps each word to one or more symbols. The insult and threat transducers select one word as
the clause head. The target, negation and reported-speech transducers then apply penalties for mitigating
context: the head has no target, is negated, or is attributed to someone else. Costs are negative log
weights, so a clause's score is the product of the weights along its shortest path.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from gapatlas.llm.transducers import Arc, build_transducer, find_shortest_path, compose

(
    WORD,
    INSULT,
    VIOLENCE,
    THREAT,
    INTENT,
    TARGET,
    NEGATION,
    REPORT,
    SELF,
    QUOTE,
    PAUSE,
    END,
) = ALPHABET = (
    "word insult violence threat intent target negation report self quote pause end".split()
)
HEADS = (INSULT, THREAT)

# Multipliers on a head's weight for each mitigating context, used until weights are learned from labels.
PRIOR_WEIGHTS = {
    "untargeted_insult": 0.6,
    "untargeted_threat": 0.1,
    "no_intent": 0.3,
    "negated": 0.1,
    "reported": 0.25,
}

_FIGURATIVE_WEIGHT = 0.4

# Number of subsequent words that a cue applies to.
_CONTEXT_WINDOW = 4
_CONTEXT_WINDOW_AFTER_HEAD = 2
_DONE_STATE = "done"

_QUOTE_MARKS = '"“”„«»'
_COMMAS = ",，、"
_TOKEN_PATTERN = re.compile(rf"[^\W_]+(?:'[^\W_]+)?|[{_QUOTE_MARKS}{_COMMAS}]")
# A quotation cannot open directly after a word and must close on the same line. Other quote marks are ignored.
_QUOTE_MARK_PATTERN = f"[{_QUOTE_MARKS}]"
_QUOTATION_OR_MARK_PATTERN = re.compile(
    rf"((?<![^\W_]){_QUOTE_MARK_PATTERN}[^{_QUOTE_MARKS}\n]*{_QUOTE_MARK_PATTERN})|{_QUOTE_MARK_PATTERN}"
)
_CLAUSE_PATTERN = re.compile(r"[^.!?;。！？\n]+")


def _parse_word_list(words: str) -> tuple[str, ...]:
    return tuple(words.split())


@dataclass(frozen=True)
class CueLexicon:
    """Lowercase cue words that seed the grammar before training. Defaults to common English words."""

    insults: tuple[str, ...] = _parse_word_list(
        "bastard cretin dimwit idiot imbecile jerk moron scumbag stupid"
    )
    violence: tuple[str, ...] = _parse_word_list(
        "hurt kill murder punch shoot stab strangle"
    )
    # Violent verbs that more often describe winning a contest.
    figurative_violence: tuple[str, ...] = _parse_word_list("beat crush destroy")
    intent: tuple[str, ...] = _parse_word_list(
        "going gonna i'll shall should wanna want we'll will"
    )
    targets: tuple[str, ...] = _parse_word_list(
        "you you're your yourself he he's him she she's her they them"
    )
    negations: tuple[str, ...] = _parse_word_list(
        "no not never nobody aren't don't isn't wasn't won't wouldn't"
    )
    reports: tuple[str, ...] = _parse_word_list(
        "according called claimed quoted reported said says shouted wrote"
    )
    speakers_self: tuple[str, ...] = _parse_word_list("i i've we we've")


def _weight_to_cost(weight: float) -> float:
    return -math.log(weight) if weight > 0 else math.inf


def _penalty_arc(
    weights: Mapping[str, float], tag: str, symbol: str, next_state
) -> Arc:
    return Arc(symbol, next_state, _weight_to_cost(weights[tag]), (tag,))


def _insult_arcs(
    _weights: Mapping[str, float], seen: bool, symbol: str
) -> Iterator[Arc]:
    """Allow at most one word to be tagged as an insult."""
    if symbol != INSULT:
        yield Arc(symbol, seen)
    elif not seen:
        yield Arc(INSULT, True, tags=("insult",))


def _threat_arcs(
    weights: Mapping[str, float], state: int | str, symbol: str
) -> Iterator[Arc]:
    """Allow a violent verb as the head, with no penalty after an intent cue. Require exactly one head per clause."""
    if state == _DONE_STATE:
        if symbol not in HEADS:
            yield Arc(symbol, _DONE_STATE)
    elif symbol in HEADS:
        yield Arc(symbol, _DONE_STATE)
    elif symbol != END:
        yield Arc(
            symbol,
            _CONTEXT_WINDOW if symbol == INTENT else max(state - (symbol != PAUSE), 0),
        )
        if symbol == VIOLENCE:
            head_arc = (
                Arc(THREAT, _DONE_STATE)
                if state
                else _penalty_arc(weights, "no_intent", THREAT, _DONE_STATE)
            )
            yield head_arc._replace(tags=("threat", *head_arc.tags))


def _target_arcs(
    weights: Mapping[str, float], state: tuple | str, symbol: str
) -> Iterator[Arc]:
    """Penalize a head unless a target appears just after it or, for an insult, shortly before it."""
    if state == _DONE_STATE or symbol == PAUSE:
        yield Arc(symbol, state)
        return
    head, reach = state
    if (head and symbol == TARGET) or (not head and symbol == INSULT and reach):
        yield Arc(symbol, _DONE_STATE, tags=("targeted",))
    elif head and (symbol == END or reach == 1):
        yield _penalty_arc(weights, f"untargeted_{head}", symbol, _DONE_STATE)
    elif symbol in HEADS:
        yield Arc(symbol, (symbol, _CONTEXT_WINDOW_AFTER_HEAD))
    else:
        yield Arc(
            symbol, (head, _CONTEXT_WINDOW if symbol == TARGET else max(reach - 1, 0))
        )


def _negation_arcs(
    weights: Mapping[str, float], reach: int, symbol: str
) -> Iterator[Arc]:
    """Penalize a head shortly after a negation. A second negation or a comma ends the negation scope."""
    if symbol in HEADS and reach:
        yield _penalty_arc(weights, "negated", symbol, 0)
    elif symbol in (NEGATION, PAUSE):
        yield Arc(symbol, 0 if reach or symbol == PAUSE else _CONTEXT_WINDOW)
    else:
        yield Arc(symbol, max(reach - 1, 0))


def _reported_speech_arcs(
    weights: Mapping[str, float], voice: str, symbol: str
) -> Iterator[Arc]:
    """Penalize a head inside quotation marks, or after a reporting verb whose subject is not the author."""
    is_reported = voice in ("quoted", "indirect")
    if symbol in HEADS and is_reported:
        yield _penalty_arc(weights, "reported", symbol, voice)
    elif symbol == QUOTE:
        yield Arc(symbol, "own" if voice == "quoted" else "quoted")
    elif is_reported:
        yield Arc(symbol, voice)
    elif symbol == REPORT and voice == "own":
        yield Arc(symbol, "indirect")
    else:
        yield Arc(symbol, "just named" if symbol == SELF else "own")


_TRANSDUCER_SPECS = (
    (_insult_arcs, False),
    (_threat_arcs, 0),
    (_target_arcs, (None, 0)),
    (_negation_arcs, 0),
    (_reported_speech_arcs, "own"),
)


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(text.lower().replace("’", "'"))


class ClauseGrammar:
    """The composed grammar for a lexicon of ``insults`` (word to weight) and mitigating-context ``weights``."""

    def __init__(
        self,
        insults: Mapping[str, float],
        weights: Mapping[str, float],
        cues: CueLexicon = CueLexicon(),
    ):
        self._machine = reduce(
            compose,
            (
                build_transducer(start, ALPHABET, partial(arc_fn, weights))
                for arc_fn, start in _TRANSDUCER_SPECS
            ),
        )
        words_by_symbol = {
            VIOLENCE: cues.violence,
            INTENT: cues.intent,
            TARGET: cues.targets,
            NEGATION: cues.negations,
            REPORT: cues.reports,
            SELF: cues.speakers_self,
            QUOTE: _QUOTE_MARKS,
            PAUSE: _COMMAS,
        }
        self._plain = [(WORD, 0.0)]
        self._readings = {
            word: [(symbol, 0.0)]
            for symbol, words in words_by_symbol.items()
            for word in words
        }
        self._readings |= dict.fromkeys(
            cues.figurative_violence,
            [(VIOLENCE, _weight_to_cost(_FIGURATIVE_WEIGHT)), *self._plain],
        )
        # The plural of a known insult inherits the singular's weight unless it has its own.
        insults = {
            **{f"{word}s": insults[word] for word in cues.insults if word in insults},
            **insults,
        }
        for word, weight in insults.items():
            self._readings[word] = [
                *self._readings.get(word, self._plain),
                (INSULT, _weight_to_cost(weight)),
            ]
        self._possible_heads = frozenset(
            (*insults, *cues.violence, *cues.figurative_violence)
        )

    def matches(self, text: str) -> Iterator[dict]:
        """Yield the ``score``, ``tags`` and code point offsets ``begin`` and ``end`` of each matching clause."""
        if self._possible_heads.isdisjoint(_tokenize(text)):
            return
        in_quote = False
        for clause in _CLAUSE_PATTERN.finditer(
            _QUOTATION_OR_MARK_PATTERN.sub(lambda match: match[1] or " ", text)
        ):
            # Carry an open quotation across sentence boundaries.
            tokens = ['"'] * in_quote + _tokenize(clause[0])
            in_quote = sum(map(tokens.count, _QUOTE_MARKS)) % 2 == 1
            if not self._possible_heads.isdisjoint(tokens):
                lattice = [self._readings.get(token, self._plain) for token in tokens]
                cost, tags = find_shortest_path(self._machine, [*lattice, [(END, 0.0)]])
                yield {
                    "score": math.exp(-cost),
                    "tags": tags,
                    "begin": clause.start(),
                    "end": clause.end(),
                }
