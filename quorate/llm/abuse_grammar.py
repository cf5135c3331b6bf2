"""A weighted finite-state grammar for scoring abusive clauses, composed of five transducers.

The input is a clause represented as a sequence of token classes. The first two transducers may label a token as an
insult or a threat. The other three require exactly one label per path and weight it by context. Weights are multiplied
along a path and summed across paths, so a clause's score is the sum of the severity scores of its abusive tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import cache, reduce

TOKEN_CLASSES = (
    "other",
    "abusive",
    "violent",
    "intent",
    "target",
    "negator",
    "speaker",
    "reporter",
    "quote",
    "pause",
)
ABUSE_LABELS = ("insult", "threat")

# Fixed lexicons for the closed word classes in English, Spanish, French and German. Abusive words are learned instead.
CLASS_WORDS = {
    "violent": """kill murder shoot stab strangle hurt punch torture matar golpear disparar apuñalar
        tuer frapper étrangler poignarder töten umbringen erschießen verprügeln""",
    "intent": "will shall gonna going wanna want voy vamos quiero vais allons veux werde werden",
    "target": "you your yours yourself yourselves tú eres usted ustedes tu toi vous du dich dir dein deine euch",
    "negator": "not no never neither nor nobody cannot nunca jamás tampoco pas jamais nicht kein keine nie niemals",
    "speaker": "i we yo nosotros je j nous ich wir",
    "reporter": """said says wrote writes called calls claimed claims quoted reported shouted told
        dijo dice escribió llamó dit écrit traité sagte sagt schrieb nannte""",
    "quote": '"',
    "pause": ", : but pero mais aber sondern",
}
WORD_TO_CLASS = {
    word: token_class
    for token_class, words in CLASS_WORDS.items()
    for word in words.split()
}

# Wide enough to treat both "I told you" and "I have told you" as first-person rather than reported speech.
SPEAKER_WINDOW_WORDS = 2

Arcs = Iterable[tuple[str, Hashable, float]]


@dataclass(frozen=True)
class GrammarWeights:
    """Weight multipliers for an abusive token in each context, and the context window size in tokens (``reach``)."""

    unaimed_insult: float = 0.5
    unaimed_threat: float = 0.02
    threat_without_intent: float = 0.5
    negated: float = 0.05
    reported: float = 0.1
    reach: int = 4


class Transducer:
    """A weighted finite-state transducer over the states reachable from ``start``.

    ``transition(state, symbol)`` yields (output, next state, weight) arcs, and ``final(state)`` is the final weight.
    """

    def __init__(
        self,
        start: Hashable,
        transition: Callable[[Hashable, str], Arcs],
        final: Callable[[Hashable], float],
    ):
        state_ids, states = {start: 0}, [start]
        self.arcs: list[dict[str, list[tuple[str, int, float]]]] = []
        for state in states:
            self.arcs.append({symbol: [] for symbol in TOKEN_CLASSES + ABUSE_LABELS})
            for symbol, arcs in self.arcs[-1].items():
                for output, next_state, weight in transition(state, symbol):
                    if next_state not in state_ids:
                        state_ids[next_state] = len(states)
                        states.append(next_state)
                    arcs.append((output, state_ids[next_state], weight))
        self.finals = [final(state) for state in states]

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], symbol: str) -> Arcs:
            for intermediate_symbol, left_state, left_weight in self.arcs[state[0]][
                symbol
            ]:
                for output, right_state, right_weight in other.arcs[state[1]][
                    intermediate_symbol
                ]:
                    yield output, (left_state, right_state), left_weight * right_weight

        return Transducer(
            (0, 0),
            transition,
            lambda state: self.finals[state[0]] * other.finals[state[1]],
        )

    def weigh(self, clause: Iterable[tuple[str, float]]) -> float:
        """Sum all path weights for (class, strength) pairs. Strength applies only on arcs that emit an abuse label."""
        forward_weights = {0: 1.0}
        for symbol, strength in clause:
            next_weights = defaultdict(float)
            for state, state_weight in forward_weights.items():
                for output, next_state, weight in self.arcs[state][symbol]:
                    next_weights[next_state] += (
                        state_weight
                        * weight
                        * (strength if output in ABUSE_LABELS else 1.0)
                    )
            forward_weights = next_weights
        return sum(
            state_weight * self.finals[state]
            for state, state_weight in forward_weights.items()
        )


def build_abuse_cascade(weights: GrammarWeights) -> list[Transducer]:
    """Build the insult, threat, target, negation and reported speech transducers, in that order."""

    def update_scope(remaining: int, symbol: str, trigger: str) -> int:
        """Return the number of tokens left in the trigger's scope. A pause or quotation mark ends the scope."""
        if symbol == trigger:
            return weights.reach
        return 0 if symbol in ("pause", "quote") else max(remaining - 1, 0)

    def tag_insult(state: None, symbol: str) -> Arcs:
        if symbol in TOKEN_CLASSES:
            yield symbol, state, 1.0
        if symbol == "abusive":
            yield "insult", state, 1.0

    def tag_threat(scope: int, symbol: str) -> Arcs:
        yield symbol, update_scope(scope, symbol, "intent"), 1.0
        if symbol == "violent":
            yield "threat", 0, 1.0 if scope else weights.threat_without_intent

    def match_target(state: tuple[str, int], symbol: str) -> Arcs:
        phase, scope = state
        if symbol in ABUSE_LABELS:
            if phase == "unmarked":
                yield symbol, ("aimed", 0) if scope else (symbol, weights.reach), 1.0
        elif phase == "unmarked":
            yield symbol, (phase, update_scope(scope, symbol, "target")), 1.0
        elif scope and symbol == "target":
            yield symbol, ("aimed", 0), 1.0
        else:
            yield symbol, (phase, update_scope(scope, symbol, phase)), 1.0

    def discount_negation(scope: int, symbol: str) -> Arcs:
        yield symbol, update_scope(scope, symbol, "negator"), (
            weights.negated if scope and symbol in ABUSE_LABELS else 1.0
        )

    def discount_reported_speech(
        state: tuple[bool, str | None, int], symbol: str
    ) -> Arcs:
        """Downweight quoted or reported abuse.

        Only speech attributed to someone else counts as reported. It ends at the first pause after it begins.
        """
        in_quotes, report_phase, speaker_scope = state
        weight = (
            weights.reported
            if (in_quotes or report_phase) and symbol in ABUSE_LABELS
            else 1.0
        )
        if symbol == "reporter" and not speaker_scope:
            report_phase = "announced"
        elif symbol == "quote" or symbol == "pause" and report_phase != "announced":
            report_phase = None
        elif report_phase:
            report_phase = "begun"
        speaker_scope = (
            SPEAKER_WINDOW_WORDS if symbol == "speaker" else max(speaker_scope - 1, 0)
        )
        yield symbol, (
            in_quotes != (symbol == "quote"),
            report_phase,
            speaker_scope,
        ), weight

    final_weights = {
        "unmarked": 0.0,
        "aimed": 1.0,
        "insult": weights.unaimed_insult,
        "threat": weights.unaimed_threat,
    }
    return [
        Transducer(None, tag_insult, lambda _: 1.0),
        Transducer(0, tag_threat, lambda _: 1.0),
        Transducer(
            ("unmarked", 0), match_target, lambda state: final_weights[state[0]]
        ),
        Transducer(0, discount_negation, lambda _: 1.0),
        Transducer((False, None, 0), discount_reported_speech, lambda _: 1.0),
    ]


@cache
def abuse_grammar(weights: GrammarWeights) -> Transducer:
    return reduce(Transducer.compose, build_abuse_cascade(weights))
