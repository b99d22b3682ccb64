"""A grammar for scoring abusive clauses, composed of weighted finite-state transducers.

Each token in a clause is mapped to a tag. Each transducer rewrites the previous transducer's
output tags and multiplies in a weight. A clause's weight is the sum over tokens whose output tag
is `ABUSE`, multiplied by the final weight of the state in which the clause ends.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from functools import reduce

TAGS = range(12)
OTHER, INSULT, INTENSIFIER, HARM, INTENT, SPEAKER, TARGET, NEGATION, REPORT = TAGS[:9]
QUOTE, PAUSE, ABUSE = TAGS[9:]

# Seed lexicon of English insults. Labelled documents extend it in any language and reweight it.
SEED_INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser
    losers moron morons pathetic scum scumbag stupid trash ugly worthless
""".split()

# English words and punctuation with a fixed tag.
FUNCTION_WORDS = {
    INTENSIFIER: "absolute complete damn fucking such total utter",
    HARM: "beat hurt kill murder punch shoot stab strangle",
    INTENT: "going gonna i'll shall should wanna want we'll will",
    SPEAKER: "i i've we we've",
    TARGET: "u ya you you'll you're your yours yourself yourselves",
    NEGATION: "ain't aren't can't don't isn't neither never no nobody nor not won't wouldn't",
    REPORT: "according alleged called calls claimed quoted reported said says shouted told wrote",
    PAUSE: ", :",
}

# Maximum number of other words between an intent or negation cue and the word it applies to.
SCOPE_LENGTH = 2

INTENSIFIED = 1.5
THREATENED = 1.25
TARGETED = 3.0
NEGATED = 0.05
REPORTED = 0.15

# (next state, output tag, weight)
Transition = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer with start state 0. `moves[state][tag]` is a `Transition`."""

    moves: list[list[Transition]]
    final_weights: list[float]

    @classmethod
    def from_rule(
        cls,
        start_state: Hashable,
        transition_fn: Callable[[Hashable, int], Transition],
        final_weight_fn: Callable[[Hashable], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build the transition table for all states reachable from `start_state`."""
        states = [start_state]
        state_ids = {start_state: 0}
        table = []
        while len(table) < len(states):
            transitions = [transition_fn(states[len(table)], tag) for tag in TAGS]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            table.append(
                [
                    (state_ids[next_state], tag, weight)
                    for next_state, tag, weight in transitions
                ]
            )
        return cls(table, [final_weight_fn(state) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return a transducer that applies `other` to this transducer's output."""

        def get_transition(states: tuple[int, int], tag: int) -> Transition:
            self_state, intermediate_tag, self_weight = self.moves[states[0]][tag]
            other_state, output_tag, other_weight = other.moves[states[1]][
                intermediate_tag
            ]
            return (self_state, other_state), output_tag, self_weight * other_weight

        def get_final_weight(states: tuple[int, int]) -> float:
            return self.final_weights[states[0]] * other.final_weights[states[1]]

        return Transducer.from_rule((0, 0), get_transition, get_final_weight)

    def weigh(self, clause: Iterable[tuple[int, float]]) -> float:
        """Compute a clause's weight from the (tag, strength) pair of each token."""
        state, total = 0, 0.0
        for tag, strength in clause:
            state, output_tag, weight = self.moves[state][tag]
            if output_tag == ABUSE:
                total += strength * weight
        return total * self.final_weights[state]


def build_abuse_grammar() -> Transducer:
    """Compose the insult, threat, target, negation and reported speech transducers, in order."""
    stages = (
        Transducer.from_rule(False, _insult_transition),
        Transducer.from_rule(0, _threat_transition),
        Transducer.from_rule(
            False, _target_transition, lambda is_aimed: TARGETED if is_aimed else 1.0
        ),
        Transducer.from_rule(0, _negation_transition),
        Transducer.from_rule((False, False, False), _reported_speech_transition),
    )
    return reduce(Transducer.compose, stages)


def _insult_transition(is_intensified: bool, tag: int) -> Transition:
    if tag == INSULT:
        return False, ABUSE, INTENSIFIED if is_intensified else 1.0
    return tag == INTENSIFIER, tag, 1.0


def _threat_transition(scope: int, tag: int) -> Transition:
    """Tag a harm verb as abuse only within the scope of an intent cue."""
    if tag == HARM and scope:
        return scope, ABUSE, THREATENED
    return _update_scope(scope, tag, INTENT), tag, 1.0


def _target_transition(is_aimed: bool, tag: int) -> Transition:
    return is_aimed or tag == TARGET, tag, 1.0


def _negation_transition(scope: int, tag: int) -> Transition:
    """Downweight abuse within the scope of a negation. A `PAUSE` tag ends the scope."""
    if tag == PAUSE:
        return 0, tag, 1.0
    return (
        _update_scope(scope, tag, NEGATION),
        tag,
        NEGATED if scope and tag == ABUSE else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool, bool], tag: int) -> Transition:
    """Downweight abuse inside quotation marks or after a non-first-person reporting verb."""
    is_reported, is_quoted, follows_speaker = state
    weight = REPORTED if tag == ABUSE and (is_reported or is_quoted) else 1.0
    starts_report = tag == REPORT and not follows_speaker
    return (
        (is_reported or starts_report, is_quoted != (tag == QUOTE), tag == SPEAKER),
        tag,
        weight,
    )


def _update_scope(scope: int, tag: int, cue_tag: int) -> int:
    return (
        SCOPE_LENGTH + 1
        if tag == cue_tag
        else max(0, scope - (tag in (OTHER, SPEAKER)))
    )
