"""A grammar for toxic clauses, composed from six small transducers over word classes.

A plain insult has weight 1, a targeted insult 2, and a threat with stated intent 3. Negation and
reported speech down-weight a match, so "you are not stupid" and "she said you are stupid" score
low. "Take out the trash" does not match, and "I said you are trash" is not treated as reported
speech because the speaker is quoting themselves.
"""

from __future__ import annotations

import functools
from enum import IntEnum, auto

from drawledger.llm.transducers import Arc, Transducer


class Role(IntEnum):
    """Word classes in the grammar. The last three appear only as transducer output."""

    OTHER = 0
    INSULT = auto()
    SLIGHT = auto()
    HARM = auto()
    CLOSING_HARM = auto()
    INTENT = auto()
    TARGET = auto()
    SPEAKER = auto()
    NEGATOR = auto()
    REPORT = auto()
    CONTRAST = auto()
    AIMED_INSULT = auto()
    THREAT = auto()
    MATCH = auto()


# Built-in words for each role, in English, German, French and Spanish. SLIGHT covers common words
# that are insults only when targeted at someone. CLOSING_HARM verbs follow their target.
# "t", "ll" and "n" are the fragments left by tokenizing "isn't", "I'll" and "n'es".
LEXICON = {
    Role.INSULT: "bastard cretin fool idiot idiots imbecile loser losers moron morons scum "
    "dummkopf trottel vollidiot abruti connard imbécile gilipollas idiota imbécil",
    Role.SLIGHT: "clown disgusting dumb jerk pathetic stupid trash vermin worthless "
    "dumm müll widerlich minable ordure stupide asqueroso basura estúpido",
    Role.HARM: "choke destroy hurt kill murder punch shoot stab strangle erschieße töte",
    Role.CLOSING_HARM: "erschießen töten umbringen verprügeln égorger étrangler frapper tuer "
    "apuñalar estrangular golpear matar",
    Role.INTENT: "going gonna ll shall wanna want will werde werden allons vais veux quiero voy",
    Role.TARGET: "her him them u you your yourself bist dich euch te toi tu vous eres usted",
    Role.SPEAKER: "i we ich wir je nous yo",
    Role.NEGATOR: "never nobody not t kein nicht nie jamais n pas nunca",
    Role.REPORT: "called claimed quoted reported said says wrote nannte sagte schrieb disait "
    "écrivait dijo escribió",
    Role.CONTRAST: "but however yet aber sondern mais pero sino",
}

# A clause must contain at least one of these roles to match.
OFFENSIVE_ROLES = (Role.INSULT, Role.SLIGHT, Role.HARM, Role.CLOSING_HARM)

# Maximum scope, in words, of a target, negator, intent word or harm verb.
CONTEXT_WINDOW = 4

WEIGHTS = {Role.INSULT: 1.0, Role.AIMED_INSULT: 2.0, Role.THREAT: 3.0}
NO_INTENT_FACTOR = 0.25
NEGATION_FACTOR = 0.05
REPORTED_SPEECH_FACTOR = 0.1


def _threat_transition(state: tuple[int, int, bool], symbol: int) -> Arc:
    """Emit a threat for a target shortly after a harm verb. Full weight requires prior intent."""
    intent_scope, harm_scope, has_intent = state
    if symbol == Role.INTENT:
        return Arc((CONTEXT_WINDOW, 0, False), symbol)
    if symbol == Role.HARM:
        return Arc((0, 2, intent_scope > 0), symbol)
    if symbol == Role.TARGET and harm_scope:
        return Arc((0, 0, False), Role.THREAT, 1.0 if has_intent else NO_INTENT_FACTOR)
    return Arc(
        (
            max(intent_scope - 1, 0),
            max(harm_scope - 1, 0),
            has_intent and harm_scope > 1,
        ),
        symbol,
    )


def _verb_final_threat_transition(state: tuple[int, int], symbol: int) -> Arc:
    """Emit a threat for a harm verb shortly after both intent and target: "je vais te tuer"."""
    if symbol == Role.CLOSING_HARM and all(state):
        return Arc((0, 0), Role.THREAT)
    scopes = zip((Role.INTENT, Role.TARGET), state)
    return Arc(
        tuple(
            CONTEXT_WINDOW if symbol == role else max(n - 1, 0) for role, n in scopes
        ),
        symbol,
    )


def _target_transition(reach: int, symbol: int) -> Arc:
    """Mark insults and slights as targeted shortly after a target, threat or targeted insult."""
    if symbol in (Role.INSULT, Role.SLIGHT) and reach:
        return Arc(CONTEXT_WINDOW, Role.AIMED_INSULT)
    return Arc(
        CONTEXT_WINDOW if symbol in (Role.TARGET, Role.THREAT) else max(reach - 1, 0),
        symbol,
    )


def _negation_transition(reach: int, symbol: int) -> Arc:
    """Down-weight matches in a negation scope. Contrast words end it and intent words extend it."""
    if symbol == Role.NEGATOR or symbol == Role.INTENT and reach:
        return Arc(CONTEXT_WINDOW, symbol)
    next_state = 0 if symbol == Role.CONTRAST else max(reach - 1, 0)
    return Arc(
        next_state, symbol, NEGATION_FACTOR if reach and symbol in WEIGHTS else 1.0
    )


def _reported_speech_transition(state: int, symbol: int) -> Arc:
    """Down-weight matches after a reporting verb, until a contrast word or the end of the clause.

    Reporting verbs whose subject is the speaker are ignored.
    """
    if state == Role.REPORT and symbol != Role.CONTRAST:
        return Arc(state, symbol, REPORTED_SPEECH_FACTOR if symbol in WEIGHTS else 1.0)
    if symbol == Role.SPEAKER or symbol == Role.REPORT and state != Role.SPEAKER:
        return Arc(symbol, symbol)
    return Arc(Role.OTHER, symbol)


def _match_transition(state: int, symbol: int) -> Arc:
    """Emit a weighted match for each insult or threat."""
    if symbol in WEIGHTS:
        return Arc(state, Role.MATCH, WEIGHTS[symbol])
    return Arc(state, Role.OTHER)


@functools.cache
def grammar() -> Transducer:
    """Build a transducer that reads a clause's roles and emits a weighted match at pattern ends."""
    cascade = (
        (_threat_transition, (0, 0, False)),
        (_verb_final_threat_transition, (0, 0)),
        (_target_transition, 0),
        (_negation_transition, 0),
        (_reported_speech_transition, Role.OTHER),
        (_match_transition, 0),
    )
    transducers = (
        Transducer.from_rule(rule, start, list(Role)) for rule, start in cascade
    )
    return functools.reduce(Transducer.then, transducers)
