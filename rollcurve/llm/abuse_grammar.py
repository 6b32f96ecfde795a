"""A grammar for abusive clauses, composed from five finite-state transducers.

The input is the word class sequence of one clause. ``target`` and ``threat`` rewrite classes based on context,
``insult`` and ``threat`` emit a weighted ``MATCH``, and ``negation`` and ``reported_speech`` scale its weight.
"""

from functools import reduce

from rollcurve.llm.transducers import Arc, Transducer

OTHER, INSULT, HARM, TARGET, INTENT, NEGATION, REPORT, QUOTE = WORD_CLASSES = (
    "other",
    "insult",
    "harm",
    "target",
    "intent",
    "negation",
    "report",
    "quote",
)
AIMED_INSULT, MATCH = "aimed insult", "match"
_ALPHABET = (*WORD_CLASSES, AIMED_INSULT, MATCH)

# Seed lexicon for each class in English, German, French and Spanish. "t" and "ll" come from tokenizing
# "isn't" and "I'll". Additional insults are learned from labeled data.
WORDS_BY_CLASS = {
    INSULT: "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid trash worthless arschloch dummkopf trottel abruti connard imbécile "
    "estúpido gilipollas idiota imbécil",
    HARM: "beat choke destroy hurt kill murder punch shoot stab strangle töte töten umbringen frapper tuer matar",
    TARGET: "you your yourself him her them du dich dir tu toi vous tú usted",
    INTENT: "gonna going ll shall will werde vais voy",
    NEGATION: "hardly neither never no nobody nor not t kein keine nicht nie jamais pas nunca",
    REPORT: "alleged called claimed quoted reported said says shouted told wrote nannte sagte dit dijo llamó",
}

# Log-odds that a match adds to a very short text, plus multipliers for negation and reported speech.
DEFAULT_WEIGHTS = {
    "insult": 3.0,
    "aimed": 2.0,
    "threat": 3.5,
    "intent": 2.0,
    "negated": 0.1,
    "reported": 0.25,
}

# Scope of each context cue, as the number of following words it applies to.
_TARGET_REACH = 5
_HARM_REACH = 3
_NEGATION_REACH = 4


def _update_remaining_scope(scope_size: int, remaining: int, should_reset: bool) -> int:
    return scope_size if should_reset else max(remaining - 1, 0)


def target() -> Transducer:
    """Mark an insult as targeted when it closely follows a reference to a person: "you are such an idiot"."""

    def transition(remaining: int, symbol: str) -> Arc:
        next_state = _update_remaining_scope(_TARGET_REACH, remaining, symbol == TARGET)
        return (
            Arc(next_state, AIMED_INSULT, ("aimed",))
            if symbol == INSULT and remaining
            else Arc(next_state, symbol)
        )

    return Transducer.build(_ALPHABET, 0, transition)


def insult() -> Transducer:
    """Emit a match for every insult."""

    def transition(state: int, symbol: str) -> Arc:
        return (
            Arc(state, MATCH, ("insult",))
            if symbol in (INSULT, AIMED_INSULT)
            else Arc(state, symbol)
        )

    return Transducer.build(_ALPHABET, 0, transition)


def threat() -> Transducer:
    """Match harm to a person, weighted higher with stated intent: "I will hurt you", but not "kill the process"."""

    def transition(state: tuple[bool, int], symbol: str) -> Arc:
        has_intent, remaining = state
        next_state = has_intent or symbol == INTENT, _update_remaining_scope(
            _HARM_REACH, remaining, symbol == HARM
        )
        if symbol == TARGET and remaining:
            return Arc(
                next_state, MATCH, ("threat", "intent") if has_intent else ("threat",)
            )
        return Arc(next_state, symbol)

    return Transducer.build(_ALPHABET, (False, 0), transition)


def negation() -> Transducer:
    """Down-weight a match that closely follows a negation: "you are not stupid"."""

    def transition(remaining: int, symbol: str) -> Arc:
        factors = ("negated",) if symbol == MATCH and remaining else ()
        return Arc(
            _update_remaining_scope(_NEGATION_REACH, remaining, symbol == NEGATION),
            symbol,
            factors,
        )

    return Transducer.build(_ALPHABET, 0, transition)


def reported_speech() -> Transducer:
    """Down-weight a match after a reporting verb or inside quotation marks: "they called him a fool"."""

    def transition(state: tuple[bool, bool], symbol: str) -> Arc:
        is_reported, is_quoted = state
        factors = ("reported",) if symbol == MATCH and any(state) else ()
        return Arc(
            (is_reported or symbol == REPORT, is_quoted != (symbol == QUOTE)),
            symbol,
            factors,
        )

    return Transducer.build(_ALPHABET, (False, False), transition)


def build_abuse_grammar() -> Transducer:
    return reduce(
        Transducer.compose,
        [target(), insult(), threat(), negation(), reported_speech()],
    )
