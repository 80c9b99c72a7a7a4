"""A grammar for scoring abusive clauses, built from weighted finite-state transducers over word classes.

Each transducer maps every input symbol to an output symbol and a weight. They are composed into one transducer, so
a sentence is scored in a single pass: negation and reported speech first mask the words in their scope, the
remaining threats and insults are scored, and an insult aimed at the addressee gets extra weight.
Weights are summed along the path, and every clause break resets all state except an open quotation.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, IntEnum, auto
from functools import cache, reduce
from typing import NamedTuple


class Symbol(IntEnum):
    """Word classes. Only ``PLAIN_SYMBOLS`` count against a scope; ``lexicon`` lists the words in each class."""

    OTHER = auto()
    # An out-of-vocabulary word that looks like a proper name.
    NAME = auto()
    BREAK = auto()
    QUOTE = auto()
    INSULT = auto()
    # A word that is abusive in some contexts and harmless in others.
    SLIGHT = auto()
    # A common word that is abusive only when it describes a person.
    EPITHET = auto()
    # A verb that is abusive when directed at someone or used as a dismissal.
    CURSE = auto()
    # A violent verb that only takes people as objects, so any name after it is a victim.
    ASSAULT = auto()
    VIOLENCE = auto()
    # A violent verb that also takes opponents and things as objects.
    FORCE = auto()
    # A verb of force that becomes an assault when followed by "up".
    BLOW = auto()
    # A weapon, or a physical condition caused by violence.
    INJURY = auto()
    CONTEST = auto()
    OCCASION = auto()
    DEATH = auto()
    # A participle that implies death only in the passive voice.
    SLAIN = auto()
    INTENT = auto()
    WISH = auto()
    SPEAKER = auto()
    TARGET = auto()
    THIRD_PARTY = auto()
    OWNER = auto()
    OWN = auto()
    # Relatives and body parts are both treated as references to their possessor.
    DEAR = auto()
    BODY = auto()
    ARTICLE = auto()
    # A connective or intensifier.
    LINK = auto()
    COPULA = auto()
    DEFINITE = auto()
    UP = auto()
    AWAY = auto()
    WITHIN = auto()
    PASSIVE = auto()
    NEGATION = auto()
    REPORT = auto()
    HIT = auto()


ABUSIVE_SYMBOLS = (Symbol.INSULT, Symbol.SLIGHT)
VIOLENT_SYMBOLS = (Symbol.ASSAULT, Symbol.VIOLENCE)
VERB_SYMBOLS = (*VIOLENT_SYMBOLS, Symbol.FORCE, Symbol.BLOW)
HARMFUL_SYMBOLS = (
    *ABUSIVE_SYMBOLS,
    *VERB_SYMBOLS,
    Symbol.EPITHET,
    Symbol.CURSE,
    Symbol.DEATH,
    Symbol.SLAIN,
)
LINKING_SYMBOLS = (Symbol.LINK, Symbol.COPULA, Symbol.DEFINITE, Symbol.UP, Symbol.AWAY)
PLAIN_SYMBOLS = (
    Symbol.OTHER,
    Symbol.NAME,
    Symbol.INJURY,
    Symbol.CONTEST,
    Symbol.OCCASION,
    Symbol.WITHIN,
)
DETERMINER_SYMBOLS = (Symbol.DEFINITE, Symbol.ARTICLE, Symbol.OWNER)
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Grammar:
    """Scoring weights for each pattern, and scope sizes (in words) for negation, intent and target matching."""

    insult: float = 1.0
    slight: float = 0.4
    # An epithet or a curse, which is scored only when it has a target.
    taunt: float = 2.4
    threat: float = 3.0
    # Violence against a person with no stated intent, wish or command: "smoking will kill you".
    unintended: float = 0.1
    targeted: float = 2.0
    negated: float = 0.0
    reported: float = 0.1
    negation_reach: int = 2
    intent_reach: int = 3
    victim_reach: int = 2
    evidence_reach: int = 3
    target_reach: int = 4


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer starting in state 0. ``arcs[state][symbol]`` is (next state, output, weight)."""

    arcs: list[dict[Symbol, tuple[int, Symbol, float]]]

    @classmethod
    def from_rule(
        cls, start: Hashable, rule: Callable[[Hashable, Symbol], Arc]
    ) -> Transducer:
        """Build a transducer from a transition function. Arcs are computed lazily, since texts use few of them."""

        class LazyArcs(dict):
            def __init__(self, state: Hashable):
                self.state = state

            def __missing__(self, symbol: Symbol) -> tuple[int, Symbol, float]:
                next_state, output, weight = rule(self.state, symbol)
                with lock:
                    if next_state not in state_ids:
                        state_ids[next_state] = len(arcs)
                        arcs.append(LazyArcs(next_state))
                return self.setdefault(symbol, (state_ids[next_state], output, weight))

        state_ids = {start: 0}
        arcs = [LazyArcs(start)]
        lock = threading.Lock()
        return cls(arcs)

    def compose(self, second: Transducer) -> Transducer:
        """Return a transducer that feeds this one's output into ``second`` and sums their weights."""

        def transition(states: tuple[int, int], symbol: Symbol) -> Arc:
            first_state, first_output, first_weight = self.arcs[states[0]][symbol]
            second_state, output, second_weight = second.arcs[states[1]][first_output]
            return (first_state, second_state), output, first_weight + second_weight

        return Transducer.from_rule((0, 0), transition)

    def clause_weights(self, symbols: Iterable[Symbol]) -> Iterator[float]:
        """Yield the total weight of each clause in a sentence."""
        state, total = 0, 0.0
        for symbol in symbols:
            state, _, weight = self.arcs[state][symbol]
            total += weight
            if symbol is Symbol.BREAK:
                yield total
                total = 0.0
        yield total


@cache
def clause_machine(grammar: Grammar) -> Transducer:
    return reduce(
        Transducer.compose,
        [
            build(grammar)
            for build in (negation, reported_speech, threat, insult, target)
        ],
    )


def negation(grammar: Grammar) -> Transducer:
    """Build a transducer that masks the first harmful word in a negation's scope: "you are not an idiot".

    A new first-person statement ends the scope, and direct address is not masked: "don't go you idiot".
    """

    def transition(state: tuple[int, bool], symbol: Symbol) -> Arc:
        scope, is_direct_address = state
        if symbol is Symbol.NEGATION:
            return (grammar.negation_reach, False), Symbol.LINK, 0.0
        if (
            scope
            and symbol in HARMFUL_SYMBOLS
            and not (is_direct_address and symbol in ABUSIVE_SYMBOLS)
        ):
            return (0, False), Symbol.OTHER, grammar.negated
        scope = (
            0
            if symbol is Symbol.SPEAKER or symbol in HARMFUL_SYMBOLS
            else _decrement_scope(scope, symbol)
        )
        return (scope, scope > 0 and symbol is Symbol.TARGET), symbol, 0.0

    return Transducer.from_rule((0, False), transition)


class _Voice(Enum):
    UNKNOWN = auto()
    # The speaker is the subject, but no reporting verb has been seen yet.
    SUBJECT = auto()
    OWN = auto()
    OTHERS = auto()


def reported_speech(grammar: Grammar) -> Transducer:
    """Build a transducer that masks harmful words in quoted or reported speech: "they called me an idiot".

    The speaker's own words still count: "I said you are an idiot" is not masked, but "I was called an idiot" is.
    """

    def transition(state: tuple[_Voice | None, _Voice], symbol: Symbol) -> Arc:
        quote_voice, voice = state
        if symbol is Symbol.QUOTE:
            new_quote_voice = _Voice.OWN if voice is _Voice.OWN else _Voice.OTHERS
            return (
                (None if quote_voice else new_quote_voice, _Voice.UNKNOWN),
                Symbol.OTHER,
                0.0,
            )
        if symbol in HARMFUL_SYMBOLS and _Voice.OTHERS in state:
            return (
                state,
                Symbol.OTHER,
                grammar.reported if symbol in ABUSIVE_SYMBOLS else 0.0,
            )
        if voice is _Voice.OTHERS:
            voice = _Voice.UNKNOWN if symbol is Symbol.BREAK else voice
        elif symbol is Symbol.REPORT:
            voice = _Voice.OWN if voice is _Voice.SUBJECT else _Voice.OTHERS
        elif symbol is Symbol.SPEAKER:
            voice = _Voice.SUBJECT
        elif symbol not in (
            *LINKING_SYMBOLS,
            *(
                [Symbol.TARGET, Symbol.BREAK]
                if voice is _Voice.OWN
                else [Symbol.INTENT]
            ),
        ):
            voice = _Voice.UNKNOWN
        return (quote_voice, voice), symbol, 0.0

    return Transducer.from_rule((None, _Voice.UNKNOWN), transition)


def threat(grammar: Grammar) -> Transducer:
    stages = (
        _build_self_reference_transducer(),
        _build_noun_usage_transducer(),
        _build_death_wish_transducer(grammar),
        _build_wanted_dead_transducer(grammar),
        _build_violence_transducer(grammar),
    )
    return reduce(Transducer.compose, stages)


def insult(grammar: Grammar) -> Transducer:
    """Build a transducer that scores name-calling and curses, then scores other abusive words and emits ``HIT``."""
    weights = {Symbol.INSULT: grammar.insult, Symbol.SLIGHT: grammar.slight}

    def transition(state: int, symbol: Symbol) -> Arc:
        return (
            (state, Symbol.HIT, weights[symbol])
            if symbol in weights
            else (state, symbol, 0.0)
        )

    return (
        _build_name_calling_transducer(grammar)
        .compose(_build_curse_transducer(grammar))
        .compose(Transducer.from_rule(0, transition))
    )


def target(grammar: Grammar) -> Transducer:
    """Build a transducer that adds weight when only linking words separate a hit and the addressee, in either order."""

    def transition(state: tuple[Symbol, int], symbol: Symbol) -> Arc:
        last_match, scope = state
        if symbol not in (Symbol.HIT, Symbol.TARGET):
            scope = (
                max(scope - 1, 0)
                if symbol in (*LINKING_SYMBOLS, Symbol.ARTICLE, Symbol.PASSIVE)
                else 0
            )
            return (last_match if scope else Symbol.OTHER, scope), symbol, 0.0
        if scope and last_match is not symbol:
            return (Symbol.OTHER, 0), symbol, grammar.targeted
        return (symbol, grammar.target_reach), symbol, 0.0

    return Transducer.from_rule((Symbol.OTHER, 0), transition)


def _build_self_reference_transducer() -> Transducer:
    """Build a transducer that excludes the speaker's own body as a victim: "I will break my neck".

    It also normalizes ``OWN`` to ``OWNER`` and ``BODY`` to ``DEAR``, so later stages treat all possessors the same.
    """
    replacements = {Symbol.OWN: Symbol.OWNER, Symbol.BODY: Symbol.DEAR}

    def transition(after_own: bool, symbol: Symbol) -> Arc:
        return (
            symbol is Symbol.OWN,
            (
                Symbol.OTHER
                if after_own and symbol is Symbol.BODY
                else replacements.get(symbol, symbol)
            ),
            0.0,
        )

    return Transducer.from_rule(False, transition)


def _build_noun_usage_transducer() -> Transducer:
    """Build a transducer that masks a verb after a determiner: "the murder he saw", "the screw you lost"."""

    def transition(after_determiner: bool, symbol: Symbol) -> Arc:
        output = (
            Symbol.OTHER
            if after_determiner and symbol in (*VERB_SYMBOLS, Symbol.CURSE)
            else symbol
        )
        return symbol in DETERMINER_SYMBOLS, output, 0.0

    return Transducer.from_rule(False, transition)


def _build_name_calling_transducer(grammar: Grammar) -> Transducer:
    """Build a transducer that scores epithets applied to the addressee: "you are such a pig", "you people are vermin".

    A noun immediately after the epithet cancels the weight: "you are a pig farmer".
    """

    def transition(state: str, symbol: Symbol) -> Arc:
        if symbol is Symbol.TARGET:
            return "addressed", symbol, 0.0
        if state == "addressed" and symbol in (*LINKING_SYMBOLS, Symbol.THIRD_PARTY):
            return "described" if symbol is Symbol.COPULA else state, symbol, 0.0
        if state == "described" and symbol in (
            Symbol.LINK,
            Symbol.ARTICLE,
            *ABUSIVE_SYMBOLS,
        ):
            return state, symbol, 0.0
        if state == "described" and symbol is Symbol.EPITHET:
            return "called", symbol, grammar.taunt
        return (
            "idle",
            symbol,
            -grammar.taunt if (state, symbol) == ("called", Symbol.OTHER) else 0.0,
        )

    return Transducer.from_rule("idle", transition)


def _build_curse_transducer(grammar: Grammar) -> Transducer:
    """Build a transducer that scores curses aimed at the addressee and dismissals: "screw you", "piss off".

    A following word that indicates ordinary verb usage cancels the weight: "screw off the lid", "it may piss you off".
    """
    cancel_symbols = {
        "thrown": (Symbol.AWAY, Symbol.UP),
        "dismissed": DETERMINER_SYMBOLS,
    }

    def transition(state: str, symbol: Symbol) -> Arc:
        if symbol is Symbol.CURSE:
            return "cursing", symbol, 0.0
        if state == "cursing" and symbol in (Symbol.TARGET, Symbol.AWAY):
            return (
                "thrown" if symbol is Symbol.TARGET else "dismissed",
                symbol,
                grammar.taunt,
            )
        return (
            "idle",
            symbol,
            -grammar.taunt if symbol in cancel_symbols.get(state, ()) else 0.0,
        )

    return Transducer.from_rule("idle", transition)


class _ThreatState(NamedTuple):
    """Match state: the current ``step``, remaining scope (``reach``), ``verb``, and ``weight`` to add for a victim."""

    step: str
    reach: int = 0
    verb: Symbol | None = None
    weight: float = 0.0


_IDLE_STATE = _ThreatState("idle")


def _build_violence_transducer(grammar: Grammar) -> Transducer:
    """Build a transducer that scores violence against a person: "I will hurt all of you", "kill him", "his little son".

    The verb is a threat if the speaker states an intent or wish, or opens a clause with it as an imperative. An
    object that is not a person ends the match, as in "kill your battery". ``_get_victim_transition`` and
    ``_get_idiom_transition`` handle the transitions after the verb.
    """

    def transition(state: _ThreatState, symbol: Symbol) -> Arc:
        if symbol is Symbol.BREAK:
            return _ThreatState("opening"), symbol, 0.0
        if symbol in VERB_SYMBOLS:
            is_intended = (
                state.step == "willed"
                or state.step == "opening"
                and symbol in VIOLENT_SYMBOLS
            )
            return (
                _ThreatState(
                    "verb",
                    0,
                    symbol,
                    grammar.threat if is_intended else grammar.unintended,
                ),
                Symbol.OTHER,
                0.0,
            )
        if result := _get_victim_transition(
            grammar, state, symbol
        ) or _get_idiom_transition(grammar, state, symbol):
            return result[0], symbol, result[1]
        if (
            symbol is Symbol.WISH
            or symbol is Symbol.INTENT
            and state.step in ("speaking", "willed")
        ):
            return _ThreatState("willed", grammar.intent_reach), symbol, 0.0
        # "Gonna hurt you" omits the subject, but a subject after the intent word marks a question: "will it hurt you".
        if symbol is Symbol.INTENT and state.step == "opening":
            return _ThreatState("willed"), symbol, 0.0
        if symbol is Symbol.SPEAKER:
            return _ThreatState("speaking"), symbol, 0.0
        if scope := _decrement_scope(state.reach, symbol):
            return state._replace(reach=scope), symbol, 0.0
        return (
            (
                state
                if symbol in (*LINKING_SYMBOLS, *ABUSIVE_SYMBOLS)
                and state.step != "struck"
                else _IDLE_STATE
            ),
            symbol,
            0.0,
        )

    return Transducer.from_rule(_ThreatState("opening"), transition)


def _get_victim_transition(
    grammar: Grammar, state: _ThreatState, symbol: Symbol
) -> tuple[_ThreatState, float] | None:
    """Return the next state and weight while matching a verb's victim, or None if no transition applies.

    An object that could be an opponent or a thing needs more evidence. "Beat them" (sport) and "kill Firefox"
    (computing) do not match, but "beat them up", "beat him to death", "shoot Anna with a rifle" and
    "kill Anna and her son" do.
    """
    step, _, verb, weight = state
    if step == "verb":
        if symbol is Symbol.UP and verb is Symbol.BLOW:
            return state._replace(verb=Symbol.ASSAULT), 0.0
        if (
            symbol is Symbol.TARGET
            or symbol is Symbol.THIRD_PARTY
            and verb in VIOLENT_SYMBOLS
        ):
            return state._replace(step="struck"), weight
        if symbol is Symbol.NAME and verb is Symbol.ASSAULT:
            return _IDLE_STATE, weight
        if symbol is Symbol.OWNER:
            return _ThreatState("owner", grammar.victim_reach, None, weight), 0.0
        if symbol in (Symbol.THIRD_PARTY, Symbol.NAME):
            return state._replace(step="doubtful", reach=grammar.evidence_reach), 0.0
    elif step == "owner" and symbol in (Symbol.DEAR, Symbol.THIRD_PARTY):
        return _IDLE_STATE, weight
    elif step == "doubtful":
        if (
            symbol in (Symbol.DEATH, Symbol.DEAR, Symbol.INJURY)
            or symbol is Symbol.UP
            and verb is Symbol.BLOW
        ):
            return _IDLE_STATE, weight
        if symbol is Symbol.WITHIN:
            return _IDLE_STATE, 0.0
    return None


def _get_idiom_transition(
    grammar: Grammar, state: _ThreatState, symbol: Symbol
) -> tuple[_ThreatState, float] | None:
    """Return the next state and weight adjustment for an idiom after the victim, or None if no transition applies.

    A second object cancels the weight ("shoot you an email") unless it is a time expression ("some day"). For
    ``FORCE`` and ``BLOW`` verbs, a particle ("cut you off") or a contest ("beat you at chess") also cancels it.
    """
    step, _, verb, weight = state
    if step == "struck":
        if symbol is Symbol.ARTICLE:
            return _ThreatState("given", grammar.victim_reach, None, weight), -weight
        if symbol is Symbol.AWAY and verb not in VIOLENT_SYMBOLS:
            return _IDLE_STATE, -weight
        if symbol is Symbol.WITHIN and verb not in VIOLENT_SYMBOLS:
            return _ThreatState("setting", grammar.victim_reach, None, weight), 0.0
    elif (step, symbol) == ("given", Symbol.OCCASION):
        return _IDLE_STATE, weight
    elif (step, symbol) == ("setting", Symbol.CONTEST):
        return _IDLE_STATE, -weight
    return None


def _build_death_wish_transducer(grammar: Grammar) -> Transducer:
    """Build a transducer that scores a death word right after a wish and a person.

    Examples: "I hope you die", "they should be shot".
    """

    def transition(state: tuple[bool, bool, bool], symbol: Symbol) -> Arc:
        has_wish, has_person, is_passive = state
        if symbol is Symbol.WISH:
            return (True, has_person, False), symbol, 0.0
        if symbol in (Symbol.TARGET, Symbol.THIRD_PARTY, Symbol.DEAR):
            return (has_wish, True, False), symbol, 0.0
        if symbol in (
            *LINKING_SYMBOLS,
            Symbol.PASSIVE,
            Symbol.INTENT,
            Symbol.OWNER,
            *ABUSIVE_SYMBOLS,
        ):
            return (has_wish, has_person, symbol is Symbol.PASSIVE), symbol, 0.0
        implies_death = symbol is Symbol.DEATH or symbol is Symbol.SLAIN and is_passive
        return (
            (False, False, False),
            symbol,
            grammar.threat if has_wish and has_person and implies_death else 0.0,
        )

    return Transducer.from_rule((False, False, False), transition)


def _build_wanted_dead_transducer(grammar: Grammar) -> Transducer:
    """Build a transducer that scores phrases like "I want you dead". A following noun cancels it: "dead centre"."""
    pattern = [
        (Symbol.SPEAKER,),
        (Symbol.INTENT,),
        (Symbol.TARGET, Symbol.THIRD_PARTY, Symbol.DEAR),
        (Symbol.SLAIN,),
    ]

    def transition(position: int, symbol: Symbol) -> Arc:
        if position == len(pattern):
            return (
                0,
                symbol,
                (
                    -grammar.threat
                    if symbol in (Symbol.OTHER, *DETERMINER_SYMBOLS)
                    else 0.0
                ),
            )
        if symbol in pattern[position]:
            return (
                position + 1,
                symbol,
                grammar.threat if symbol is Symbol.SLAIN else 0.0,
            )
        return (
            (
                position
                if symbol in (Symbol.LINK, Symbol.OWNER)
                else int(symbol is Symbol.SPEAKER)
            ),
            symbol,
            0.0,
        )

    return Transducer.from_rule(0, transition)


def _decrement_scope(reach: int, symbol: Symbol) -> int:
    return 0 if symbol is Symbol.BREAK else max(reach - (symbol in PLAIN_SYMBOLS), 0)
