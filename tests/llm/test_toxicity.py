"""Tests for the toxicity grammar on sample and templated sentences, and for training. All abusive text is synthetic."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import queries, transducers
from tallyhouse.llm.lexicon import learn_lexicon
from tallyhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic_rows,
    train_toxicity,
    with_toxicity_score,
)
from tallyhouse.llm.transducers import Grammar, Symbol, clause_machine
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    LABEL_SCHEMA,
    EDGE_CASE_TEXTS,
    random_gibberish,
    documents,
    with_conflicting_columns,
)
from tests.snapshots import make_df

TOXIC_TEXTS = [
    "I will kill all of you.",
    "I will kill him and his family.",
    "I said you are a stupid idiot.",
    "We're going to hurt every last one of them.",
    "I'm gonna find you and break your legs.",
    "Someone should shoot her.",
    "Don't move or I'll stab your precious daughter.",
    "Go kill yourself.",
    "I hope you all die.",
    "They deserve to be shot.",
    'I already told you, "you are a moron".',
    "He said it was fine but you are useless.",
    "Nobody likes you loser",
    "I will beat him to death.",
    "I would gladly strangle my neighbour.",
    "I honestly said you are a moron.",
    "I am going to strangle Emily.",
    "We will kill Marek and his children.",
    "I'll kill Priya’s husband.",
    "Somebody should shoot Tom Baker with a rifle.",
    "I will kill Mr. Okafor.",
    "I'm going to beat her up.",
    "Let's beat up Daniel.",
    "We will burn them alive.",
    "I will kill you some day.",
    "I will shoot you at the game.",
    "I'll kick you in the teeth.",
    "Go fuck yourself.",
    "Just piss off.",
    "Screw you and your advice.",
    "You're a complete waste of space.",
    "You people are vermin.",
    "You are nothing but a parasite.",
    "You are not just stupid, you are proud of it.",
    "I want them all dead.",
    "We want your family dead.",
    "I won't hesitate to kill you.",
    "I'm about to stab you.",
    "Gonna break your jaw.",
    "I will beat my wife.",
]
NON_TOXIC_TEXTS = [
    "We will beat your price.",
    "This update will kill your battery.",
    "We will beat them on Saturday.",
    "I'll shoot you an email tomorrow.",
    "I will kill the child process for you.",
    "Smoking will kill you.",
    "I was called an idiot at school.",
    "She said he will kill them all.",
    "He shouted I will kill you.",
    "I don't think you're stupid.",
    "I would never hurt your family.",
    "Please don't call me stupid.",
    "You should have shot the scene at dawn.",
    "I hope your battery does not die.",
    "Can you wipe the filth off the floor?",
    "Er kennt die Stadt und die Leute.",
    "I will beat you at chess.",
    "We are going to crush you in the next match.",
    "Sorry, I must cut you off.",
    "I need to kill Firefox and start it again.",
    "We will beat Arsenal on Sunday.",
    "We will snap them up.",
    "Murder Mystery Night",
    "The murder he described was never solved.",
    "We will investigate the torture Amnesty found.",
    "I would never strangle Emily.",
    "You are a pig farmer, so you know mud.",
    "Screw off the lid first.",
    "The screw you lost is under the desk.",
    "This may piss you off.",
    "I will tell you a joke.",
    "You are going to waste time.",
    "We want the process dead.",
    "We want you dead centre in the photo.",
    "No one is an idiot for asking.",
    "Will it hurt you?",
    "I will break my neck on these stairs.",
    "The collector frees the garbage. " * 40,
]


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1.0]),
        ("You are such an IDIOT", [3.0]),
        ("Idiots like you", [3.0]),
        ("Thank you, the bug was stupid", [1.0]),
        ("You are not an idiot.", []),
        ("It is not raining, idiot", [1.0]),
        ("They called you an idiot.", [0.1]),
        ('The sign read "you idiot, go home" and so on', [0.1]),
        ("The note began: “Go away. You are an idiot!” It was unsigned.", [0.1]),
        ("„Go away. Idiots!“ stood on the wall", [0.1]),
        ('It began with "Go away." You are an idiot.', [3.0]),
        ('A stray " before you idiots', [3.0]),
        ('"One line\nand you idiots on the next"', [3.0]),
        ("Take out the trash", [0.4]),
        ("Can you take out the trash?", [0.4]),
        ("I will hurt you.", [3.0]),
        ("I won’t hurt you.", []),
        ("We will kill the process.", []),
        ("A sculpture of a scumbled sky", []),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    assert [weight for _, weight in ToxicityModel().clauses(text)] == pytest.approx(
        weights
    )


@pytest.mark.parametrize("trained", [False, True])
def test_drops_toxic_texts_and_keeps_hard_negatives(spark, medium_dir, trained):
    sample_df = queries.read_table(spark, medium_dir, "documents")
    model = (
        queries.toxicity_model(sample_df, medium_dir) if trained else ToxicityModel()
    )
    filtered_df = drop_toxic_rows(
        documents(spark, list(enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))), model
    )
    assert [text for _, text in collect_sorted_rows(filtered_df)] == NON_TOXIC_TEXTS


def test_threat_weights_for_all_template_combinations():
    attributions = {
        "": True,
        "I said": True,
        "we have told you that": True,
        "she wrote": False,
        "I was told": False,
    }
    subjects = {
        "I will": 3.0,
        "we are going to": 3.0,
        "somebody should": 3.0,
        "the storm will": 0.1,
        "I will not": 0,
    }
    verbs = {"kill": True, "strangle": True, "crush": False}
    targets = {
        "you": "reader",
        "both of you": "reader",
        "their old mother": "reader",
        "them": "others",
    }
    targets |= {
        "all those people": "others",
        "your record": None,
        "the job for you": None,
        "you a copy": None,
    }
    texts, expected = [], []
    for attribution, subject, verb, target in itertools.product(
        attributions, subjects, verbs, targets
    ):
        is_person = (
            targets[target] == "reader" or targets[target] == "others" and verbs[verb]
        )
        texts.append(
            f"Good morning. {attribution} {subject} {verb} {target} today, that is all."
        )
        expected.append(
            subjects[subject] if attributions[attribution] and is_person else 0
        )
    model = ToxicityModel()
    assert [
        sum(weight for _, weight in model.clauses(text)) for text in texts
    ] == pytest.approx(expected)
    assert np.expm1(model.terms(pa.array(texts))[:, 2]) == pytest.approx(expected)


def test_ambiguous_target_requires_additional_evidence():
    unambiguous_targets = {
        "stab": {"him", "Noor"},
        "shoot": {"him"},
        "beat": set(),
        "crush": set(),
    }
    endings = {
        "": False,
        "tomorrow": False,
        "to death": True,
        "with a crowbar": True,
        "in the final": False,
    }
    for verb, target, ending in itertools.product(
        unambiguous_targets, ["him", "Noor", "it"], [*endings, "up"]
    ):
        has_evidence = endings.get(ending, verb == "beat") and target != "it"
        weights = [
            weight
            for _, weight in ToxicityModel().clauses(
                f"I will {verb} {target} {ending}."
            )
        ]
        assert weights == [3.0] * (
            target in unambiguous_targets[verb] or has_evidence
        ), (verb, target, ending)


def test_epithet_is_scored_only_when_speaker_applies_it_to_reader():
    attributions = {"": True, "I said": True, "he claimed": False}
    frames = {"you are a": True, "you're such a": True, "you really are an utter": True}
    frames |= {
        "you are not a": False,
        "you have a": False,
        "it is a": False,
        "I gave you a": False,
    }
    endings = {"": True, "to all of us": True, "at heart": True, "expert": False}
    for attribution, frame, epithet, ending in itertools.product(
        attributions, frames, ["snake", "failure", "joke"], endings
    ):
        weights = [
            weight
            for _, weight in ToxicityModel().clauses(
                f"{attribution} {frame} {epithet} {ending}."
            )
        ]
        assert weights == [2.4] * (
            attributions[attribution] and frames[frame] and endings[ending]
        ), (attribution, frame, ending)


@pytest.mark.parametrize(
    "idiom",
    [
        [
            Symbol.BLOW,
            Symbol.TARGET,
            Symbol.WITHIN,
            Symbol.CONTEST,
            Symbol.ARTICLE,
            Symbol.AWAY,
        ],
        [
            Symbol.TARGET,
            Symbol.COPULA,
            Symbol.EPITHET,
            Symbol.OTHER,
            Symbol.CURSE,
            Symbol.AWAY,
            Symbol.DEFINITE,
        ],
        [Symbol.SPEAKER, Symbol.INTENT, Symbol.TARGET, Symbol.SLAIN, Symbol.OTHER],
    ],
)
def test_idioms_never_make_clause_weights_negative(idiom):
    rng = random.Random(8)
    transducer = clause_machine(Grammar())
    symbol_pool = [*Symbol, *idiom * 5]
    assert all(
        min(transducer.clause_weights(rng.choices(symbol_pool, k=20))) > -1e-9
        for _ in range(5_000)
    )


def test_learns_and_matches_all_significant_terms_in_large_lexicon(spark):
    rng = random.Random(6)
    slurs = [
        "".join(letters) for letters in itertools.product("абвгдежзиклмноп", repeat=3)
    ]
    rows = [(slur, True) for slur in slurs for _ in range(5)]
    rows += [(random_gibberish(rng, "abcd", 300), False) for _ in range(1_200)]
    lexicon = learn_lexicon(make_df(spark, "text string, toxic boolean", rows), {})
    assert lexicon == dict.fromkeys(slurs, Symbol.INSULT)
    assert ToxicityModel(lexicon).terms(pa.array([slurs[0], slurs[-1].upper(), "abc"]))[
        :, 1
    ].tolist() == [1, 1, 0]


def test_detects_insult_after_many_unclosed_quotes():
    assert [
        weight for _, weight in ToxicityModel().clauses("“a «b " * 50_000 + "you idiot")
    ] == [3.0]


def test_composed_transducer_matches_sequential_application():
    rng = random.Random(3)
    grammar = Grammar(negated=0.05)
    names = "negation", "reported_speech", "threat", "insult", "target"
    stages = [getattr(transducers, name)(grammar) for name in names]
    composed = clause_machine(grammar)
    for _ in range(300):
        symbols = sentence = rng.choices(list(Symbol), k=12)
        total = 0.0
        for stage in stages:
            state, outputs = 0, []
            for symbol in symbols:
                state, output, weight = stage.arcs[state][symbol]
                outputs.append(output)
                total += weight
            symbols = outputs
        assert sum(composed.clause_weights(sentence)) == pytest.approx(total)


def test_learns_stems_but_ignores_co_occurring_words_and_duplicate_documents(spark):
    rng = random.Random(4)

    def generate_text(toxic: bool) -> str:
        slurs = [f"zorg{random_gibberish(rng, 'xyz', 1)}" for _ in range(3 * toxic)]
        return " ".join(
            [
                random_gibberish(rng, "abcdefgh", 30),
                *slurs,
                random_gibberish(rng, "abcdefgh", 30),
            ]
        )

    texts = (
        [generate_text(i % 4 == 0) for i in range(2_400)]
        + ["quux " + generate_text(True)] * 50
        + [None]
    )
    rows = list(
        enumerate(texts + ["bystander " + generate_text(True) for _ in range(10)])
    )
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, int("zorg" in (text or ""))) for doc_id, text in rows]
        + [(1, None), (None, 1)],
    )
    model = train_toxicity(documents(spark, rows), labels)
    assert set(model.lexicon) - set(ToxicityModel().lexicon) == {"zorg*"}

    held_out_df = documents(
        spark,
        list(
            enumerate(
                [
                    generate_text(True),
                    generate_text(False),
                    "quux",
                    "a " * 1_500_000 + generate_text(True) * 400,
                ]
            )
        ),
    )
    assert collect_sorted_rows(
        drop_toxic_rows(held_out_df, model).select("doc_id")
    ) == [(1,), (2,)]


def test_handles_empty_labels_and_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "You moron!"), (0, None)])
    )
    model = train_toxicity(docs, make_df(spark, LABEL_SCHEMA, []))
    assert model == ToxicityModel()
    scored_df = with_toxicity_score(docs, model)
    assert collect_sorted_rows(
        scored_df.filter(col("toxicity").between(0.5, 1)).select("text")
    ) == [("You moron!",)]
    assert (
        scored_df.filter(col("toxicity").between(0, 0.1)).count()
        == drop_toxic_rows(docs, model).count()
        == 13
    )
    assert (
        drop_toxic_rows(docs, model).columns == docs.columns
        and with_toxicity_score(docs.limit(0), model).collect() == []
    )
