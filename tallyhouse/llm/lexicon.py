"""Lexicon for the toxicity grammar: a short English seed list, plus entries learned from labelled texts in any language."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log

from tallyhouse.llm.cluster import materialize_and_clean_shuffle, ship_library
from tallyhouse.llm.texts import chunks, decode_texts, text_udf
from tallyhouse.llm.transducers import Symbol
from tallyhouse.sources.scratch import release_materialized

# English seed words, keyed by grammar symbol.
SEED_WORDS = {
    Symbol.INSULT: "asshole assholes bastard bastards bitch bitches cretin cretins cunt dickhead dimwit dipshit"
    " dumbass fucker fuckers halfwit idiot idiotic idiots imbecile imbeciles jackass loser losers moron moronic morons"
    " motherfucker nitwit scum scumbag scumbags shithead stupid wanker",
    Symbol.SLIGHT: "brainless clown disgusting dumb filth fool garbage jerk pathetic slut trash ugly useless vile whore"
    " worthless",
    Symbol.EPITHET: "cockroach cockroaches coward cowards crap creep disgrace embarrassment failure freak freaks"
    " hypocrite incompetent joke liar liars maggot parasite parasites pig pigs prick rat rats repulsive shit snake"
    " subhuman vermin waste",
    Symbol.CURSE: "bugger fuck piss screw",
    Symbol.ASSAULT: "assassinate behead lynch maim murder rape stab strangle torture",
    Symbol.VIOLENCE: "choke hurt kill punch shoot slaughter",
    Symbol.FORCE: "break burn crush cut destroy slit smash snap wring",
    Symbol.BLOW: "bash beat kick slap smack",
    Symbol.INJURY: "alive bloody crowbar gun machete pistol rifle senseless shotgun unconscious",
    Symbol.CONTEST: "basketball cards checkers chess contest court debate election final finals football game games"
    " golf league match playoffs poker quiz race rematch round soccer tennis tournament",
    Symbol.OCCASION: "day night time times",
    Symbol.DEATH: "death die dies",
    Symbol.SLAIN: "dead hanged killed lynched murdered shot stabbed",
    Symbol.INTENT: "'d 'll going gonna intend must need plan promise shall swear vow wanna want will would",
    Symbol.WISH: "deserve deserves hope let's ought should wish",
    Symbol.SPEAKER: "i we",
    Symbol.TARGET: "u ya you yourself yourselves",
    Symbol.THIRD_PARTY: "anybody anyone boss boy cop cops everybody everyone girl guy guys he her him judge man mayor"
    " men mr mrs neighbor neighbour officer people person president senator she teacher them they woman women",
    Symbol.OWNER: "his their your",
    Symbol.OWN: "my our",
    Symbol.DEAR: "baby brother children daughter dog families family father friends house husband kids mother parents"
    " sister son wife",
    Symbol.BODY: "arm arms bones face fingers head jaw knees leg legs neck nose ribs skull spine teeth throat",
    Symbol.ARTICLE: "a an some",
    Symbol.LINK: "'m 's 've absolute again all already also always am and both complete damn each entire every fucking"
    " go have hell is just last like little lot me now of one piece please real rest single so such that these this"
    " those to total utter very whole",
    Symbol.COPULA: "'re are",
    Symbol.DEFINITE: "the",
    Symbol.UP: "up",
    Symbol.AWAY: "loose off out",
    Symbol.WITHIN: "at in on",
    Symbol.PASSIVE: "be been being get gets got was were",
    Symbol.BREAK: "although because but however unless",
    Symbol.NEGATION: "ain't aren't can't cannot couldn't didn't doesn't don't hardly isn't never nobody not shouldn't"
    " wasn't weren't won't wouldn't",
    Symbol.REPORT: "accused alleged asked called calling calls claimed claims quoted reported said says screamed"
    " shouted tells thinks threatened told writes wrote yelled",
}
# Fixed phrases treated as a single token, because their individual words would be misclassified.
SEED_PHRASES = {
    Symbol.INTENT: (
        "about to",
        "can't wait",
        "cannot wait",
        "coming to",
        "not hesitate",
        "won't hesitate",
    ),
    Symbol.LINK: ("not just", "not only", "nothing but"),
    Symbol.NEGATION: ("no one",),
}
# Out-of-vocabulary words with this suffix are treated as adverbs and mapped to Symbol.LINK.
ADVERB_ENDING = "ly"

# A learned entry is either a whole word or a stem: a proper prefix of one of these lengths, with a trailing "*".
STEM_LENGTHS = range(3, 9)
# Cap on the uses that one text contributes to an entry, and the minimum number of toxic texts containing the entry.
MAX_USES_PER_TEXT = 3
MIN_TOXIC_TEXTS = 3
# An entry found in less than this fraction of toxic texts must be the strongest match in this many of them.
COMMON_ENTRY_FRACTION = 0.02
MIN_EXPLAINED_TEXTS = 2
# Minimum log-likelihood ratio against the base rate. Set high because many thousands of entries are tested.
MIN_SIGNIFICANCE = 12.0
# A stem is dropped if a more specific entry accounts for at least this fraction of its toxic uses.
MAX_STEM_FRACTION = 0.9
# Minimum precision (fraction of uses in toxic texts) to classify an entry as SLIGHT and as INSULT.
SLIGHT_PRECISION, INSULT_PRECISION = 0.7, 0.85
# A known INSULT is downgraded to SLIGHT if its non-toxic uses reach this count and outnumber its toxic uses.
MIN_NON_TOXIC_USES = 10

WORD_PATTERN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def seed_lexicon() -> dict[str, Symbol]:
    phrases = {
        phrase: symbol
        for symbol, symbol_phrases in SEED_PHRASES.items()
        for phrase in symbol_phrases
    }
    return {
        word: symbol for symbol, words in SEED_WORDS.items() for word in words.split()
    } | phrases


def folded(text: str) -> str:
    return text.lower().replace("’", "'")


def names_in(sentence: str) -> set[str]:
    """Return likely proper nouns, normalized: the capitalized words that follow a lowercase word.

    Title-case and all-caps sentences yield no matches.
    """
    word_pairs = pairwise(WORD_PATTERN.findall(sentence))
    names = (
        word
        for previous, word in word_pairs
        if word[0].isupper() and not word.isupper() and previous.islower()
    )
    return {folded(word).partition("'")[0] for word in names}


def _extract_distinct_words(text: str) -> set[str]:
    return set(WORD_PATTERN.findall(folded(text)))


def get_candidate_entries(word: str) -> list[str]:
    """Return the lexicon entries that would match a word, most specific first."""
    return [
        word,
        *(
            word[:length] + "*"
            for length in reversed(STEM_LENGTHS)
            if length < len(word)
        ),
    ]


def learn_lexicon(
    examples: DataFrame, base_lexicon: Mapping[str, Symbol]
) -> dict[str, Symbol]:
    """Extend ``base_lexicon`` with learned entries, and reclassify existing ones where there is enough evidence.

    ``examples`` has the columns ``text`` and ``toxic``. Learning requires both toxic and non-toxic texts.
    """
    ship_library(examples.sparkSession)
    insults = [
        entry for entry, symbol in base_lexicon.items() if symbol is Symbol.INSULT
    ]
    counts_df = examples.mapInArrow(
        _count_entries, "entry string, toxic long, clean long, toxic_texts long"
    )
    counts_df = materialize_and_clean_shuffle(
        counts_df.groupBy("entry").agg(
            *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
        )
    )
    significant_entries = _find_significant_entries(counts_df)
    is_mostly_clean = (col("clean") >= MIN_NON_TOXIC_USES) & (
        col("clean") > col("toxic")
    )
    downgraded = counts_df.filter(
        col("entry").isin(insults) & is_mostly_clean
    ).collect()
    release_materialized(counts_df)

    candidates = [
        row
        for row in _drop_overlapping_entries(significant_entries)
        if row.entry not in base_lexicon
    ]
    explained_counts = _count_explained_texts(
        examples, insults + [row.entry for row in candidates]
    )
    # Filter out benign words from a toxic passage that several texts quote. Such words are rare and only
    # co-occur with stronger entries.
    common_threshold = COMMON_ENTRY_FRACTION * explained_counts.total()
    learned = [
        row
        for row in candidates
        if row.toxic_texts >= common_threshold
        or explained_counts[row.entry] >= MIN_EXPLAINED_TEXTS
    ]
    learned += [
        row
        for row in significant_entries
        if base_lexicon.get(row.entry) is Symbol.SLIGHT
    ]
    classified = {
        row.entry: Symbol.INSULT if row.precision >= INSULT_PRECISION else Symbol.SLIGHT
        for row in learned
    }
    return {
        **base_lexicon,
        **{row.entry: Symbol.SLIGHT for row in downgraded},
        **classified,
    }


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each entry's uses in toxic and clean texts, per chunk. The empty entry holds the totals for all words."""
    for batch in batches:
        for chunk in chunks(batch["text"], 4 << 20):
            uses_by_label, toxic_texts = {True: Counter(), False: Counter()}, Counter()
            for text, is_toxic in zip(
                decode_texts(batch["text"][chunk]), batch["toxic"][chunk].to_pylist()
            ):
                words = _extract_distinct_words(text)
                entries = Counter(
                    entry for word in words for entry in get_candidate_entries(word)
                )
                uses_by_label[is_toxic].update(
                    {
                        entry: min(count, MAX_USES_PER_TEXT)
                        for entry, count in entries.items()
                    }
                )
                uses_by_label[is_toxic][""] += len(words)
                toxic_texts.update(entries.keys() if is_toxic else ())
            entries = list(uses_by_label[True].keys() | uses_by_label[False].keys())
            counts = [
                pa.array([counter[entry] for entry in entries], pa.int64())
                for counter in (*uses_by_label.values(), toxic_texts)
            ]
            yield pa.record_batch(
                [pa.array(entries, pa.string()), *counts],
                ["entry", "toxic", "clean", "toxic_texts"],
            )


def _find_significant_entries(counts_df: DataFrame) -> list[Row]:
    """Return the entries that are significantly overrepresented in toxic texts, most significant first.

    All of them are collected to the driver. Their number is bounded by the vocabulary of the toxic examples.
    """
    totals = counts_df.filter(col("entry") == "").first()
    if not totals or not totals.toxic or not totals.clean:
        return []
    toxic = col("toxic")
    clean = col("clean")
    base_rate = totals.toxic / (totals.toxic + totals.clean)
    precision = toxic / (toxic + clean)
    terms = toxic * log(precision / base_rate), clean * log(
        (1 - precision) / (1 - base_rate)
    )
    significance = sum(coalesce(term, lit(0.0)) for term in terms)
    significant_df = counts_df.withColumns(
        {"precision": precision, "significance": significance}
    ).filter(
        (col("toxic_texts") >= MIN_TOXIC_TEXTS)
        & (col("precision") >= max(SLIGHT_PRECISION, base_rate))
        & (col("significance") >= MIN_SIGNIFICANCE)
    )
    return significant_df.orderBy(
        desc("significance"), desc(F.length("entry")), "entry"
    ).collect()


def _drop_overlapping_entries(ranked_entries: list[Row]) -> list[Row]:
    """Among entries that match the same words, keep the most significant one that is not too broad.

    A stem dominated by a single word is too broad: it would only add benign words with the same prefix.
    """
    narrower_uses: Counter[str] = Counter()
    for row in ranked_entries:
        for stem in _get_broader_stems(row.entry):
            narrower_uses[stem] = max(narrower_uses[stem], row.toxic)
    selected, excluded_stems = {}, set()
    for row in ranked_entries:
        is_too_broad = narrower_uses[row.entry] >= MAX_STEM_FRACTION * row.toxic
        broader_stems = _get_broader_stems(row.entry)
        if (
            not is_too_broad
            and row.entry not in excluded_stems
            and selected.keys().isdisjoint(broader_stems)
        ):
            selected[row.entry] = row
            excluded_stems.update(broader_stems)
    return list(selected.values())


def _count_explained_texts(
    examples: DataFrame, ranked_entries: list[str]
) -> Counter[str | None]:
    """Count toxic texts by their first match in ``ranked_entries``. Texts with no match are counted under None."""
    ranks = {entry: rank for rank, entry in enumerate(ranked_entries)}

    def find_top_entries(texts: pa.Array) -> pa.Array:
        entry_sets = (
            {
                entry
                for word in _extract_distinct_words(text)
                for entry in get_candidate_entries(word)
            }
            for text in decode_texts(texts)
        )
        return pa.array(
            [
                min(ranks.keys() & entries, key=ranks.get, default=None)
                for entries in entry_sets
            ],
            pa.string(),
        )

    counts_df = (
        examples.filter("toxic")
        .groupBy(text_udf(examples.sparkSession, find_top_entries, "string")("text"))
        .count()
    )
    return Counter(dict(counts_df.collect()))


def _get_broader_stems(entry: str) -> list[str]:
    """Return the other stems that match every word that ``entry`` matches."""
    return get_candidate_entries(entry.removesuffix("*"))[1:]
