"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Training counts character bigrams in Spark, and scoring is a column expression.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendcart.llm.expressions import evaluate_once, indices, text_or_empty
from lendcart.llm.frames import bounded_sample
from lendcart.plans.bounded import collect_bounded

# State 0 represents the start of a string and any character outside the alphabet.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
N_STATES = len(ALPHABET) + 1

# Words common in source code and configuration identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract access account action adapter address application array async attribute authentication
    backup base block buffer build button cache callback certificate change channel check class
    client column command common component config connection container content context controller
    count create current custom data database default delete description development device
    directory display document download dynamic element enable engine environment error event
    example exception execute export factory field file filter format frame function get global
    group handler header helper http image implementation import index information initialize input
    instance interface internal item java json key language layout length library limit list
    listener local logger main manager mapping max memory message method model module name network
    new node notification number object option output package page parameter password path payment
    policy process product profile project property provider proxy public query queue read
    reference release repository request resource response result schema script search security
    server service session set settings simple size source start state static status storage stream
    string style support system table target template test text thread timeout token transaction
    type update user util valid value version view window with worker write
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, ``log(P(random) / P(ordinary))``, for each state transition."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio. Above 0, it is more likely to be random."""
        lookup = F.from_json(F.lit(str(list(self.log_ratios))), "array<double>")
        return F.aggregate(
            _steps(value),
            F.lit(0.0),
            lambda acc, transition: acc + F.get(lookup, transition),
        )


def fit_randomness_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit the random and ordinary Markov models on all ``(value, is_random)`` rows.

    Rows containing a null are dropped. With no training rows, every string scores 0.
    """
    transitions = samples.dropna().select(
        "is_random", F.explode(_steps(F.col("value"))).alias("step")
    )
    rows = collect_bounded(
        transitions.groupBy("is_random", "step").count(), "steps", 2 * N_STATES**2
    )
    transition_counts = Counter()
    state_counts = Counter()
    for is_random, transition, count in rows:
        transition_counts[is_random, transition] = count
        state_counts[is_random, transition // N_STATES] += count

    def log_prob(is_random: bool, state: int, next_state: int) -> float:
        count = transition_counts[is_random, state * N_STATES + next_state]
        return math.log(
            (count + smoothing)
            / (state_counts[is_random, state] + smoothing * N_STATES)
        )

    state_pairs = product(range(N_STATES), repeat=2)
    return RandomnessModel(
        tuple(log_prob(True, *p) - log_prob(False, *p) for p in state_pairs)
    )


def generate_labelled_strings(
    docs: DataFrame, max_docs: int = 200, text_col: str = "text"
) -> DataFrame:
    """Generate synthetic ``(value, is_random)`` training examples for an unlabelled corpus.

    Negative examples are identifiers built from ``CODE_WORDS`` and the words of at most
    ``max_docs`` documents, plus separators or placeholders that repeat one character. Positive
    examples are digests encoded in the alphabets used by keys and tokens.
    """
    spark = docs.sparkSession
    sample = bounded_sample(
        docs.select(text_or_empty(text_col).alias("text")), max_docs, "text"
    )
    phrases = F.regexp_extract_all(
        "text", F.lit(r"\b[A-Za-z]{2,20}(?: [a-z]{2,20}){2}\b"), 0
    )
    prose_phrases = sample.select(F.explode(phrases).alias("phrase"))
    seeds = spark.range(10_000)
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_phrases = seeds.select(
        F.concat_ws(
            " ", *(_choose_by_hash(code_words, "id", F.lit(i)) for i in range(3))
        )
    )
    identifiers = prose_phrases.union(code_phrases).select(
        _generate_identifier(F.col("phrase")), F.lit(False)
    )
    random_strings = seeds.select(
        _generate_random_string(F.col("id").cast("string")), F.lit(True)
    )
    character = F.substring(F.lit(ALPHABET), F.col("id") % len(ALPHABET) + 1, 1)
    placeholders = spark.range(4 * len(ALPHABET)).select(
        F.repeat(character, 40), F.lit(False)
    )
    return (
        identifiers.union(placeholders).union(random_strings).toDF("value", "is_random")
    )


def _steps(value: Column) -> Column:
    """Encode the transition into each character as ``state * N_STATES + next_state``."""
    states = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(ALPHABET), char)
    )
    return evaluate_once(
        F.array_prepend(states, 0),
        lambda path: F.transform(
            indices(F.length(value)),
            lambda i: F.get(path, i) * N_STATES + F.get(path, i + 1),
        ),
    )


def _choose_by_hash(choices: Column, *seeds: Column | str) -> Column:
    return F.get(choices, F.pmod(F.xxhash64(*seeds), F.size(choices)).cast("int"))


def _generate_identifier(phrase: Column) -> Column:
    def join_words(words: Column, sep: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(sep))

    suffix = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    variants = F.array(
        *(join_words(phrase, sep) for sep in ("", "_", "-", "/")),
        *(join_words(F.upper(phrase), sep) for sep in ("", "_")),
        *(join_words(F.initcap(phrase), sep) for sep in ("", "_", "-")),
        F.concat(F.lit("get"), join_words(F.initcap(phrase), "")),
        *(join_words(F.concat_ws(" ", phrase, suffix), sep) for sep in ("_", "-")),
    )
    return _choose_by_hash(variants, phrase)


def _generate_random_string(seed: Column) -> Column:
    hex_digest = F.sha2(seed, 224)
    base64 = F.left(F.base64(F.unhex(hex_digest)), F.lit(36))
    alphanumeric = F.translate(base64, "+/", "")
    variants = F.array(
        hex_digest,
        F.upper(hex_digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return _choose_by_hash(variants, seed)
