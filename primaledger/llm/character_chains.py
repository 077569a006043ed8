"""Distinguish random strings from ordinary identifiers using two character-level Markov chains.

Spark counts the transitions in labelled tokens. The chains' log-likelihood ratios form a fixed-size lookup table
that is embedded in the query plan as a literal, so scoring needs neither a join nor a Python UDF.
"""

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from primaledger.errors import InputError
from primaledger.functions.formulas import literal
from primaledger.llm.expressions import TEXT, let, deterministic_uniform
from primaledger.operators.rows import with_columns_evaluated_once, union_by_name

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# The code of the start state that precedes a token's first character, and the total number of codes.
START, CODES = 0, 128
# Weight of the character-class estimate in each transition probability, so that no probability is zero.
CLASS_SMOOTHING_WEIGHT = 0.1

# Alphabets commonly used for keys and tokens.
RANDOM_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common words in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract access account adapter add address api application array async auth backup base batch buffer build byte
    cache callback channel check child class client close code column com config connection content context convert
    copy count create current data date debug default delete description device directory display document download
    element empty enable encode engine entry error event example exception execute export factory field file filter
    find first fixed flag folder format frame function get global graph group handler hash header helper host html
    http id image impl import index info init input instance interface item java job join json key label layout
    length level lib limit link list load local lock log main manager map max message method min model module name
    network new next node null number object offset open option order output package page parent parse path policy
    pool prefix process project property provider proxy public query queue range read record release remove request
    resource response result retry row run schema search select server service session set size socket source sql
    src start state status stream string sync system table target task test text thread time type update url user
    util valid value version view weight widget window worker write xml zip zone
    arm64 base64 ec2 html5 int32 ipv4 k8s md5 oauth2 python3 s3 sha256 utf8 v2 win32 x86
""".split()


class TransitionLogRatios(NamedTuple):
    """Log-likelihood ratio (random vs. ordinary) of each transition, indexed by ``code * CODES + next_code``."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: str) -> str:
        """Build SQL for the log-likelihood ratio, in nats, of the highest-scoring span of an ASCII ``token``.

        Taking the best span stops a readable prefix or surrounding path from masking a key. Transitions are
        deduplicated because repetition, as in a line of dashes, does not indicate randomness.
        """
        table = f"CAST(split('{','.join(f'{ratio:g}' for ratio in self.log_ratios)}', ',') AS array<double>)"
        ratios = f"transform(array_distinct({_transitions_sql(token)}), step -> ({table})[step])"
        # Maximum subarray sum (Kadane's algorithm): track the sum of the current span and the best sum so far.
        merge_sql = "(sums, ratio) -> array(greatest(sums[0] + ratio, 0D), greatest(sums[1], sums[0] + ratio))"
        return f"aggregate({ratios}, array(0D, 0D), {merge_sql}, sums -> sums[1])"


def _transitions_sql(token: str) -> str:
    """Build SQL for a token's transition indices. Uses binary because string indexing scans from the start."""
    pair = f"ascii(string(substr(bytes, at, 1))) * {CODES} + ascii(string(substr(bytes, at + 1, 1)))"
    transitions = f"transform(sequence(1, length(bytes) - 1), at -> {pair})"
    return let("bytes", f"binary(char({START}) || {token})", transitions)


def _estimate_transition_probabilities(counts: Counter) -> dict[int, float]:
    """Estimate one chain's transition probabilities, smoothed by interpolation with a character-class model."""
    class_of = {
        ord(character): char_class
        for char_class in CHARACTER_CLASSES
        for character in char_class
    }
    outgoing = Counter()
    incoming = Counter()
    class_pairs = Counter()
    for transition, n in counts.items():
        code, next_code = divmod(transition, CODES)
        outgoing.update({code: n, class_of.get(code): n})
        incoming.update({next_code: n, class_of[next_code]: n})
        class_pairs[class_of.get(code), class_of[next_code]] += n

    probs = {}
    for code in (START, *class_of):
        for next_code, char_class in class_of.items():
            class_prob = (class_pairs[class_of.get(code), char_class] + 1) / (
                outgoing[class_of.get(code)] + len(CHARACTER_CLASSES)
            )
            prior = (
                class_prob
                * (incoming[next_code] + 1)
                / (incoming[char_class] + len(char_class))
            )
            bigram_prob = (counts[code * CODES + next_code] + prior) / (
                outgoing[code] + 1
            )
            probs[code * CODES + next_code] = (
                1 - CLASS_SMOOTHING_WEIGHT
            ) * bigram_prob + CLASS_SMOOTHING_WEIGHT * prior
    return probs


def fit(samples: DataFrame) -> TransitionLogRatios:
    """Fit both chains on the ``token`` and ``is_random`` columns. Only transition counts are collected to the driver.

    Rows containing a null are skipped, duplicate rows are counted each time, and tokens are split at characters
    outside ``TOKEN_CHARACTER``. Raises ``InputError`` if either label has no samples.
    """
    parts = samples.selectExpr(
        "is_random",
        f"explode(regexp_extract_all(token, '{TOKEN_CHARACTER}+', 0)) AS part",
    )
    transitions = parts.filter("is_random IS NOT NULL").selectExpr(
        "is_random", f"explode({_transitions_sql('part')}) AS step"
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, n in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][transition] = n
    if not all(counts.values()):
        raise InputError(
            "Samples of both random strings and ordinary identifiers are needed"
        )
    p_random = _estimate_transition_probabilities(counts[True])
    p_ordinary = _estimate_transition_probabilities(counts[False])
    ratios = (
        p_random.get(transition, 1) / p_ordinary.get(transition, 1)
        for transition in range(CODES * CODES)
    )
    return TransitionLogRatios(tuple(round(math.log(ratio), 3) for ratio in ratios))


def _random_choice_sql(choices: str, *salts: str) -> str:
    return f"{choices}[int(pmod(xxhash64(seed, {', '.join(salts)}), size({choices})))]"


def _identifier_sql() -> str:
    """Build SQL that joins the ``words`` array in a common naming style, sometimes with a number or date suffix."""
    capitalised = "transform(words, word -> initcap(word))"
    styles = (
        f"lower(words[0]) || array_join(slice({capitalised}, 2, 9), '')",
        f"array_join({capitalised}, '')",
        f"array_join(transform({capitalised}, word -> IF(length(word) <= 4, upper(word), word)), '')",
        f"array_join({capitalised}, {_random_choice_sql(literal(['_', '-', '/']), '1')})",
        f"lower(array_join(words, {_random_choice_sql(literal(['', '_', '-', '/']), '2')}))",
        f"lower(array_join(words, {_random_choice_sql(literal(['', '', '_', '_', '__', '--']), '3')}))",
        f"upper(array_join(words, {_random_choice_sql(literal(['', '_']), '4')}))",
    )
    number = f"string(pmod(xxhash64(seed, 5), {_random_choice_sql('array(10, 100, 1000)', '6')}))"
    date_format = _random_choice_sql(
        literal(["yyyy", "yyyyMMdd", "yyyy-MM-dd", "yyyy/MM/dd"]), "7"
    )
    date = f"date_format(date_add(DATE '1990-01-01', int(pmod(seed, 15000))), {date_format})"
    suffix_choices = f"array({number}, {date})"
    suffix = f"{_random_choice_sql(literal(['', '_', '-', '/', '_v']), '8')} || {_random_choice_sql(suffix_choices, '9')}"
    when_clauses = " ".join(f"WHEN {n} THEN {style}" for n, style in enumerate(styles))
    return f"CASE pmod(seed, {len(styles)}) {when_clauses} END || IF(pmod(xxhash64(seed), 4) = 0, {suffix}, '')"


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 1_000, n_generated: int = 30_000
) -> DataFrame:
    """Generate training data for ``fit`` when no labelled tokens are available.

    Ordinary identifiers are built from all words in a seeded sample of up to ``max_documents`` texts, with
    ``n_generated`` more built from ``CODE_WORDS``. Another ``n_generated`` random strings are drawn from
    ``RANDOM_ALPHABETS``, so no real secrets are needed. All sampling is hash-based and therefore deterministic.
    If ``docs`` is empty, only the fully synthetic rows are returned.
    """
    draws = docs.select(
        F.expr(f"{TEXT} AS text"),
        deterministic_uniform(0, "doc_id", "text").alias("draw"),
    )
    # Filter first, or every task would send its local top-k texts to the single task that applies the limit.
    sampled_docs = (
        draws.filter(F.col("draw") * docs.count() < 1.5 * max_documents)
        .orderBy("draw")
        .limit(max_documents)
    )
    words_sql = rf"regexp_extract_all(text, r'(?<!{TOKEN_CHARACTER})[A-Z]?[a-z]+(?!{TOKEN_CHARACTER})', 0)"
    tokenised_docs = with_columns_evaluated_once(
        sampled_docs.repartition("draw"), found=words_sql
    )
    triples_sql = "transform(sequence(0, int(size(found) DIV 3)), n -> slice(found, 3 * n + 1, 3))"
    phrases = tokenised_docs.selectExpr(
        "draw", f"posexplode({triples_sql}) AS (n, words)"
    ).filter("size(words) > 0")

    seeds = docs.sparkSession.range(n_generated).select(F.xxhash64("id").alias("seed"))
    code_words_sql = f"transform(sequence(0, 1 + int(pmod(seed, 3))), n -> {_random_choice_sql(literal(CODE_WORDS), '10', 'n')}) AS words"
    names = union_by_name(
        phrases.selectExpr("xxhash64(draw, n) AS seed", "words"),
        seeds.selectExpr("seed", code_words_sql),
    )
    alphabet = f"split({_random_choice_sql(literal(list(RANDOM_ALPHABETS)), '11')}, '')"
    draws = f"transform(sequence(1, 16 + int(pmod(seed, 33))), n -> {_random_choice_sql('alphabet', '12', 'n')})"
    return union_by_name(
        with_columns_evaluated_once(names, words="words").selectExpr(
            f"{_identifier_sql()} AS token", "false AS is_random"
        ),
        seeds.selectExpr(
            f"array_join({let('alphabet', alphabet, draws)}, '') AS token",
            "true AS is_random",
        ),
    )
