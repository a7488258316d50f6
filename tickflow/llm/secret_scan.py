"""Detect credentials in text with regex rules and a randomness model.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on
ordinary identifiers. A token is flagged if it is much more likely under the first. Training and
scanning use only built-in Spark functions, so no Python runs on the executors.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.frames import select_id_and_text, in_hash_sample

RULE_KINDS = ("assign", "access", "hex")
KINDS = (*RULE_KINDS, "random")

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

_KEY_CHARACTER = "[a-zA-Z0-9+/_-]"
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_CODE_POINTS = range(ord(min(_ALPHABET)), ord(max(_ALPHABET)) + 1)
# Interpolation weights for the per-character, per-class and uniform transition probabilities.
_OWN_SHARE = 0.75
_CLASS_SHARE = 0.24
_EVEN_SHARE = 0.01

# Common words in source code identifiers, used to supplement the corpus vocabulary.
_CODE_WORDS = """
    abstract account action adapter address application array async attribute auth background base
    block buffer build button cache callback channel check class client column command config
    connection content context controller count create current data debug default delete dialog
    directory document download element enable error event exception execute export factory field
    file filter format function get global group handler header http image index input instance
    interface item java json key layout length level library line list load local manager map max
    memory message method model module name network node number object offset option output package
    page parse path pointer position project property provider proxy public query queue read request
    resource response result row schema search server service session set size source sql start
    state static stream string system table target test thread time type update url user util value
    version view widget window worker write xml zone
""".split()
_NAMES_PER_CODE_WORD = 64


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for each character bigram, in bits."""

    log_ratios: dict[str, float]

    def bits(self, token: Column) -> Column:
        """Return the log-likelihood ratio of a token of letters, digits and ``+/_-``."""
        bigrams = (
            chr(first) + chr(second)
            for first, second in product(_CODE_POINTS, _CODE_POINTS)
        )
        ratios_csv = ",".join(
            f"{self.log_ratios.get(bigram, 0):.3g}" for bigram in bigrams
        )
        lookup = F.split(F.lit(ratios_csv), ",").cast("array<double>")

        def sum_log_ratios(token_bytes: Column) -> Column:
            def code_at(pos: Column) -> Column:
                return (
                    F.ascii(F.substring(token_bytes, pos, 1).cast("string"))
                    - _CODE_POINTS.start
                )

            return F.aggregate(
                F.sequence(F.lit(2), F.length(token_bytes)),
                F.lit(0.0),
                lambda acc, i: acc
                + F.get(lookup, code_at(i - 1) * len(_CODE_POINTS) + code_at(i)),
            )

        # Cast to binary for constant-time indexing; indexing a string scans from the start.
        return F.when(
            F.length(token) > 1, _let(token.cast("binary"), sum_log_ratios)
        ).otherwise(0.0)


def generate_labelled_samples(
    docs: DataFrame, sample_documents: int = 256
) -> DataFrame:
    """Generate synthetic training samples with ``token`` and ``is_random`` columns.

    Use this when no labelled data is available. Ordinary identifiers combine common programming
    words with words from about ``sample_documents`` rows of ``docs``, in common naming styles.
    Random strings are hashes of the same words, in common key encodings.
    """
    sample = select_id_and_text(
        docs.where(in_hash_sample(sample_documents, docs.count(), "doc_id"))
    )
    word_matches = F.regexp_extract_all("text", F.lit("[a-zA-Z]{2,40}"), 0)
    corpus_words = (
        sample.select(F.explode(word_matches).alias("word"))
        .select(F.lower("word"))
        .distinct()
    )
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    code_variants = docs.sparkSession.range(_NAMES_PER_CODE_WORD).select(
        F.explode(code_words), "id"
    )
    words = code_variants.union(corpus_words.select("*", F.lit(0))).toDF(
        "word", "variant"
    )

    def choose_by_hash(choices: Column, salt: int) -> Column:
        row_hash = F.hash("word", "variant", F.lit(salt))
        return _let(choices, lambda options: options[F.pmod(row_hash, F.size(options))])

    words = words.withColumn("other", choose_by_hash(code_words, 0))
    number = F.pmod(F.hash("word", "variant"), F.lit(2100)).cast("string")
    identifiers = F.array(
        F.concat("other", "word"),
        F.concat("other", F.initcap("word")),
        F.concat(F.initcap("word"), F.initcap("other")),
        F.concat_ws("_", "other", "word"),
        F.upper(F.concat_ws("_", "word", "other")),
        F.concat_ws("-", "word", "other", number),
        F.concat_ws("/", "other", F.concat("word", F.right(number, F.lit(1)))),
    )
    words = words.withColumn("digest", F.md5(F.concat_ws(":", "word", "variant")))
    words = words.withColumn("encoded", F.left(F.base64(F.unhex("digest")), F.lit(21)))
    alnum = F.translate("encoded", "+/", "")
    url_safe = F.translate("encoded", "+/", "-_")
    keys = F.array(
        "digest",
        F.upper("digest"),
        "encoded",
        url_safe,
        alnum,
        F.lower(alnum),
        F.upper(alnum),
    )
    stacked = F.stack(
        F.lit(2),
        choose_by_hash(identifiers, 1),
        F.lit(False),
        choose_by_hash(keys, 2),
        F.lit(True),
    )
    return words.select(stacked.alias("token", "is_random"))


def train(samples: DataFrame) -> RandomnessModel:
    """Train both Markov chains on the ``token`` and ``is_random`` columns of all ``samples``.

    Rows with a null are ignored, as are characters other than letters, digits and ``+/_-``.
    """
    bigrams = F.regexp_extract_all("token", F.lit(f"(?=({_KEY_CHARACTER}{{2}}))"), 1)
    transitions = samples.select(
        F.col("is_random").cast("boolean"), F.explode(bigrams).alias("pair")
    )
    counts = defaultdict(Counter)
    for is_random, bigram, count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    p_random = _transition_probabilities(counts[True])
    p_ordinary = _transition_probabilities(counts[False])
    return RandomnessModel(
        {
            bigram: math.log2(p_random[bigram] / p_ordinary[bigram])
            for bigram in p_random
        }
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_bits: float = 12.0,
) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id`` and the ``spans`` of any secrets.

    A span has a ``kind``, plus ``start`` and exclusive ``end`` offsets in code points. Kinds:

    - ``assign``: a name such as "password" or "api_key" assigned a value of 6 or more characters,
      from the start of the name to the end of the value;
    - ``access``: a cloud access key, "AKIA" followed by 16 or more uppercase letters and digits;
    - ``hex``: 24 or more lowercase hexadecimal digits;
    - ``random``: any other run of ``min_length`` or more letters, digits and ``+/_-``, plus its
      padding, with a log-likelihood ratio of at least ``min_bits`` under ``model``.

    Spans are sorted by start, then by kind in the order above. Different kinds can overlap.

    Returns one row per input row, including duplicates and rows with a null ``doc_id``. Null or
    empty text yields no spans. No shuffle is required.
    """

    def assignment_length(match: Column) -> Column:
        value = F.regexp_extract(match, _ASSIGNMENT_PATTERN, 1)
        return F.when(F.length(value) >= _MIN_ASSIGNED_LENGTH, F.length(match))

    def random_token_length(match: Column) -> Column:
        return F.when(
            model.bits(F.rtrim(match, F.lit("="))) >= min_bits, F.length(match)
        )

    candidate_pattern = (
        f"(?<!{_KEY_CHARACTER}){_KEY_CHARACTER}{{{min_length},}}={{0,2}}"
    )
    spans = F.concat(
        _locate_spans("assign", _ASSIGNMENT_PATTERN, assignment_length),
        _locate_spans("access", _ACCESS_KEY_PATTERN, F.length),
        _locate_spans("hex", _HEX_PATTERN, F.length),
        _locate_spans("random", candidate_pattern, random_token_length),
    )
    labelled_spans = F.transform(
        _let(F.sort_array(spans), _drop_nested_spans),
        lambda span: F.struct(
            F.lit(list(KINDS))[span.rank].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return select_id_and_text(docs).select("doc_id", labelled_spans.alias("spans"))


def _transition_probabilities(counts: Counter) -> dict[str, float]:
    """Estimate smoothed character transition probabilities from bigram ``counts``."""
    totals = {
        first: sum(counts[first + second] for second in _ALPHABET)
        for first in _ALPHABET
    }
    probs = {}
    for from_class, to_class in product(_CHARACTER_CLASSES, repeat=2):
        bigrams = [first + second for first, second in product(from_class, to_class)]
        count_per_target = sum(counts[bigram] for bigram in bigrams) / len(to_class)
        class_prob = (count_per_target + 1) / (
            sum(totals[first] for first in from_class) + len(_ALPHABET)
        )
        backoff = _CLASS_SHARE * class_prob + _EVEN_SHARE / len(_ALPHABET)
        for bigram in bigrams:
            probs[bigram] = (
                _OWN_SHARE * (counts[bigram] + class_prob) / (totals[bigram[0]] + 1)
                + backoff
            )
    return probs


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _locate_spans(
    kind: str, pattern: str, secret_length: Callable[[Column], Column]
) -> Column:
    """Return a span over the last ``secret_length(match)`` characters of each ``pattern`` match.

    Matches with a null length are skipped. Spark does not return match offsets, so they are derived
    from the cumulative lengths of matches and gaps, and only for texts that contain a secret.
    """

    def build_spans(matches: Column, lengths: Column) -> Column:
        gaps = F.split("text", pattern)
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        candidate_spans = F.zip_with(
            _let(strides, _prefix_sums),
            lengths,
            lambda end, length: F.struct(
                (end - length).cast("long").alias("start"),
                F.lit(KINDS.index(kind)).alias("rank"),
                end.cast("long").alias("end"),
            ),
        )
        secret_spans = F.filter(candidate_spans, lambda span: span.start.isNotNull())
        return F.when(F.array_max(lengths).isNotNull(), secret_spans).otherwise(
            F.array()
        )

    return _let(
        F.regexp_extract_all("text", F.lit(pattern), 0),
        lambda matches: _let(
            F.transform(matches, lambda match: secret_length(match)),
            lambda lengths: build_spans(matches, lengths),
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by recursive doubling; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        offset = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    return F.aggregate(levels, values, add_shifted)


def _drop_nested_spans(ordered: Column) -> Column:
    """Drop ``random`` spans contained in an immediately preceding rule-based span."""

    def should_keep(span: Column, i: Column) -> Column:
        previous_end = F.coalesce(F.get(ordered, i - 1).end, F.lit(0))
        return (span.rank < len(RULE_KINDS)) | (previous_end < span.end)

    return F.filter(ordered, should_keep)
