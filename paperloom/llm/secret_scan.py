"""Detect and redact credentials, using only built-in Spark functions.

Regular expressions match known secret formats. Other long tokens are scored against two character-level Markov models,
one for random strings and one for ordinary identifiers, and are flagged if they are much more likely under the first.
Empty input produces empty output.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal, let
from paperloom.llm.frames import sample_by_hash
from paperloom.llm.spans import find_matches, redacted, drop_contained_spans
from paperloom.session import materialize

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = "[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Token characters grouped by class. The first class represents both the start of a token and any unknown character.
_CHARACTER_CLASSES = (
    "^",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"

# Words commonly used in identifiers and file paths.
_COMMON_WORDS = """
    account add application archive batch buffer build cache change check class client column config connection count
    create current data default delete download element error event export factory file filter find format get group
    handler header image index input item job key length library limit list load local manager maximum message model
    name network number object open option order output page parse path project public query queue read record report
    request resource result save search service session set size source start state string system table test text
    time type update user value version view window with write
""".split()
_NUM_DEFAULT_PHRASES = 1_000


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets using regular expressions and a character bigram model.

    ``log_ratios`` holds each bigram's log-likelihood ratio of random to ordinary text. A token of at least
    ``min_length`` characters is flagged if its mean ratio per character is at least ``threshold``.
    """

    log_ratios: tuple[float, ...]
    min_length: int = 20
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, samples: DataFrame, min_length: int = 20, threshold: float = 0.5
    ) -> SecretScanner:
        """Fit the model from bigram counts of ``token``, labelled by the boolean ``is_random``.

        Rows with a null in either column are ignored. Raises ValueError if either label has no samples.
        """
        bigrams = samples.dropna(subset=["token", "is_random"]).select(
            "is_random", F.explode(_bigram_indices(F.col("token"))).alias("step")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            bigrams.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][divmod(bigram, len(_ALPHABET))] = count
        if not all(counts.values()):
            raise ValueError(
                "there must be samples of both random strings and ordinary identifiers"
            )
        probabilities = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                math.log(p_random / p_ordinary)
                for p_random, p_ordinary in probabilities
            ),
            min_length,
            threshold,
        )

    def randomness(self, token: Column) -> Column:
        """Return the mean log-likelihood ratio per character: positive if the token looks random, null if empty."""
        lookup_table = nested_literal(self.log_ratios, "array<double>")
        log_ratio = F.aggregate(
            _bigram_indices(token),
            F.lit(0.0),
            lambda acc, bigram: acc + lookup_table[bigram],
        )
        return F.try_divide(log_ratio, F.length(token))

    def spans(self, text: Column) -> Column:
        """Return the secrets in a text as an array of ``kind, start, end``, sorted by start and then ``KINDS`` order.

        Offsets are zero-based code points, and ``end`` is exclusive. Spans of the same kind are leftmost,
        non-overlapping matches. Assignment spans include the key name. Random tokens contained in a span of another
        kind are dropped. Null or empty text has no spans.
        """

        def add_random_spans(text: Column, pattern_spans: Column) -> Column:
            tokens = find_matches(text, f"{_TOKEN_CHARACTER}{{{self.min_length},}}")
            random_tokens = F.filter(
                tokens, lambda token: self.randomness(token["text"]) >= self.threshold
            )
            all_spans = F.concat(
                pattern_spans, _matches_to_spans(random_tokens, "random")
            )
            return drop_contained_spans(
                all_spans, lambda span: span["kind"] == KINDS.index("random")
            )

        secret_spans = let(
            F.coalesce(text, F.lit("")),
            lambda text: let(
                _find_pattern_spans(text),
                lambda pattern_spans: add_random_spans(text, pattern_spans),
            ),
        )
        kind_names = F.lit(list(KINDS))
        return F.transform(
            secret_spans,
            lambda span: F.struct(
                kind_names[span["kind"]].alias("kind"),
                *[span[field].alias(field) for field in ("start", "end")],
            ),
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``secrets``, the ``spans`` of each row's ``text``. Rows, including duplicates, are scanned independently."""
        return documents.withColumn("secrets", self.spans(F.col("text")))

    def redact(self, documents: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Replace each range of ``text`` covered by secrets with ``marker``. Other text and nulls are unchanged."""
        return documents.withColumn("text", redacted(F.col("text"), self.spans, marker))


def build_training_samples(
    documents: DataFrame, num_texts: int = 2_000, num_phrases: int = 5_000
) -> DataFrame:
    """Generate labelled samples for ``SecretScanner.fit`` in the corpus's languages when no reviewed ones exist.

    About ``num_phrases`` three-word phrases are hash-sampled from about ``num_texts`` texts. Each phrase is formatted
    as identifiers, paths and separator lines (ordinary samples), and its digest is encoded in common key formats
    (random samples). Default phrases built from common words are added so that an empty or non-Latin corpus still
    yields samples.
    """
    phrase_pattern = F.lit(r"(?<!\S)[A-Za-z]{1,20} [A-Za-z]{1,20} [A-Za-z]{1,20}(?!\S)")
    sampled_docs = sample_by_hash(documents, F.xxhash64("text"), num_texts)
    corpus_phrases = sampled_docs.select(
        F.explode(F.regexp_extract_all("text", phrase_pattern, 0)).alias("phrase")
    ).distinct()
    corpus_phrases = materialize(
        corpus_phrases.repartition(
            documents.sparkSession.sparkContext.defaultParallelism
        )
    )

    phrase = F.col("phrase")
    checksum = F.crc32("phrase").cast("string")
    digest = F.sha2(phrase, 256)
    base64_digest = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    base36_digest = F.concat(
        *[F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16)]
    )
    ordinary_tokens = [
        F.translate(phrase, " ", "_"),
        F.translate(F.upper(phrase), " ", "_"),
        F.translate(F.initcap(phrase), " ", ""),
        F.translate(phrase, " ", "/"),
        F.concat_ws("-", F.translate(phrase, " ", "-"), checksum),
        F.repeat(
            F.substring(
                F.lit(_CHARACTER_CLASSES[-1]),
                F.length(phrase) % len(_CHARACTER_CLASSES[-1]) + 1,
                1,
            ),
            8,
        ),
    ]
    random_tokens = [
        F.md5(phrase),
        base64_digest,
        F.translate(base64_digest, "+/", "-_"),
        base36_digest,
        F.lower(base36_digest),
    ]
    labelled_tokens = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, ordinary_tokens), (True, random_tokens))
        for token in tokens
    ]
    vocabulary = nested_literal(_COMMON_WORDS, "array<string>")
    sampled_words = [
        vocabulary[F.pmod(F.hash("id", F.lit(i)), F.size(vocabulary))] for i in range(3)
    ]
    default_phrases = documents.sparkSession.range(_NUM_DEFAULT_PHRASES).select(
        F.concat_ws(" ", *sampled_words)
    )
    return (
        sample_by_hash(corpus_phrases, F.xxhash64(phrase), num_phrases)
        .union(default_phrases)
        .select(F.inline(F.array(*labelled_tokens)))
    )


def _bigram_indices(token: Column) -> Column:
    """Return the index of the ``(previous, current)`` bigram for each character in the token."""
    characters = F.regexp_extract_all(token, F.lit("(?s)."), 0)
    codes = F.transform(
        characters, lambda character: F.instr(F.lit(_ALPHABET[1:]), character)
    )

    def encode_bigrams(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, i: F.coalesce(F.get(codes, i - 1), F.lit(0)) * len(_ALPHABET)
            + code,
        )

    return let(codes, encode_bigrams)


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed character transition matrix, flattened in row-major order.

    About half the weight comes from character-class transitions, so words in unseen languages still score as words.
    """
    char_classes = [char_class for char_class in _CHARACTER_CLASSES for _ in char_class]
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (prev_code, code), count in counts.items():
        char_totals[prev_code] += count
        class_totals[char_classes[prev_code]] += count
        class_transitions[char_classes[prev_code], char_classes[code]] += count

    def estimate_probability(prev_code: int, code: int) -> float:
        source = char_classes[prev_code]
        target = char_classes[code]
        class_prob = (
            (class_transitions[source, target] + 1)
            / (class_totals[source] + len(_CHARACTER_CLASSES))
            / len(target)
        )
        char_prob = (counts[prev_code, code] + class_prob) / (
            char_totals[prev_code] + 1
        )
        return 0.49 * char_prob + 0.49 * class_prob + 0.02 / len(_ALPHABET)

    return [
        estimate_probability(prev_code, code)
        for prev_code in range(len(_ALPHABET))
        for code in range(len(_ALPHABET))
    ]


def _find_pattern_spans(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    matches = (
        F.filter(find_matches(text, ASSIGNMENT_PATTERN), has_long_value),
        find_matches(text, ACCESS_KEY_PATTERN),
        find_matches(text, HEX_STRING_PATTERN),
    )
    return F.concat(*map(_matches_to_spans, matches, PATTERN_KINDS))


def _matches_to_spans(found: Column, kind: str) -> Column:
    def to_span(match: Column) -> Column:
        start, end = (match[field].alias(field) for field in ("start", "end"))
        return F.struct(start, F.lit(KINDS.index(kind)).alias("kind"), end)

    return F.transform(found, to_span)
