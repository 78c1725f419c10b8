"""URL filtering: allow/block rules, falling back to gradient-boosted trees on lexical features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal, let
from paperloom.llm.frames import packed, sample_by_hash, unpack_columns
from paperloom.session import materialize

# Host keywords that indicate gambling, adult content, pill sales, spam or advertising.
UNWANTED_HOST_WORDS = (
    *("casino", "poker", "bet", "bets", "betting", "slots"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("spam", "warez"),
    *("ads", "adserver", "tracker"),
)

# Vocabulary for benign synthetic hosts and paths.
_BENIGN_WORDS = """
    news books shop city garden travel music school health forum recipes cloud photo sport club daily my the best free
    online world open local green home art tech bank museum library weather movie food design win cheap track farm
""".split()
_SYLLABLES = "ba be con da el fi go in ka lu ma ne or po ri su th tion ver zy".split()

# Suffixes that are target-encoded by block rate: the host's last one, two and three labels, and the file extension.
_SUFFIXES = {
    "top_level": ("host", r"[^.]*\z"),
    "domain": ("host", r"(?:[^.]*\.)?[^.]*\z"),
    "subdomain": ("host", r"(?:[^.]*\.){0,2}[^.]*\z"),
    "file_type": ("path", r"(?<=\.)[A-Za-z0-9]+\z"),
}
_NUM_FOLDS = 5
_PRIOR_URL_COUNT = 2.0
# A word is suspect if the block rate of hosts containing it, smoothed with one extra allowed host, reaches this value.
_SUSPECT_WORD_THRESHOLD = 0.8
_URLS_PER_TASK = 10_000


class Rule(NamedTuple):
    """An allow/block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    pages: DataFrame, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Bootstrap labels for unreviewed URLs: ``url``, and ``blocked`` if its host contains one of ``words``."""
    host_words = _extract_host_words(extract_host(F.col("url")))
    return pages.select(
        "url", F.arrays_overlap(host_words, F.lit(list(words))).alias("blocked")
    )


def generate_synthetic_urls(
    spark: SparkSession, count: int = 6_000, words: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Generate labelled URLs on diverse hosts, so that a model does not overfit to a crawl's few blocked hosts.

    A quarter have an unwanted word in their host, and one in twenty has a machine-generated name. These resemble
    the benign URLs in hyphens, length, subdomains, suffixes and paths.
    """

    def pick(options: Sequence[str], salt: str) -> Column:
        return nested_literal(list(options), "array<string>")[
            F.pmod(F.hash("id", F.lit(salt)), F.lit(len(options)))
        ]

    def benign_word(salt: str) -> Column:
        parts = enumerate([_SYLLABLES, _SYLLABLES, ["", "x", "24"]])
        pseudoword = F.concat(
            *[pick(options, f"{salt}{position}") for position, options in parts]
        )
        return F.when(
            F.hash("id", F.lit(salt)) > 0, pick(_BENIGN_WORDS, f"{salt} word")
        ).otherwise(pseudoword)

    is_unwanted = F.col("id") % 4 == 0
    is_generated = F.col("id") % 20 == 1
    main = F.when(is_unwanted, pick(words, "main")).otherwise(benign_word("main"))
    other = benign_word("other")
    name = F.printf(
        pick(["%1$s", "%1$s", "%1$s-%2$s", "%2$s-%1$s", "%1$s.%2$s"], "name"),
        main,
        other,
    )
    name = F.when(
        is_generated, F.lower(F.conv(F.hex(F.xxhash64("id")), 16, 36))
    ).otherwise(name)
    url = F.concat(
        pick(["http://", "https://"], "scheme"),
        pick(["", "", "www.", "m.", "blog."], "subdomain"),
        name,
        pick(
            [
                ".com",
                ".org",
                ".net",
                ".de",
                ".co.uk",
                ".example.com",
                ".example.org",
                ".example.net",
            ],
            "ending",
        ),
        F.printf(
            pick(["", "/", "/%s", "/%s/%d", "/en/%2$d.html", "/%s/?page=%d"], "path"),
            benign_word("page"),
            "id",
        ),
    )
    return spark.range(count).select(
        url.alias("url"), (is_unwanted | is_generated).alias("blocked")
    )


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted URL classifier, with the suffix and word statistics behind its features.

    Without trees, every URL scores ``block_rate``. ``suspect_words`` has one list per fold, plus a last one for inference.
    """

    trees: GBTClassificationModel | None
    suffix_counts: DataFrame
    suspect_words: list[list[str]]
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 100_000,
        trees: int = 20,
        depth: int = 4,
        always: DataFrame | None = None,
    ) -> UrlModel:
        """Train on ``url`` and the boolean ``blocked``, using at most ``max_examples`` distinct URLs sampled by hash.

        Rows with a null are ignored, and a URL with conflicting labels counts as blocked. If only one class occurs,
        it is predicted for every URL; with no examples, every URL is allowed. ``always`` is a small table with the
        same columns that bypasses sampling, which would otherwise drop most of its rows on a large crawl.
        """
        url_hash = F.xxhash64("url")
        fold = F.pmod(F.hash("host"), F.lit(_NUM_FOLDS))
        by_url = sample_by_hash(
            labelled.select("url", "blocked").dropna(), url_hash, 2 * max_examples
        ).groupBy("url")
        sampled = (
            by_url.agg(F.max("blocked").alias("blocked"))
            .orderBy(url_hash, "url")
            .limit(max_examples)
        )
        sampled = (
            sampled
            if always is None
            else sampled.union(always.select("url", "blocked").dropna())
        )
        examples = materialize(
            _with_url_parts(sampled).withColumns(
                {"label": F.col("blocked").cast("double"), "fold": fold}
            )
        )
        count, block_rate = examples.agg(
            F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))
        ).first()
        model = cls(
            None,
            materialize(_out_of_fold_suffix_counts(examples)),
            _find_suspect_words(examples),
            block_rate,
        )
        if block_rate in (0.0, 1.0):
            return model
        repartitioned = examples.repartition(
            count // _URLS_PER_TASK + 1
        ).sortWithinPartitions("url")
        train_df = materialize(
            model._with_features(repartitioned).select("label", "features")
        )
        return replace(
            model,
            trees=GBTClassifier(maxIter=trees, maxDepth=depth, seed=0).fit(train_df),
        )

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to each row, based on its ``url``.

        The longest matching rule takes precedence. If none matches, ``rule`` is null and the URL is blocked when its
        score reaches the threshold. A null URL is treated as empty, and duplicate rows get the same result. No shuffle
        is needed, and empty input gives empty output.
        """
        urls = self._scored(
            _with_url_parts(packed(pages, url=F.coalesce("url", F.lit(""))))
        )
        rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
        model_verdict = F.when(F.col("block_score") >= threshold, "block").otherwise(
            "allow"
        )
        classified = urls.withColumns(
            {
                "rule": rule["name"],
                "verdict": F.coalesce(rule["verdict"], model_verdict),
            }
        )
        return unpack_columns(
            classified, "host", "path", "rule", "verdict", "block_score"
        )

    def _scored(self, urls: DataFrame) -> DataFrame:
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.block_rate))
        inference_df = urls.withColumn("fold", F.lit(_NUM_FOLDS))
        scored = self.trees.transform(self._with_features(inference_df))
        return scored.withColumn(
            "block_score", vector_to_array(F.col("probability"))[1]
        )

    def _with_features(self, urls: DataFrame) -> DataFrame:
        for kind in _SUFFIXES:
            counts = self.suffix_counts.filter(F.col("kind") == kind).drop("kind")
            # Safe to broadcast: the training set is bounded, and each example has one suffix of each kind.
            counts = F.broadcast(
                counts.toDF(kind, "fold", f"{kind}_seen", f"{kind}_blocked")
            )
            urls = urls.join(counts, [kind, "fold"], "left")
        fold_suspect_words = nested_literal(self.suspect_words, "array<array<string>>")[
            F.col("fold")
        ]
        return urls.select(
            "*", _build_feature_vector(self.block_rate, fold_suspect_words)
        )


def _match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    def match_rule(rule: Rule) -> Column:
        matches = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
    )
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    parsed = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    # The lookbehind anchors matches at the start of a label, which keeps matching linear on very long labels.
    suffixes = {
        kind: F.regexp_extract(part, f"(?<![^.]){pattern}", 0)
        for kind, (part, pattern) in _SUFFIXES.items()
    }
    return parsed.withColumns(
        {kind: F.xxhash64(suffix) for kind, suffix in suffixes.items()}
    )


def _out_of_fold_suffix_counts(examples: DataFrame) -> DataFrame:
    """Count examples per suffix and ``fold`` using only the other folds, to prevent target leakage."""
    unpivoted = examples.unpivot(
        ["label", "fold"], list(_SUFFIXES), "kind", "suffix"
    ).withColumnRenamed("fold", "own")
    out_of_fold = _explode_to_other_folds(unpivoted).groupBy("kind", "suffix", "fold")
    return out_of_fold.agg(F.count("*").alias("seen"), F.sum("label").alias("blocked"))


def _find_suspect_words(examples: DataFrame) -> list[list[str]]:
    """For each fold, return the words associated with blocked hosts in the other folds. Each host counts once."""
    hosts = examples.groupBy("host", F.col("fold").alias("own")).agg(
        F.avg("label").alias("label")
    )
    host_words = _explode_to_other_folds(hosts).withColumn(
        "word", F.explode(_extract_host_words(F.col("host")))
    )
    block_rates = host_words.groupBy("fold", "word").agg(
        (F.sum("label") / (F.count("*") + 1)).alias("share")
    )
    suspect_rows = block_rates.filter(
        F.col("share") >= _SUSPECT_WORD_THRESHOLD
    ).collect()
    return [
        sorted(row["word"] for row in suspect_rows if row["fold"] == fold)
        for fold in range(_NUM_FOLDS + 1)
    ]


def _explode_to_other_folds(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "fold",
        F.explode(F.array_remove(F.lit(list(range(_NUM_FOLDS + 1))), F.col("own"))),
    )


def _extract_host_words(host: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(host, F.lit("[a-z]+"), 0))


def _build_feature_vector(block_rate: float, suspect_words: Column) -> Column:
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    query = F.regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    lengths = [F.length(part) for part in (url, host, path, query)]
    depths = [count_matches(host, r"[^.]+"), count_matches(path, "[^/]+")]
    digit_ratios = [
        count_matches(part, "[0-9]") / F.greatest(F.length(part), F.lit(1))
        for part in (url, host, path)
    ]
    entropies = [let(part, _entropy) for part in (url, host)]
    counts = [
        count_matches(query, "[^&;]+"),
        count_matches(host, "-"),
        count_matches(url, "[%@]"),
    ]
    suffix_counts = [F.coalesce(f"{kind}_seen", F.lit(0)) for kind in _SUFFIXES]
    suffix_rates = [
        (F.coalesce(f"{kind}_blocked", F.lit(0)) + _PRIOR_URL_COUNT * block_rate)
        / (count + _PRIOR_URL_COUNT)
        for kind, count in zip(_SUFFIXES, suffix_counts)
    ]
    is_suspect = F.arrays_overlap(_extract_host_words(host), suspect_words).cast("int")
    features = F.array(
        *lengths, *depths, *digit_ratios, *entropies, *counts, *suffix_rates, is_suspect
    )
    return array_to_vector(features.cast("array<double>")).alias("features")


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the characters, in bits."""
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probabilities = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character)) / F.length(text),
    )
    return F.aggregate(
        probabilities,
        F.lit(0.0),
        lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0)),
    )
