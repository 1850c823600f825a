"""Detect keys, tokens and passwords using only Spark SQL functions, without shuffling text.

A permissive regex extracts every long token and assigned value as a candidate. Most candidates are
words, hashes or placeholders, so a random forest trained on manually labelled findings scores each one.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.frames import text_or_empty
from ebbwatch.llm.spans import (
    count_matches,
    distance_to_keyword,
    let,
    find_matches,
    redacted,
    prefix_scan,
)
from ebbwatch.llm.tree_sql import fit_forest_sql, score_candidates

_PRIVATE_KEY_PATTERN = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:] ?["']?)(?!//)[^\s"',;=]{8,}+={0,2}"""
_LONG_TOKEN_PATTERN = (
    r"""(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{8,}+)*+(?:={1,2}+(?![\w"']))?"""
)
CANDIDATE_PATTERN = (
    f"{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}"
)

# Key prefixes used by common services.
KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
    "-----BEGIN",
)

# Context keywords that make a candidate more or less likely to be a secret.
SECRET_CUES = (
    "key",
    "apikey",
    "token",
    "secret",
    "password",
    "passwd",
    "pwd",
    "auth",
    "bearer",
    "credential",
)
NON_SECRET_CUES = (
    "commit",
    "sha",
    "md",
    "hash",
    "checksum",
    "digest",
    "integrity",
    "id",
    "uuid",
    "base",
    "public",
)

# Path keywords that indicate sample files or live configuration.
SAMPLE_PATHS = (
    "test",
    "spec",
    "mock",
    "fixture",
    "example",
    "sample",
    "doc",
    "readme",
    "lock",
)
SETTINGS_PATHS = ("env", "config", "settings", "secret", "credential", "deploy", "prod")

# Common placeholders for secrets. These are always included in the dictionary.
PLACEHOLDERS = (
    "your",
    "here",
    "example",
    "change",
    "dummy",
    "test",
    "token",
    "secret",
    "password",
    "xxxx",
)

_SHORTEST_WORD, _LONGEST_WORD = 4, 10
_WORD_PATTERN = f"[a-z]{{{_SHORTEST_WORD},{_LONGEST_WORD}}}"


@dataclass(frozen=True)
class ScannerSettings:
    """Random forest settings. `max_findings` caps the training rows, and `min_votes` is the score threshold."""

    n_trees: int = 25
    max_depth: int = 8
    max_findings: int = 100_000
    min_votes: float = 0.5
    seed: int = 42


def build_dictionary(docs: DataFrame, n_words: int = 3000) -> list[str]:
    """Return the most frequent lowercase words of 4 to 10 letters, counted over the full corpus."""
    words = F.regexp_extract_all(
        text_or_empty(), F.lit(f"(?<![A-Za-z]){_WORD_PATTERN}+(?![A-Za-z])"), 0
    )
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [
        row.word
        for row in counts.orderBy(F.desc("count"), "word").limit(n_words).collect()
    ]


@dataclass(frozen=True)
class SecretScanner:
    """A random forest compiled to SQL, with the dictionary used to compute its features."""

    votes_sql: str
    dictionary: Sequence[str]
    min_votes: float

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str],
        settings: ScannerSettings = ScannerSettings(),
    ) -> "SecretScanner":
        """Train on rows with a `value`, its `before` and `after` context, a `path` and a `label`.

        The label is true for a real secret. Unlabelled rows are skipped, and null strings are treated as empty.
        """
        dictionary = sorted(
            {
                word
                for word in (*dictionary, *PLACEHOLDERS)
                if re.fullmatch(_WORD_PATTERN, word)
            }
        )
        match = F.struct(
            *[text_or_empty(name).alias(name) for name in ("value", "before", "after")]
        )
        features = _features(match, text_or_empty("path"), dictionary)
        votes_sql = fit_forest_sql(
            findings.select("value", features, "label"),
            settings.max_findings,
            numTrees=settings.n_trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
        )
        return cls(votes_sql, dictionary, settings.min_votes)

    def scan(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Return `doc_id`, `n_candidates`, the detected `secrets` and the `redacted` text for each row.

        Each secret has `start` and `end` offsets in code points, and a `score` (the forest's vote fraction).
        `path` names the column holding the text's source path. Rows are scanned independently. A null
        path is treated as unknown, and a null text has no candidates and stays null.
        """
        source_path = text_or_empty(path) if path else F.lit("")

        def build_candidate(match: Column) -> Column:
            offsets = [match[name].alias(name) for name in ("start", "end")]
            return F.struct(
                *offsets,
                F.lit("secret").alias("kind"),
                _features(match, source_path, self.dictionary),
            )

        candidates = F.transform(
            find_matches(text_or_empty(), CANDIDATE_PATTERN), build_candidate
        )
        secrets = F.filter(
            score_candidates("candidates", self.votes_sql),
            lambda span: span["score"] >= self.min_votes,
        )
        return (
            docs.select("doc_id", "text", candidates.alias("candidates"))
            .select(
                "doc_id",
                "text",
                F.size("candidates").alias("n_candidates"),
                secrets.alias("secrets"),
            )
            .withColumn("redacted", redacted(F.col("text"), F.col("secrets")))
            .drop("text")
        )


def count_dictionary_letters(value: Column, dictionary: Sequence[str]) -> Column:
    """Count the letters of `value` covered by a dictionary word, ignoring case."""
    lengths = F.lit(list(range(_SHORTEST_WORD, _LONGEST_WORD + 1)))

    def count_covered(letters: Column) -> Column:
        def find_word_end(position: Column) -> Column:
            substrings = F.transform(
                lengths, lambda length: F.substr(letters, position + 1, length)
            )
            longest = F.array_max(
                F.filter(substrings, lambda word: word.isin(*dictionary))
            )
            return position + F.zeroifnull(F.length(longest))

        ends = F.transform(F.sequence(F.lit(0), F.length(letters) - 1), find_word_end)
        return F.size(
            F.filter(
                prefix_scan(ends, F.greatest),
                lambda max_end, position: max_end > position,
            )
        )

    runs = F.regexp_extract_all(
        F.lower(value), F.lit(f"[a-z]{{{_SHORTEST_WORD},256}}"), 0
    )
    return F.aggregate(
        runs, F.lit(0), lambda acc, letters: acc + count_covered(letters)
    )


def _features(match: Column, path: Column, dictionary: Sequence[str]) -> Column:
    value, before = match["value"], match["before"]

    def build_value_features(length: Column) -> Column:
        counts = [
            count_matches(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+") - 1,
            *[
                count_matches(value, chars)
                for chars in ("[0-9]", "[A-Z]", r"\p{XDigit}", "[^A-Za-z0-9]")
            ],
            F.size(F.array_distinct(F.split(value, ""))),
            count_dictionary_letters(value, dictionary),
        ]
        return F.array(length, *[count / length for count in counts])

    context_features = [
        value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        *[
            F.lower(path).rlike("|".join(keywords))
            for keywords in (SAMPLE_PATHS, SETTINGS_PATHS)
        ],
        *[
            distance_to_keyword(before, keywords)
            for keywords in (SECRET_CUES, NON_SECRET_CUES)
        ],
        before.rlike(r"""[=:] ?["']?\z"""),
        F.lower(match["after"]).rlike("example|dummy|fake|placeholder"),
    ]
    value_features = let(
        F.greatest(F.length(value), F.lit(1)).cast("double"), build_value_features
    )
    return F.concat(
        value_features, F.array(*[col.cast("double") for col in context_features])
    ).alias("features")
