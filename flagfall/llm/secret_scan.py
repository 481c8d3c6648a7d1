"""Scanning texts for credentials: a generous pattern proposes candidates, and a random forest drops the false ones.

The forest sees a candidate's length, its changes between kinds of characters, how much of it is dictionary words,
the path of its document and the words beside it. It learns from findings that people have labelled, so it adapts to
the hashes, ids and placeholders of their corpus. Built-in functions do all the scanning.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    concat_ws,
    get,
    inline,
    least,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    right,
    substring_index,
    transform,
    when,
)

from flagfall.functions.columns import make_struct
from flagfall.llm.corpus import DOC_KEY, doc_key, hash_sample, spread, text_or_empty
from flagfall.llm.forest import SqlForest
from flagfall.sources.scratch import materialized

MAX_EXAMPLES = 20_000

# Words that identifiers and placeholders are commonly made of.
DICTIONARY = tuple(
    """about access account admin and api application auth build cache change check class client code config connection
    content create data default delete dummy enter environ error event example factory file for from get handler here
    http image index insert internal ing item key length list local login manager message model name none null number
    object page pass path placeholder private project public query read redacted replace request response sample secret
    server service session set string system table test that the this time tion todo token type update user value
    version with word write xxx your""".split()
)
# Parts of the words that announce a credential, and of those that announce something else that looks like one.
_SECRET_WORD_PATTERN = "auth|bearer|credential|key|pass|pwd|secret|token"
_BENIGN_WORD_PATTERN = "checksum|commit|digest|etag|example|hash|integrity|md5|revision|sha[0-9]|uuid|version"
# Parts of paths that hold settings, and of those that hold examples or generated text.
_CONFIG_PATH_PATTERN = (
    r"\.env|\.ini|\.properties|\.ya?ml|conf|credential|deploy|secret|settings"
)
_EXAMPLE_PATH_PATTERN = r"\.md|\.sum|doc|example|fixture|lock|mock|sample|test"

_KEY_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_ASSIGNED_VALUE_PATTERN = r"""(?<=[=:][ \t]{0,2}["']?)(?!//)[^\s"',;=&?]{8,}+"""
_LONG_TOKEN_PATTERN = rf"{_KEY_CHAR_PATTERN}{{16,}}+(?:\.{_KEY_CHAR_PATTERN}{{16,}}+)*+"
_CANDIDATE_PATTERN = f"(?<!{_KEY_CHAR_PATTERN})(?:{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN})(?:==?(?![^\\s\"',;]))?"
_MATCH_DELIMITER = "\x00"
_CONTEXT_CHARACTERS = 40
_FINDING_COLUMNS = ("value", "before", "after", "path")


def _extract_candidates(docs: DataFrame, path: str) -> DataFrame:
    """The columns of a finding, its ``number`` in the document, and its ``step`` from the end of the one before."""
    marked = regexp_replace(
        replace("text", lit(_MATCH_DELIMITER), lit(" ")),
        _CANDIDATE_PATTERN,
        f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}",
    )
    pieces = col("pieces")
    context = lit(_CONTEXT_CHARACTERS)

    def finding(value: Column, at: Column) -> Column:
        gap = get(pieces, at - 1)
        after = left(get(pieces, at + 1), context)
        step = F.length(gap) + F.length(value)
        return when(
            at % 2 == 1,
            make_struct(
                number=at,
                step=step,
                value=value,
                before=right(gap, context),
                after=after,
            ),
        )

    split = docs.select(
        doc_key(),
        text_or_empty(path).alias("path"),
        F.split(marked, _MATCH_DELIMITER).alias("pieces"),
    )
    return split.select(
        DOC_KEY, "path", inline(array_compact(transform(pieces, finding)))
    )


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Findings to be labelled: ``doc_id``, ``value``, the text ``before`` and ``after`` it, and the ``path``.

    A candidate is a value of 8 or more characters after ``=`` or ``:``, or any run of 16 or more key characters.
    """
    return _extract_candidates(docs, path).select(
        f"{DOC_KEY}.doc_id", *_FINDING_COLUMNS
    )


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, length = col("value"), F.length("value")
    before = lower("before")
    after = lower("after")
    path = lower("path")
    # Three words on either side; of those before, the last is the name that the value is assigned to.
    near = concat_ws(
        " ", substring_index(before, " ", -4), substring_index(after, " ", 4)
    )
    name = regexp_extract(before, r"(?<![\w-])([\w-]++)\W*+$", 1)
    words = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))

    def share(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    def per_character(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = {
        "length": length,
        "digits": share("[0-9]+"),
        "capitals": share("[A-Z]+"),
        "hex_digits": share("[0-9a-fA-F]+"),
        "separators": share("[-_./]+"),
        "transitions": per_character("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+") - 1 / length,
        "letter_digit_transitions": per_character(
            "[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"
        ),
        "vowel_transitions": per_character("(?i)[aeiou][^aeiou]"),
        "dictionary_coverage": share(words, lower(value)),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "example_path": path.rlike(_EXAMPLE_PATH_PATTERN),
        "assigned": before.rlike(r"""[=:]\s*["']?$"""),
        "secret_name": name.rlike(_SECRET_WORD_PATTERN),
        "secret_neighbour": near.rlike(_SECRET_WORD_PATTERN),
        "harmless_neighbour": near.rlike(_BENIGN_WORD_PATTERN),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


@dataclass(frozen=True)
class SecretScanner:
    forest: SqlForest
    dictionary: Sequence[str] = DICTIONARY

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_examples: int = MAX_EXAMPLES,
        trees: int = 24,
        depth: int = 9,
    ) -> SecretScanner:
        """Learn from :func:`candidates` with a boolean ``is_secret``: at most ``max_examples``, chosen by their hash.

        A finding without a value or label teaches nothing, and other nulls are empty. Without any example, every
        candidate is reported.
        """
        labelled = findings.select(
            *[text_or_empty(name).alias(name) for name in _FINDING_COLUMNS], "is_secret"
        )
        labelled = labelled.filter((col("value") != "") & col("is_secret").isNotNull())
        features = _build_features(dictionary)
        sample = (
            hash_sample(labelled, max_examples, *_FINDING_COLUMNS)
            .withColumns(features)
            .drop(*_FINDING_COLUMNS)
        )
        with materialized(sample, "labelled-findings") as examples:
            return cls(
                SqlForest.fit(examples, list(features), "is_secret", trees, depth),
                dictionary,
            )

    def scan(
        self, docs: DataFrame, path: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Each candidate with a ``probability`` of at least ``threshold``, without its value.

        The other columns are ``doc_id``, ``path``, ``start`` (in characters from 0), ``length`` and a masked
        ``preview``. A null or empty text has no findings, a null path is empty and a null id is reported as it is.
        Repeated rows are reported once. Other columns are ignored.
        """
        judged = _extract_candidates(spread(docs), path).withColumns(
            _build_features(self.dictionary)
        )
        length = F.length("value")
        judged = judged.select(
            DOC_KEY,
            "path",
            "number",
            "step",
            length.alias("length"),
            concat(
                left("value", least(lit(4), (length / 5).cast("int"))), lit("…")
            ).alias("preview"),
            self.forest.probability().alias("probability"),
        )
        start = F.sum("step").over(
            Window.partitionBy(DOC_KEY, "path").orderBy("number")
        ) - col("length")
        located = (
            judged.distinct()
            .withColumn("start", start)
            .filter(col("probability") >= threshold)
        )
        return located.select(
            f"{DOC_KEY}.doc_id", "path", "start", "length", "preview", "probability"
        )
