"""I-Match document fingerprints in pure Spark SQL.

The lexicon contains the terms whose inverse document frequency (IDF) is within a range: common terms do not distinguish
texts, and rare ones are mostly noise. A text's signature is a hash of its sorted, distinct lexicon terms. Changing one
term changes that hash, so signatures are also computed for many random lexicon subsets, of which an edit affects only
some. See Chowdhury et al., "Collection Statistics for Fast Duplicate Document Detection" (2002), and Kolcz et al.,
"Improved Robustness of Signature-Based Near-Replica Detection via Lexicon Randomization" (2004).

The subsets are disjoint and shrink geometrically, so a text of any length has only a few terms in some of them.
"""

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from proofmill.functions.sql import exprs, let
from proofmill.llm.batches import sanitize_text
from proofmill.operators.distribution import skew_safe_join
from proofmill.scratch import materialize_with_metric

MAX_BROADCAST_TERMS = 2_000_000
"""Maximum lexicon size to broadcast, at about 14 bytes per term. Larger lexicons use a shuffle join."""

_TERMS_PER_SLOT = 4
_NAME_CHARS = 3


@dataclass(frozen=True)
class IMatchSettings:
    """Settings for selecting lexicon terms and splitting them into subsets.

    IDF is ln(documents / documents with the term); the defaults keep terms found in 0.01% to 10% of documents.
    The upper bound also limits the lexicon size to exp(`max_idf`) times the average number of terms per text.
    Subset size halves every `subsets_per_halving` subsets. A text with less than `min_kept_share` of its terms in
    the lexicon is fingerprinted on all its terms, so that unrelated texts do not match on the few that remain.
    """

    min_idf: float = math.log(10)
    max_idf: float = math.log(10_000)
    subsets_per_halving: int = 12
    min_kept_share: float = 0.1
    seed: int = 0

    def __post_init__(self):
        if not (1 <= self.subsets_per_halving <= 32 and 0 < self.min_kept_share <= 1):
            raise ValueError(
                "subsets_per_halving must be from 1 to 32, and min_kept_share above 0 and at most 1"
            )


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame of `term` ids, its row count, and the settings used to build it."""

    terms: DataFrame
    size: int
    settings: IMatchSettings


def _term_ids(text: str, settings: IMatchSettings) -> str:
    """Build SQL that hashes each distinct lowercased alphanumeric word (or the text, if it has none) to a 63-bit id."""
    words = rf"regexp_extract_all(lower({text}), r'[\p{{L}}\p{{N}}\p{{M}}]+', 0)"
    terms = let("words", words, f"if(size(words) > 0, words, array({text}))")
    return f"array_distinct(transform({terms}, term -> shiftrightunsigned(xxhash64({settings.seed}L, term), 1)))"


def fit_lexicon(
    docs: DataFrame, settings: IMatchSettings = IMatchSettings(), text: str = "text"
) -> Lexicon:
    """Build a lexicon from document frequencies, counting duplicate rows. Empty input gives an empty lexicon."""
    terms = docs.select(sanitize_text(text).alias("text")).selectExpr(
        f"explode({_term_ids('text', settings)}) AS term"
    )
    idf = F.ln(F.lit(docs.count()) / F.col("count"))
    selected_terms = (
        terms.groupBy("term")
        .count()
        .filter(idf.between(settings.min_idf, settings.max_idf))
    )
    return Lexicon(
        *materialize_with_metric(selected_terms.select("term"), "lexicon", "count(*)"),
        settings,
    )


def _build_fingerprint_expr(
    terms: str, lexicon_terms: str, settings: IMatchSettings
) -> str:
    """Build the SQL expression for a text's fingerprint, given all its term ids and those found in the lexicon.

    A term's subset is determined by the magnitude of its id, so sorting the terms also groups them by subset.
    """
    signature_terms = f"sort_array(if(size({lexicon_terms}) >= {settings.min_kept_share}D * size({terms}), {lexicon_terms}, {terms}), false)"
    subsets = f"transform(signed, term -> int({settings.subsets_per_halving} * (63 - log2(term + 1D))))"
    subset_offsets = "filter(sequence(0, size(signed)), at -> NOT get(subsets, at - 1) <=> get(subsets, at))"
    subset_terms = "slice(signed, starts[run] + 1, starts[run + 1] - starts[run])"
    subset_name = f"lpad(hex(subsets[starts[run]]), {_NAME_CHARS}, '0')"
    signature = f"concat({subset_name}, ':', lpad(hex(shiftrightunsigned(xxhash64({subset_terms}), 32)), 8, '0'))"
    subset_signatures = let(
        "starts",
        subset_offsets,
        f"transform(sequence(0, size(starts) - 2), run -> {signature})",
    )
    full_signature = "concat('all:', lpad(hex(xxhash64(signed)), 16, '0'))"
    return let(
        "signed",
        signature_terms,
        f"lower(concat_ws(' ', {full_signature}, {let('subsets', subsets, subset_signatures)}))",
    )


def _build_hash_table(lexicon: Lexicon, n_slots: int) -> Column:
    """Return the lexicon as a single array whose element i lists the terms with `term % n_slots == i`."""
    occupied_slots = lexicon.terms.groupBy(*exprs(f"term % {n_slots} AS id")).agg(
        *exprs("collect_list(term) AS terms")
    )
    all_slots = lexicon.terms.sparkSession.range(n_slots).join(
        occupied_slots, "id", "left"
    )
    return all_slots.agg(
        *exprs("sort_array(collect_list(struct(id, terms))).terms")
    ).scalar()


def _fingerprint_by_broadcast(
    docs: DataFrame, lexicon: Lexicon, text: str, output: str
) -> DataFrame:
    n_slots = lexicon.size // _TERMS_PER_SLOT + 1
    lookup_col = f"{text}_lexicon"
    lexicon_terms = f"filter(terms, term -> array_contains({lookup_col}[int(term % {n_slots})], term))"
    signatures = let(
        "kept",
        lexicon_terms,
        _build_fingerprint_expr("terms", "kept", lexicon.settings),
    )
    fingerprints = F.expr(let("terms", _term_ids(text, lexicon.settings), signatures))
    return (
        docs.withColumn(lookup_col, _build_hash_table(lexicon, n_slots))
        .withColumn(output, fingerprints)
        .drop(lookup_col)
    )


def _fingerprint_by_join(
    docs: DataFrame, lexicon: Lexicon, text: str, output: str
) -> DataFrame:
    digest_col = f"{text}_digest"
    fingerprint_col = f"{text}_signed"
    keyed_docs = docs.withColumn(digest_col, F.unhex(F.sha2(text, 256)))
    distinct_texts = keyed_docs.selectExpr(
        digest_col, f"{_term_ids(text, lexicon.settings)} AS terms"
    ).dropDuplicates([digest_col])
    matched_terms = skew_safe_join(
        distinct_texts.selectExpr(digest_col, "explode(terms) AS term"),
        lexicon.terms.hint("merge"),
        "term",
        "left_semi",
    )
    with_lexicon_terms = distinct_texts.join(
        matched_terms.groupBy(digest_col).agg(*exprs("collect_list(term) AS kept")),
        digest_col,
        "left",
    )
    signatures = _build_fingerprint_expr(
        "terms", "coalesce(kept, array())", lexicon.settings
    )
    joined = skew_safe_join(
        keyed_docs,
        with_lexicon_terms.selectExpr(
            digest_col, f"{signatures} AS {fingerprint_col}"
        ).hint("merge"),
        digest_col,
    )
    return joined.withColumn(output, F.col(fingerprint_col)).drop(
        digest_col, fingerprint_col
    )


def fingerprint(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "fingerprint",
    shipped_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a fingerprint of each full text: `all:<hash>`, then `<subset>:<hash>` for each subset it has terms in.

    The fingerprint depends only on the text and the lexicon, so duplicate rows get the same value. Null text is treated
    as empty, and a text without terms matches only itself. A very long text needs about 100 bytes of task memory per
    word, and its fingerprint grows logarithmically with its term count. Empty input gives empty output. An existing
    `output` column is overwritten; all other columns are preserved. Documents are shuffled only if the lexicon exceeds
    the broadcast threshold `shipped_terms`; the result is the same either way.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    add_fingerprints = (
        _fingerprint_by_broadcast
        if lexicon.size <= shipped_terms
        else _fingerprint_by_join
    )
    return add_fingerprints(
        docs.withColumn(temp_col, sanitize_text(text)), lexicon, temp_col, output
    ).drop(temp_col)


def fingerprint_similarity(left_col: Column | str, right_col: Column | str) -> Column:
    """Return the fraction of matching signatures, over the full lexicon and the subsets present in either fingerprint.

    The result is 1 for identical fingerprints, near 0 for unrelated texts, and null if either input is null.
    """
    left = F.split(left_col, " ")
    right = F.split(right_col, " ")
    subset_names = F.array_distinct(
        F.transform(
            F.concat(left, right), lambda entry: F.substring(entry, 1, _NAME_CHARS)
        )
    )
    return F.array_size(F.array_intersect(left, right)) / F.array_size(subset_names)
