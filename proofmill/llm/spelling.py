"""Group spelling variants by mapping each word to a much more frequent form at edit distance 1.

Two words at edit distance 1 match exactly on one half of the shorter word. Words are therefore partitioned with their
halves as blocking keys, and each task searches a bidirectional FM-index of its own words: one half exactly, then the
other with one edit. No task holds the full vocabulary, and candidate pairs are never materialized as rows.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from proofmill.functions.sql import exprs
from proofmill.llm.batches import repartition_by_keys, sanitize_text, rebatch_by_group
from proofmill.llm.fm_index import WordIndex
from proofmill.operators.distribution import skew_safe_join
from proofmill.operators.quality import union_by_name
from proofmill.scratch import materialize, materialize_with_metric

LATIN_RUNS = r"[A-Za-zÀ-ÿ]+"

MAX_GROUP_WORDS = 20_000
"""Candidate groups with more words than this are split further. Affects task size only, never the result."""

_NEIGHBOR_STATS_SCHEMA = "word string, n long, n_near long, best string, best_n long"


def explode_words(
    docs: DataFrame, pattern: str = LATIN_RUNS, text_col: str = "text"
) -> DataFrame:
    """Explode `text_col` into one `word` row per match of `pattern`, lowercasing ASCII letters only.

    Null or empty text produces no rows. `text_col` is dropped and an existing `word` column is overwritten. All other
    columns pass through.
    """
    tokens = docs.withColumn(
        "word",
        F.explode(F.regexp_extract_all(sanitize_text(text_col), F.lit(pattern), 0)),
    ).drop(text_col)
    translated = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = F.octet_length("word") == F.length("word")
    return tokens.withColumn(
        "word", F.when(is_ascii, F.lower("word")).otherwise(translated)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each distinct `word` that meets `min_length` and `min_count`, with its count `n`. Nulls are ignored."""
    counts = occurrences.groupBy("word").agg(*exprs("count(*) AS n"))
    # A single condition prevents predicate pushdown, so length is checked per distinct word, not per occurrence.
    return counts.filter(
        f"if(n >= {min_count}, length(word), 0) >= {max(min_length, 1)}"
    )


def _bisect_spans(df: DataFrame) -> DataFrame:
    """Split each row into two, one for each half of its position range.

    A row represents the word pairs whose shorter word has `size` code points and whose first mismatch is in
    [`low`, `high`). Both words match outside that range, so they hash to the same `group`.
    """
    midpoint = "int((low + high) div 2)"
    halves_expr = f"inline(array(named_struct('low', low, 'high', {midpoint}), named_struct('low', {midpoint}, 'high', high)))"
    group_expr = (
        "xxhash64(size, low, high, left(word, low), right(word, size - high)) AS group"
    )
    return df.selectExpr("word", "n", "size", halves_expr).selectExpr("*", group_expr)


def _build_candidate_groups(vocabulary: DataFrame, group_words: int) -> DataFrame:
    """Group each word with candidates of the same length or one shorter, repeatedly splitting oversized groups."""
    with_size = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    ).filter("size > 0")
    pending = _bisect_spans(with_size.selectExpr("*", "0 AS low", "size + 1 AS high"))
    completed = []
    while True:
        sizes = pending.filter("high - low > 1").groupBy("group").count()
        oversized, num_oversized = materialize_with_metric(
            sizes.filter(f"count > {group_words}"), "crowded-halves", "count(*)"
        )
        if not num_oversized:
            return union_by_name(*completed, pending)
        completed.append(skew_safe_join(pending, oversized, "group", "left_anti"))
        pending = materialize(
            _bisect_spans(skew_safe_join(pending, oversized, "group", "left_semi")),
            "halves",
        )


def _find_neighbors(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Return each word's neighbor count and most frequent neighbor within a batch of complete groups."""
    words = pc.unique(batch["word"]).sort()
    word_ids = pc.index_in(batch["word"], words).to_numpy()
    counts = np.zeros(len(words), np.int64)
    counts[word_ids] = batch["n"].to_numpy()
    index = WordIndex(words.to_pylist())
    is_query = index.lengths[word_ids] == batch["size"].to_numpy()
    src, dst = index.one_edit_away(
        word_ids[is_query],
        batch["low"].to_numpy()[is_query],
        batch["high"].to_numpy()[is_query],
    )

    # Cover deletions by adding the reverse of each insertion pair.
    is_insertion = index.lengths[dst] > index.lengths[src]
    src, dst = np.concatenate((src, dst[is_insertion])), np.concatenate(
        (dst, src[is_insertion])
    )
    order = np.lexsort((dst, -counts[dst], src))
    src, first_idx, neighbor_counts = np.unique(
        src[order], return_index=True, return_counts=True
    )
    top_neighbors = dst[order[first_idx]]
    return pa.record_batch(
        {"word": words.take(src), "n": counts[src], "n_near": neighbor_counts}
        | {"best": words.take(top_neighbors), "best_n": counts[top_neighbors]}
    )


def _find_neighbors_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "group"):
        _, sizes = np.unique(batch["group"].to_numpy(), return_counts=True)
        if sizes.max() > 1:
            yield _find_neighbors(batch.filter(np.repeat(sizes > 1, sizes)))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve each word's root form by pointer jumping. Counts increase along a chain, so there are no cycles."""
    links = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    changed = True
    while changed:
        joined = skew_safe_join(
            links,
            links.selectExpr("word AS root", "root AS onward").hint("merge"),
            "root",
        )
        joined, changed = materialize_with_metric(joined, "roots", "count(onward)")
        links = joined.selectExpr("word", "coalesce(onward, root) AS root")
    return links


def group_variants(
    counts: DataFrame, dominance: float = 2, group_words: int = MAX_GROUP_WORDS
) -> DataFrame:
    """Group the spelling variants in a table of word counts (`word`, `n`).

    Returns one row per word, with columns `word`, `form`, `root`, `n`, `n_near` and `form_n`.

    Words are neighbors if they differ by one inserted, deleted or substituted code point. `form` is the most frequent
    neighbor (ties broken by code-point order) if its count is at least `dominance` times the word's, otherwise null.
    `root` is the end of the word's chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null or empty word, or a count that is null or below 1, are
    dropped. Any script and word length is supported; runtime grows with the length of words that share a half. Empty
    input gives empty output, and other columns are ignored.
    """
    if dominance <= 1:
        raise ValueError(
            "dominance must be above 1, or two words could be each other's form"
        )
    sanitized = counts.select(
        sanitize_text("word").alias("word"), F.col("n").cast("long").alias("n")
    )
    totals = (
        materialize(sanitized, "counts")
        .filter("word != '' AND n > 0")
        .groupBy("word")
        .agg(*exprs("sum(n) AS n"))
    )
    vocabulary = materialize(totals, "vocabulary")

    partitioned = repartition_by_keys(
        _build_candidate_groups(vocabulary, group_words), "group"
    ).sortWithinPartitions("group")
    stats_by_word = union_by_name(
        vocabulary,
        partitioned.mapInArrow(_find_neighbors_by_group, _NEIGHBOR_STATS_SCHEMA),
    ).groupBy("word", "n")
    top_expr = "min(struct(-best_n, best, best_n)) FILTER (WHERE best IS NOT NULL)"
    forms = stats_by_word.agg(
        *exprs(
            "coalesce(sum(n_near), 0) AS n_near",
            f"if(max(best_n) >= {dominance} * n, {top_expr}, NULL) AS top",
        )
    )
    forms = materialize(
        forms.selectExpr("* EXCEPT (top)", "top.best AS form", "top.best_n AS form_n"),
        "forms",
    )
    with_roots = forms.join(_resolve_roots(forms).hint("merge"), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )
