"""I-Match fingerprints against a plain-Python version. All texts are made up for the tests."""

import math
import struct
from collections import Counter, defaultdict

import pytest
import regex
from xxhash import xxh64_intdigest

from proofmill.llm.fingerprints import (
    IMatchSettings,
    fingerprint,
    fit_lexicon,
    fingerprint_similarity,
)
from tests.llm.support import CONFLICTING_COLUMNS, documents, prose, with_edge_case_rows
from tests.support.compare import collect_rows


def spark_hash(*values):
    state = 42
    for value in values:
        state = xxh64_intdigest(
            value.encode() if isinstance(value, str) else struct.pack("<q", value),
            state,
        )
    return state


def extract_term_hashes(text):
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower()) or [text or ""]
    return {spark_hash(0, word) >> 1 for word in words}


def reference_lexicon(texts, settings=IMatchSettings()):
    doc_freqs = Counter(term for text in texts for term in extract_term_hashes(text))
    return {
        term
        for term, n in doc_freqs.items()
        if settings.min_idf <= math.log(len(texts) / n) <= settings.max_idf
    }


def reference_fingerprint(text, lexicon, settings=IMatchSettings()):
    terms = extract_term_hashes(text)
    subsets = defaultdict(list)
    selected_terms = sorted(
        terms & lexicon
        if len(terms & lexicon) >= settings.min_kept_share * len(terms)
        else terms
    )[::-1]
    for term in selected_terms:
        subsets[int(settings.subsets_per_halving * (63 - math.log2(term + 1)))].append(
            term
        )
    entries = (
        f"{subset:03x}:{spark_hash(*subset_terms) >> 32:08x}"
        for subset, subset_terms in subsets.items()
    )
    return " ".join([f"all:{spark_hash(*selected_terms):016x}", *entries])


def reference_similarity(left_fingerprint, right_fingerprint):
    left = set(left_fingerprint.split())
    right = set(right_fingerprint.split())
    return len(left & right) / len({entry[:3] for entry in left | right})


def generate_corpus(count=60):
    return [
        " ".join(["the", *prose(seed, 80, 1500), f"only{seed}"])
        for seed in range(count)
    ]


@pytest.mark.parametrize("shipped_terms", [10**6, 0])
def test_fingerprints_match_reference_with_local_or_distributed_lexicon(
    spark, shipped_terms
):
    ids, texts = with_edge_case_rows(
        [*generate_corpus(), "?!", "...", " ".join(prose(1, 200_000, 50_000))]
    )
    docs_df = documents(spark, texts, ids, terms=texts, kept=texts, fingerprint=texts)
    settings = IMatchSettings(max_idf=4)
    lexicon = fit_lexicon(docs_df, settings)
    expected = reference_lexicon(texts, settings)
    assert {
        row.term for row in lexicon.terms.collect()
    } == expected and 0 < lexicon.size == len(expected)
    rows = collect_rows(fingerprint(docs_df, lexicon, shipped_terms=shipped_terms))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(
        zip(ids, texts)
    )
    for row in rows:
        assert row["fingerprint"] == reference_fingerprint(row["text"], expected)
        assert row.keys() == set(docs_df.columns) and {
            row[name] for name in CONFLICTING_COLUMNS
        } == {"kept"}


def test_fingerprint_ignores_word_order_case_and_terms_outside_idf_range(spark):
    texts = generate_corpus()
    lexicon = fit_lexicon(documents(spark, texts), IMatchSettings(max_idf=math.log(31)))
    noisy_text = " ".join(reversed(texts[0].upper().split()[1:-1])) + ", only7 unheard"
    original, noisy, unrelated = collect_rows(
        fingerprint(documents(spark, [texts[0], noisy_text, texts[1]]), lexicon)
    )
    assert original["fingerprint"] == noisy["fingerprint"] != unrelated["fingerprint"]


@pytest.mark.parametrize("length", [40, 1000, 30_000])
def test_edited_text_is_more_similar_than_unrelated_text(spark, length):
    original = prose(1, length)
    unrelated = prose(2, length)
    versions = [
        original,
        original[: -length // 20],
        original[: -length // 4] + unrelated[: length // 4],
        unrelated,
    ]
    docs_df = documents(spark, [" ".join(words) for words in versions])
    fingerprints = [
        row["fingerprint"]
        for row in collect_rows(
            fingerprint(docs_df, fit_lexicon(docs_df, IMatchSettings(min_idf=0)))
        )
    ]
    pairs_df = spark.createDataFrame(
        [(fingerprints[0], other) for other in [*fingerprints, None]],
        "one string, other string",
    )
    *scores, null_score = (
        row[0]
        for row in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    )
    assert (
        scores
        == [reference_similarity(fingerprints[0], other) for other in fingerprints]
        and null_score is None
    )
    assert 1 == scores[0] > scores[1] > scores[2] > 0.05 > scores[3]


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = documents(spark, generate_corpus())
    plan = fingerprint(docs_df, fit_lexicon(docs_df))._jdf.queryExecution().sparkPlan()
    assert (plan.nodeName(), plan.child().nodeName()) == ("Project", "LocalTableScan")


def test_handles_empty_input_and_empty_lexicon(spark):
    docs_df = documents(spark, [])
    lexicon = fit_lexicon(docs_df)
    assert lexicon.size == 0 and fingerprint(docs_df, lexicon).isEmpty()
    assert fingerprint(
        documents(spark, ["a b"]), lexicon
    ).first().fingerprint == reference_fingerprint("a b", set())
