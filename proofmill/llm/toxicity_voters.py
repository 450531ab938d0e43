"""Lexicon and regex labeling functions for the toxicity model. Each one either fires on a text or abstains."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from proofmill.llm.batches import lists
from proofmill.llm.words import Words, read_leading_bytes, split_letter_words, mix64

# Common abusive words in English, German, French and Spanish, by category.
SEED_LEXICONS = {
    "insult": "idiot idiots moron morons imbecile loser losers fool jerk trottel dummkopf abruti crétin idiota imbécil",
    "contempt": (
        "stupid dumb pathetic worthless disgusting scum filth vermin abschaum dumm minable ordure estúpido basura"
    ),
    "profanity": (
        "fuck fucking shit bitch asshole bastard scheiße arschloch merde connard salope mierda cabrón gilipollas"
    ),
    "violence": "kill murder strangle lynch exterminate umbringen verrecke crève buter muérete matarte",
}

# RE2 patterns for abusive phrases and writing styles.
PATTERNS = {
    "personal attack": r"(?i)\byou(?: are|'re) (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|dumb|ugly|worthless)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|get lost|kill yourself|nobody likes you|i hate you)\b",
    "masked word": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a[$*]{2}hole|id[1!]ot|m0ron|stup[1!]d)",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!!",
}

STEM_BYTES = (4, 5, 6, 7)
WORD_LEXICONS = 4
REPEATS = (2, 3)

_ROW_BITS = 20


def extract_term_hashes(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (word indices, 43-bit hashes) for each term kind: whole words first, then each stem length."""
    terms_by_kind = [(np.arange(len(words)), words.hashes())]
    for length in STEM_BYTES:
        longer_idx = np.flatnonzero(words.ends - words.starts > length)
        terms_by_kind.append(
            (
                longer_idx,
                mix64(read_leading_bytes(words.data, words.starts[longer_idx], length)),
            )
        )
    return [
        (word_idx, (hashes >> _ROW_BITS + 1).view(np.int64))
        for word_idx, hashes in terms_by_kind
    ]


def distinct_pairs(
    values: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (value, row) pairs for a slice of texts."""
    pairs = np.sort(values << _ROW_BITS | rows)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) != 0], 1 << _ROW_BITS)


class LabelingFunctions:
    """Labeling functions built from seed lexicons, mined (term, kind) pairs, match count thresholds and regexes."""

    def __init__(
        self,
        mined_terms: list[tuple[int, int]],
        lexicons: Mapping[str, str] = SEED_LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
    ):
        lexicon_terms = {
            name: extract_term_hashes(split_letter_words(pa.array([words])))[0][
                1
            ].tolist()
            for name, words in lexicons.items()
        }
        for bucket in range(WORD_LEXICONS):
            lexicon_terms[f"mined words {bucket}"] = [
                term
                for term, kind in mined_terms
                if not kind and term % WORD_LEXICONS == bucket
            ]
        for stem_kind, length in enumerate(STEM_BYTES, 1):
            lexicon_terms[f"mined stems of {length} bytes"] = [
                term for term, kind in mined_terms if kind == stem_kind
            ]

        self.names = [
            *lexicon_terms,
            *(f"{min_matches} listed words" for min_matches in REPEATS),
            *patterns,
        ]
        self.terms = pd.Index(
            sorted({term for terms in lexicon_terms.values() for term in terms}),
            dtype=np.int64,
        )
        self._lexicons = np.array(
            [self.terms.isin(terms) for terms in lexicon_terms.values()]
        )
        self._patterns = list(patterns.values())

    def observe(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's `votes` bitmask, word count (`words`), match count (`listed`) and distinct `terms`."""
        words = split_letter_words(texts)
        lookups = [
            (idx, self.terms.get_indexer(hashes))
            for idx, hashes in extract_term_hashes(words)
        ]
        word_idx, term_ids = (
            np.concatenate(arrays)
            for arrays in zip(*((idx[ids >= 0], ids[ids >= 0]) for idx, ids in lookups))
        )
        match_counts = np.diff(np.searchsorted(np.unique(word_idx), words.bounds))
        text_idx, term_ids = distinct_pairs(
            np.searchsorted(words.bounds, word_idx, "right") - 1, term_ids
        )

        votes = [
            np.bincount(text_idx, lexicon[term_ids], len(texts)) > 0
            for lexicon in self._lexicons
        ]
        votes += [match_counts >= min_matches for min_matches in REPEATS]
        votes += [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in self._patterns
        ]
        bitmasks = (1 << np.arange(len(votes))) @ np.array(votes)
        terms = lists(
            term_ids.astype(np.int32),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        return pa.StructArray.from_arrays(
            [bitmasks, words.counts, match_counts, terms],
            ["votes", "words", "listed", "terms"],
        )

    def matrix(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a 0/1 matrix with one column per labeling function."""
        return bitmasks[:, None] >> np.arange(len(self.names)) & 1
