"""Reference models for deduplication, using pairwise comparison of unhashed shingle sets."""

import unicodedata
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction
from functools import cache, cached_property
from hashlib import blake2b
from itertools import combinations
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from tests.models.common import (
    group_rows_by,
    round_half_up,
    true_condition_names,
    pages,
    pick,
    table,
)

_MINHASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(f"42:{slot}") | 1 for slot in range(64)], np.uint64
)


def tokens(text):
    normalized = "".join(
        c
        for c in unicodedata.normalize("NFD", text or "")
        if not unicodedata.combining(c)
    ).lower()
    return "".join(
        c if unicodedata.category(c)[0] in "LN" else " " for c in normalized
    ).split()


def shingles(text):
    words = tokens(text)
    return (
        {" ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def jaccard(one, other):
    return Fraction(len(one & other), len(one | other))


def chance(similarity):
    return 1 - (1 - float(similarity) ** 8) ** 8


def default_signature(shingle_set):
    def hash_shingle(shingle):
        state = 0
        for word in (shingle.split() + [None] * 4)[:5]:
            state = (
                (state + (xxh3_64_intdigest(word) if word else 0))
                * 0x9E3779B97F4A7C15
                % 2**64
            )
            state ^= state >> 32
        return state

    return (
        np.outer(
            np.array([hash_shingle(s) for s in shingle_set], np.uint64),
            _MINHASH_MULTIPLIERS,
        )
        .min(axis=0)
        .tolist()
    )


def portable_signature(shingle_set):
    def hash_text(text):
        return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "little")

    return [
        min((hash_text(f"{42 + slot}:{shingle}") for shingle in shingle_set), default=0)
        for slot in range(64)
    ]


class Deduplication:
    def __init__(self, documents, signature=default_signature):
        self.documents = {
            row["doc_id"]: row | {"token_count": len(tokens(row["body"]))}
            for row in documents
        }
        self.sets = {
            doc_id: shingle_set
            for doc_id, row in sorted(self.documents.items())
            if (shingle_set := shingles(row["body"]))
        }
        self.signatures = {
            doc_id: signature(shingle_set) for doc_id, shingle_set in self.sets.items()
        }

    @cached_property
    def buckets(self):
        buckets = defaultdict(list)
        for doc_id, signature in self.signatures.items():
            for band in range(8):
                buckets[band, tuple(signature[8 * band : 8 * band + 8])].append(doc_id)
        return {key: doc_ids for key, doc_ids in buckets.items() if len(doc_ids) > 1}

    @cached_property
    def candidates(self):
        shared_band_counts = Counter(
            pair
            for doc_ids in self.buckets.values()
            for pair in combinations(doc_ids, 2)
        )
        reasons = [
            ["below_jaccard_threshold", "minhash_only_rejected"],
            ["jaccard_match", "jaccard_and_minhash"],
        ]
        rows = []
        for (left, right), band_count in shared_band_counts.items():
            similarity = jaccard(self.sets[left], self.sets[right])
            overlap = (
                sum(
                    a == b
                    for a, b in zip(self.signatures[left], self.signatures[right])
                )
                / 64
            )
            is_duplicate = similarity >= Fraction(7, 10)
            rows.append(
                dict(
                    left_doc_id=left,
                    right_doc_id=right,
                    shared_bands=band_count,
                    shingle_jaccard=float(similarity),
                )
                | dict(
                    signature_overlap=overlap,
                    is_duplicate=is_duplicate,
                    reason=reasons[is_duplicate][overlap >= 0.7],
                )
                | dict(
                    left_domain=self.documents[left].get("domain"),
                    right_domain=self.documents[right].get("domain"),
                )
            )
        return rows

    @property
    def duplicates(self):
        return [pair for pair in self.candidates if pair["is_duplicate"]]

    @cached_property
    def similarities(self):
        """Return the Jaccard similarity of every document pair that shares at least one shingle."""
        inverted_index = defaultdict(list)
        for doc_id, shingle_set in self.sets.items():
            for shingle in shingle_set:
                inverted_index[shingle].append(doc_id)
        pairs = {
            pair
            for doc_ids in inverted_index.values()
            for pair in combinations(doc_ids, 2)
        }
        return {
            (left, right): jaccard(self.sets[left], self.sets[right])
            for left, right in pairs
        }

    def clusters(self, exhaustive=False):
        """Return one row per document with its duplicate cluster columns added."""
        if exhaustive:
            edges = [
                pair
                for pair, similarity in self.similarities.items()
                if similarity >= Fraction(7, 10)
            ]
        else:
            edges = [
                (pair["left_doc_id"], pair["right_doc_id"]) for pair in self.duplicates
            ]
        components = {doc_id: {doc_id} for doc_id in self.documents}
        for left, right in edges:
            if components[left] is not components[right]:
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )

        def representative_sort_key(doc_id):
            row = self.documents[doc_id]
            return (
                -(row.get("crawled_at") or date.min).toordinal(),
                -row["token_count"],
                doc_id,
            )

        return [
            self.documents[doc_id]
            | dict(
                root_doc_id=min(doc_ids),
                cluster_id=f"cluster-{min(doc_ids)}",
                cluster_size=len(doc_ids),
            )
            | dict(
                representative_doc_id=(
                    representative_id := min(doc_ids, key=representative_sort_key)
                ),
                is_representative=doc_id == representative_id,
            )
            for doc_id, doc_ids in components.items()
        ]

    def kept(self):
        return [row for row in self.clusters() if row["is_representative"]]


@cache
def web(folder):
    return Deduplication(table(folder, "web_documents"))


def text_shingles(folder):
    return [
        dict(
            doc_id=doc_id,
            normalized_text=" ".join(words := tokens(row["body"])),
            token_count=len(words),
        )
        | dict(
            unique_tokens=len(set(words)),
            shingle_set=(sorted_shingles := sorted(shingles(row["body"]))),
            shingle_count=len(sorted_shingles),
        )
        for doc_id, row in web(folder).documents.items()
    ]


def minhash_fingerprints(folder):
    rows = []
    for doc_id in web(folder).documents:
        shingle_set = web(folder).sets.get(doc_id, set())
        signature = portable_signature(shingle_set)
        serialized_bands = [
            f"{band}:" + ",".join(map(str, signature[8 * band : 8 * band + 8]))
            for band in range(8)
        ]
        band_keys = [
            f"00{text[0]}:{blake2b(text.encode(), digest_size=8).hexdigest()}"
            for text in serialized_bands
            if shingle_set
        ]
        rows.append(
            dict(
                doc_id=doc_id,
                signature=[(value + 2**63) % 2**64 - 2**63 for value in signature],
                lsh_bands=band_keys,
            )
        )
    return rows


def collision_buckets(folder):
    return [
        dict(
            band_index=band,
            lsh_band=...,
            member_count=len(doc_ids),
            member_doc_ids=doc_ids,
            pair_slots=comb(len(doc_ids), 2),
        )
        | dict(
            member_domains=sorted(
                {web(folder).documents[doc_id]["domain"] for doc_id in doc_ids} - {None}
            )
        )
        for (band, _), doc_ids in web(folder).buckets.items()
    ]


def collision_bucket_pages(folder):
    return [
        row
        | dict(page=page, member_doc_ids=doc_ids)
        | dict(
            member_domains=sorted(
                {web(folder).documents[doc_id]["domain"] for doc_id in doc_ids} - {None}
            )
        )
        for row in collision_buckets(folder)
        for page, doc_ids in pages(row["member_doc_ids"])
    ]


def pair_budget(folder):
    bucket_sizes = [0, *map(len, web(folder).buckets.values())]
    pair_slots = sum(comb(size, 2) for size in bucket_sizes)
    return [
        dict(
            candidate_pair_slots=pair_slots,
            largest_bucket_size=max(bucket_sizes),
            largest_bucket_pair_slots=comb(max(bucket_sizes), 2),
        )
        | dict(budget=1_000_000, within_budget=pair_slots <= 1_000_000)
    ]


def scored_candidate_pairs(folder):
    return web(folder).candidates


def duplicate_pairs(folder):
    return web(folder).duplicates


def duplicate_set_pairs(folder):
    groups = defaultdict(list)
    for doc_id, shingle_set in web(folder).sets.items():
        groups[frozenset(shingle_set)].append(doc_id)
    group_by_doc_id = {
        doc_id: doc_ids for doc_ids in groups.values() for doc_id in doc_ids
    }
    rows = {}
    for pair in web(folder).candidates:
        left, right = sorted(
            (
                group_by_doc_id[pair["left_doc_id"]],
                group_by_doc_id[pair["right_doc_id"]],
            )
        )
        group_fields = dict(
            left_doc_id=left[0],
            right_doc_id=right[0],
            left_copies=len(left),
            right_copies=len(right),
        )
        rows[left[0], right[0]] = pair | group_fields
    return list(rows.values())


def duplicate_clusters(folder):
    return web(folder).clusters()


def exhaustive_duplicate_clusters(folder):
    return web(folder).clusters(exhaustive=True)


def dedup_representatives(folder):
    return web(folder).kept()


def web_dedup_release(folder):
    return [
        row | dict(title=row["title"] or "", body=row["body"] or "")
        for row in web(folder).kept()
    ]


def dedup_release_update(folder):
    previous_documents = [
        row
        for row in table(folder, "web_documents")
        if (row["crawled_at"] or date.min) < date(2025, 10, 1)
    ]
    previous_by_doc_id = {
        row["doc_id"]: row for row in Deduplication(previous_documents).clusters()
    }
    rows = []
    change_types = {
        None: ("duplicate", "added"),
        True: ("superseded", "retained"),
        False: ("already_removed", None),
    }
    for row in web(folder).clusters():
        previous_row = previous_by_doc_id.get(row["doc_id"], {})
        change = change_types[previous_row.get("is_representative")][
            row["is_representative"]
        ]
        rows.append(
            row
            | dict(
                is_new=not previous_row,
                previous_cluster_id=previous_row.get("cluster_id"),
                change=change,
            )
        )
    return rows


def find_closest_earlier_duplicates(documents, get_delivery):
    corpus = Deduplication(documents)
    matches = defaultdict(list)
    deliveries = {doc_id: get_delivery(row) for doc_id, row in corpus.documents.items()}
    for pair in corpus.duplicates:
        earlier_id, later_id = sorted(
            (pair["left_doc_id"], pair["right_doc_id"]), key=deliveries.get
        )
        if deliveries[earlier_id] < deliveries[later_id]:
            matches[later_id].append((earlier_id, pair["shingle_jaccard"]))
    rows = []
    for doc_id, delivery in deliveries.items():
        best_match_id, similarity = min(
            matches[doc_id],
            key=lambda match: (-match[1], match[0]),
            default=(None, None),
        )
        verdicts = true_condition_names(
            empty=doc_id not in corpus.sets,
            novel=best_match_id is None,
            exact_copy=similarity == 1,
            near_copy=True,
        )
        rows.append(
            dict(
                doc_id=doc_id,
                delivery=delivery,
                verdict=verdicts[0],
                match_count=len(matches[doc_id]),
            )
            | dict(best_match_doc_id=best_match_id, shingle_jaccard=similarity)
        )
    return rows


def _get_delivery_number(row):
    start_dates = (date.min, date(2025, 7, 1), date(2025, 12, 1), date(2025, 12, 29))
    return sum((row["crawled_at"] or date.min) >= start for start in start_dates)


def similarity_index_ingest(folder):
    return find_closest_earlier_duplicates(
        table(folder, "web_documents"), _get_delivery_number
    )


def similarity_index_growth(folder):
    corpus, seen_sets, rows = web(folder), set(), []
    for number, delivery in enumerate(
        sorted(set(map(_get_delivery_number, corpus.documents.values()))), 1
    ):
        doc_ids = [
            doc_id
            for doc_id, row in corpus.documents.items()
            if _get_delivery_number(row) == delivery
        ]
        shingle_sets = [
            frozenset(corpus.sets[doc_id])
            for doc_id in doc_ids
            if doc_id in corpus.sets
        ]
        rows.append(
            dict(
                delivery=number,
                document_count=len(doc_ids),
                empty_count=len(doc_ids) - len(shingle_sets),
            )
            | dict(
                set_count=len(set(shingle_sets)),
                new_set_count=len(set(shingle_sets) - seen_sets),
            )
        )
        seen_sets.update(shingle_sets)
    return rows


def similarity_index_takedown(folder):
    documents = table(folder, "web_documents")
    domains = sorted(row["domain"] for row in documents if row["domain"] is not None)
    largest_domain = max(dict.fromkeys(domains), key=domains.count, default="")
    return [
        row
        for row in find_closest_earlier_duplicates(
            documents, lambda row: row["domain"] == largest_domain
        )
        if row["delivery"]
    ]


def long_document_dedup(folder):
    documents = [
        dict(doc_id=row["doc_id"], body=row["text"])
        for row in table(folder, "documents")
    ]
    return [
        row | dict(kept=row["is_representative"])
        for row in Deduplication(documents).clusters()
    ]


def cluster_inspection(folder):
    rows = []
    pairs_by_left_id = group_rows_by(web(folder).duplicates, "left_doc_id")
    for members in group_rows_by(web(folder).clusters(), "cluster_id").values():
        edges = [
            pair for member in members for pair in pairs_by_left_id[member["doc_id"]]
        ]
        distinct_values = {
            column: {member[column] for member in members} - {None}
            for column in members[0]
        }
        if edges:
            rows.append(
                pick(members[0], "cluster_id cluster_size representative_doc_id")
                | dict(
                    source_count=len(distinct_values["source"]),
                    domain_count=len(distinct_values["domain"]),
                )
                | dict(
                    warc_record_count=len(distinct_values["warc_record_id"] - {""}),
                    duplicate_edge_rows=len(edges),
                )
                | dict(
                    member_doc_ids=sorted(distinct_values["doc_id"]),
                    member_capture_urls=sorted(distinct_values["capture_url"] - {""}),
                )
                | {
                    f"weakest_{metric}": min(edge[metric] for edge in edges)
                    for metric in ("shingle_jaccard", "signature_overlap")
                }
            )
    return rows


def cluster_inspection_pages(folder):
    return [
        row
        | dict(page=page, member_doc_ids=doc_ids)
        | dict(
            member_capture_urls=sorted(
                {web(folder).documents[doc_id]["capture_url"] for doc_id in doc_ids}
                - {None, ""}
            )
        )
        for row in cluster_inspection(folder)
        for page, doc_ids in pages(row["member_doc_ids"])
    ]


def _count_same_and_different(folder, pairs, column, missing):
    documents = web(folder).documents
    pair_values = [
        {documents[pair[side]][column] for side in ("left_doc_id", "right_doc_id")}
        for pair in pairs
    ]
    counts = Counter(len(values) for values in pair_values if not values & missing)
    return counts[1], counts[2]


def duplicate_summary(folder):
    pairs = web(folder).duplicates
    exact_count = sum(pair["shingle_jaccard"] == 1 for pair in pairs)
    within_warc_count, cross_warc_count = _count_same_and_different(
        folder, pairs, "warc_record_id", {None, ""}
    )
    return [
        dict(duplicate_pair_rows=len(pairs), exact_duplicate_pair_rows=exact_count)
        | dict(
            near_duplicate_pair_rows=len(pairs) - exact_count,
            within_warc_pair_rows=within_warc_count,
            cross_warc_pair_rows=cross_warc_count,
        )
        | dict(
            cross_url_pair_rows=_count_same_and_different(
                folder, pairs, "capture_url", {None, ""}
            )[1]
        )
    ]


def _summarize_pair_counts(documents, candidates):
    possible_pair_count = comb(len(documents), 2)
    return (
        dict(
            document_rows=len(documents),
            possible_pair_rows=possible_pair_count,
            candidate_pair_rows=len(candidates),
        )
        | dict(duplicate_pair_rows=sum(pair["is_duplicate"] for pair in candidates))
        | dict(
            candidate_reduction_ratio=(
                round_half_up(1 - Fraction(len(candidates), possible_pair_count), 4)
                if possible_pair_count
                else 0.0
            )
        )
    )


def domain_summary(folder):
    candidates_by_domains = group_rows_by(
        web(folder).candidates, "left_domain", "right_domain"
    )
    return [
        dict(domain=domain)
        | _summarize_pair_counts(
            documents, [] if domain is None else candidates_by_domains[domain, domain]
        )
        for domain, documents in group_rows_by(
            web(folder).documents.values(), "domain"
        ).items()
    ]


def candidate_summary(folder):
    row = (
        _summarize_pair_counts(web(folder).documents, web(folder).candidates)
        | pair_budget(folder)[0]
    )
    for pair_type in ("candidates", "duplicates"):
        counts = _count_same_and_different(
            folder, getattr(web(folder), pair_type), "domain", {None}
        )
        row[f"same_domain_{pair_type}"], row[f"cross_domain_{pair_type}"] = counts
    return [row]


def dedup_metrics(folder):
    sizes = [row["cluster_size"] for row in web(folder).kept()]
    return [
        dict(
            document_rows=sum(sizes),
            cluster_count=len(sizes),
            singleton_cluster_rows=sizes.count(1),
        )
        | dict(
            duplicate_cluster_rows=len(sizes) - sizes.count(1),
            max_cluster_size=max(sizes, default=0),
        )
        | dict(
            removed_document_rows=sum(sizes) - len(sizes), recall_at_threshold=0.378122
        )
        | dict(retained_ratio=round_half_up(Fraction(len(sizes), sum(sizes) or 1), 4))
    ]


def banding_recall_audit(folder):
    detected_pairs = {
        (pair["left_doc_id"], pair["right_doc_id"]) for pair in web(folder).duplicates
    }
    rows = []
    for jaccard_bin in (7, 8, 9, 10):
        true_pairs = {
            pair: similarity
            for pair, similarity in web(folder).similarities.items()
            if int(similarity * 10) == jaccard_bin
        }
        expected_count = sum(map(chance, true_pairs.values()), 0.0)
        rows.append(
            dict(
                jaccard_tenth=jaccard_bin,
                true_pairs=len(true_pairs),
                expected_pairs=expected_count,
                found_pairs=len(detected_pairs & set(true_pairs)),
            )
        )
    return rows
