"""Reference model of the object store's Merkle tree and per-object reference counts."""

from collections import Counter

from tests.models.claims import claim_materials
from tests.models.common import blank, sha256, table, trim


def build_merkle_tree(objects, depth=3):
    def build_subtree(prefix, entries):
        descendants, digests = [], sorted(digest for digest, _ in entries)
        if len(prefix) < depth:
            child_prefixes = sorted({digest[: len(prefix) + 1] for digest in digests})
            subtrees = [
                build_subtree(
                    child, [entry for entry in entries if entry[0].startswith(child)]
                )
                for child in child_prefixes
            ]
            descendants, digests = sum(subtrees, []), [
                subtree[0]["digest"] for subtree in subtrees
            ]
        totals = dict(
            object_count=len(entries), byte_size=sum(size for _, size in entries)
        )
        return [
            dict(
                totals,
                prefix=prefix,
                level=len(prefix),
                digest=sha256("".join(digests).encode()),
            ),
            *descendants,
        ]

    path_hashes = (
        sha256("{bucket}/{object_key}".format(**row).encode()) for row in objects
    )
    return build_subtree(
        "",
        [
            (path_hash + sha256(row["content"]), len(row["content"]))
            for path_hash, row in zip(path_hashes, objects)
        ],
    )


def object_store_digest_tree(folder):
    return build_merkle_tree(table(folder, "stored_objects"))


def referenced_objects(folder):
    key_columns = ("object_key", "annotation_key")
    reference_counts = Counter(
        (row["bucket"], row[column])
        for row in claim_materials(folder)
        for column in key_columns
    )
    for asset in table(folder, "media_assets"):
        reference_counts["asset-origin", asset["source_uri"]] += 1
        reference_counts["asset-store", trim(asset["content_path"])] += not blank(
            asset["content_path"]
        )
    for project in table(folder, "audit_projects"):
        reference_counts.update(
            (file["bucket"], file["object_key"])
            for file in project["evidence_files"] or []
            if file
        )
    reference_counts.update(
        ("crawl-archive", row["warc_filename"])
        for row in table(folder, "crawl_captures")
    )
    return [
        row
        | dict(
            sha256=sha256(row["content"]),
            byte_size=len(row["content"]),
            reference_count=count,
        )
        for row in table(folder, "stored_objects")
        if (count := reference_counts[row["bucket"], row["object_key"]])
    ]
