"""All rows are synthetic."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import lit

from lanetally.llm import jobs
from lanetally.llm.manifest import EMPTY_ROOT, ManifestLayout, Manifest, proof_digest
from lanetally.runtime import create_small_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_by_id

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's sibling hashes, ordered from leaf to root."""
    siblings, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for proof, position in zip(siblings, positions):
            proof += [
                node
                for idx, node in enumerate(groups[position // fan_out])
                if idx != position % fan_out
            ]
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], siblings


def reference_proofs(rows, fan_out=8):
    """Return the Merkle root and an (id, leaf hash, shard root, proof digest) tuple for each row."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        )

    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    trees = [
        build_merkle_tree(list(map(leaf_of, shard_rows)), fan_out)
        for shard_rows in shards
    ]
    root, shard_proofs = build_merkle_tree([subroot for subroot, _ in trees], fan_out)
    return root, [
        (row[0], leaf_of(row), subroot, digest(*leaf_proof, *shard_proof))
        for shard_rows, (subroot, siblings), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard_rows, siblings)
    ]


def test_sample_documents_verify_against_stored_manifest(
    spark, sample_tables, tmp_path
):
    root, expected = reference_proofs(
        jobs.read_table(spark, sample_tables, "documents")
        .select(*ManifestLayout().fields)
        .collect()
    )
    shards_df = jobs.dataset_manifest(
        spark, sample_tables, manifest_dir=f"{tmp_path}/manifest"
    )
    assert set(collect_sorted_rows(shards_df, "subroot", "root")) == {
        (subroot, root) for _, _, subroot, _ in expected
    }
    verification_df = jobs.verified_documents(
        spark, sample_tables, manifest_dir=f"{tmp_path}/manifest"
    )
    actual = collect_sorted_rows(
        verification_df,
        "doc_id",
        "leaf",
        "subroot",
        proof_digest(),
        "folded_root",
        "verified",
    )
    assert actual == sorted((*proof, root, True) for proof in expected)
    assert jobs.manifest_differences(
        spark, sample_tables, manifest_dir=f"{tmp_path}/manifest"
    ).isEmpty()


def test_edge_case_rows_and_tree_shapes_match_reference_without_broadcast_joins(
    spark, tmp_path, setting
):
    # The fullwidth letter sorts before the emoji in UTF-8, but after it in UTF-16.
    shard_sizes = {None: 1, "": 2, "\U0001f600": 3, "Ａ": 4, "a": 9, "Z": 10}
    rows = [
        (7 * n - 20, None, lang, n or None, EDGE_CASE_TEXTS[n])
        for lang, size in shard_sizes.items()
        for n in range(size)
    ]
    rows += [(5, "s", "copies", 1, "x")] * 21 + [
        (5, "s", "copies", 1, "y" * 3_000_000),
        (None, "", "copies", -1, "-"),
    ]
    conflicting_columns = dict.fromkeys(
        ("leaf", "rank", "tree", "key", "shard", "digest", "position"), lit("own")
    )
    root, expected = reference_proofs(rows, fan_out=3)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        df = (
            create_small_df(spark, rows, SCHEMA)
            .withColumns(conflicting_columns)
            .repartition(3)
        )
        manifest = Manifest.build(df, str(tmp_path), ManifestLayout(fan_out=3))
        actual = (
            manifest.proofs(manifest.leaves)
            .select("key", "leaf", "subroot", proof_digest())
            .collect()
        )
    assert manifest.root == root and sorted(map(tuple, actual), key=repr) == sorted(
        expected, key=repr
    )
    assert (
        len(set(collect_sorted_rows(manifest.nodes, "digest")))
        == manifest.nodes.count()
    )


def test_only_rows_from_original_dataset_are_verified(spark, tmp_path):
    rows = [(n, "s", "en", 1, f"text {n}") for n in range(70)] + [
        (3, "s", "de", 1, "twin"),
        (70, "s", "en", 0, None),
    ]
    manifest = Manifest.build(create_small_df(spark, rows, SCHEMA), str(tmp_path))
    tampered_rows = [
        (4, "s", "de", 1, "text 4"),
        (5, "s", "en", 1, "Text 5"),
        (70, "s", "en", 0, ""),
        (99, "s", "en", 1, "x"),
    ]
    verification_df = manifest.verify(
        create_small_df(
            spark, [rows[3], rows[70], rows[69], rows[69], *tampered_rows], SCHEMA
        )
    )
    assert sorted(
        collect_ordered_by_id(verification_df, "doc_id", "leaf", "verified")
    ) == sorted(
        [
            (row[0], leaf_of(row), True)
            for row in (rows[3], rows[70], rows[69], rows[69])
        ]
        + [(row[0], leaf_of(row), False) for row in (rows[4], rows[5], rows[71])]
        + [(99, None, False)]
    )


def test_differences_report_only_keys_with_missing_extra_or_changed_rows(
    spark, tmp_path
):
    rows = [(n, "s", "en", 1, f"text {n}") for n in range(4)] + [
        (None, None, None, None, None),
        (4, "s", "de", 0, ""),
    ]
    duplicate_row = (5, "s", "de", 1, "x" * 1_000_000)
    manifest = Manifest.build(
        create_small_df(spark, [*rows, *[duplicate_row] * 3], SCHEMA), str(tmp_path)
    )
    modified_rows = [
        (3, "s", "de", 1, "text 3"),
        (4, "s", "de", 0, None),
        (9, "s", "en", 1, "text 0"),
    ]
    replica_rows = [rows[0], rows[2], rows[2], duplicate_row, *modified_rows]
    conflicting_columns = dict.fromkeys(
        ("key", "leaf", "surplus", "change"), lit("own")
    )
    diff_df = manifest.differences(
        create_small_df(spark, replica_rows, SCHEMA).withColumns(conflicting_columns)
    )
    assert {doc_id: tuple(rest) for doc_id, *rest in diff_df.collect()} == {
        None: ("missing", 1, 0),
        1: ("missing", 1, 0),
        2: ("extra", 0, 1),
        3: ("changed", 1, 1),
        4: ("changed", 1, 1),
        5: ("missing", 2, 0),
        9: ("extra", 0, 1),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None, None)]], ids=["none", "one"]
)
def test_single_leaf_is_root_and_empty_table_has_constant_root(spark, tmp_path, rows):
    df = create_small_df(spark, rows, SCHEMA)
    manifest = Manifest.build(df, str(tmp_path))
    assert manifest.root == (leaf_of(rows[0]) if rows else EMPTY_ROOT)
    assert collect_sorted_rows(manifest.verify(df), "proof", "verified") == [
        ([], True)
    ] * len(rows)
    assert manifest.differences(df).isEmpty() and manifest.differences(
        df.limit(0)
    ).count() == len(rows)
