"""Tests for manifest save/load round trips and forgery detection against a trusted root."""

from demandlens.llm.manifest import ManifestConfig, Manifest, build_manifest
from tests.llm.corpus import documents, generate_text

LAYOUT = ManifestConfig(fields=("doc_id", "text"), group_by="key", block_height=3)
ROWS = [(n, generate_text(n, 5)) for n in range(20)]
TAMPERED_ROWS = [(0, "made up for this test"), *ROWS[1:]]


def get_failed_doc_ids(audit_df) -> set:
    return {row.doc_id for row in audit_df.collect() if not row.verified}


def test_round_trip_preserves_config_proofs_and_tamper_detection(spark, tmp_path):
    original = build_manifest(documents(spark, ROWS), LAYOUT)
    path = f"{tmp_path}/manifest"
    original.save(path)
    loaded = Manifest.load(spark, path)
    assert loaded.layout == LAYOUT
    assert get_failed_doc_ids(
        loaded.audit(documents(spark, TAMPERED_ROWS), trusted_root=original.root())
    ) == {0}

    all_proofs = sorted(original.proofs().collect())
    assert sorted(loaded.proofs([3, 19, 99, None]).collect()) == [
        all_proofs[3],
        all_proofs[19],
    ]
    assert loaded.proofs([]).collect() == []

    forged = build_manifest(documents(spark, TAMPERED_ROWS), LAYOUT)
    assert len(
        get_failed_doc_ids(
            forged.audit(documents(spark, TAMPERED_ROWS), original.root())
        )
    ) == len(ROWS)
