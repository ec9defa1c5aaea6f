import hashlib

import pytest

from skewlens.llm import merkle
from tests.llm.samples import documents, empty, rows


@pytest.mark.parametrize("ids", [None, [(-1) ** i * 2**60 + i // 2 for i in range(40)]])
def test_edits_match_a_sorted_list(spark, ids):
    """Also for ids that differ by less than a double can show."""
    docs = documents(spark, ids and [(i, f"text {i % 7} of {i}") for i in ids])
    plain = sorted(((r.doc_id if r.doc_id is not None else -1 << 63, r.text or "") for r in docs.collect()))
    found = sorted(rows(merkle.fingerprint_edits(docs)), key=lambda r: (r["doc_id"] if r["doc_id"] is not None else -1 << 63))
    assert len(found) == len(plain)
    for i, (row, (_, text)) in enumerate(zip(found, plain)):
        after = plain[(i + 1) % len(plain)][1]
        half = len(text) // 2
        edited = (text[:-half] if half else text) + after[:half]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["fingerprint"] == str(merkle.tree(text)) and row["edited_fingerprint"] == str(merkle.tree(edited))
        assert (row["near_edited"] == 1) == (text == edited) and (row["near_next"] == 1) == (text == after)


def test_single_and_no_documents(spark):
    assert merkle.fingerprint_edits(empty(spark)).count() == 0
    only = rows(merkle.fingerprint_edits(documents(spark, [(5, "abcd")])))
    assert [(r["doc_id"], r["edited_sha256"]) for r in only] == [(5, hashlib.sha256(b"abab").hexdigest())]


def test_edits_are_located():
    lines = [f"Paragraph number {i} says something." for i in range(40)]
    changed = lines.copy()
    changed[17] = "Paragraph number 17 was rewritten."
    before, after = (merkle.tree("\n".join(x)) for x in (lines, changed))
    assert merkle.edited_paragraphs(before, after) == [17]
    assert 0.9 < merkle.likeness(before, after) < 1
    assert merkle.edited_paragraphs(before, before) == [] and merkle.likeness(before, merkle.tree("")) == 0
