"""The training-data queries over tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from mise.llm import queries
from mise.llm.common import documents


@pytest.mark.parametrize("query, columns", [
    (queries.source_mix, ["doc_id", "size", "source_size", "target", "taken"]),
    (queries.document_passages, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]),
    (queries.document_quality, ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]),
    (queries.benchmark_leaks, ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]),
])
def test_every_row_gets_one_result(spark, odd_dir, query, columns):
    found = query(spark, odd_dir)
    assert found.columns == columns
    ids = documents(spark, odd_dir).select("doc_id")
    found = found.select("doc_id")
    assert found.exceptAll(ids).isEmpty() and ids.exceptAll(found).isEmpty()
