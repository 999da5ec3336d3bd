"""Passages are removed also where some tasks hold only texts that repeat nothing."""

from __future__ import annotations

from panelkit.llm.repeated_passages import remove_repeated_passages


def test_texts_without_repetition_beside_repeated_ones(spark):
    words = [" ".join(f"w{k}x{i}" for i in range(300)) for k in range(2)]
    docs = spark.createDataFrame([(1, words[0]), (2, words[0]), (3, words[1])], "doc_id long, text string").repartitionByRange(3, "doc_id")
    got = remove_repeated_passages(docs, keep_text=False).select("doc_id", "n_words", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(1, 300, 0), (2, 300, 300), (3, 300, 0)]
