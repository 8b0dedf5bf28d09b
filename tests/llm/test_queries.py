import pytest
from conftest import data_dir

from headway.llm import queries

PER_DOCUMENT = [
    queries.similar_documents, queries.license_scan, queries.text_without_earlier_strings, queries.unrepeated_words, queries.source_mixture,
    queries.tokens_after_masking, queries.repeated_lines, queries.quality_verdicts, queries.benchmark_contamination, queries.personal_data,
    queries.piece_ids, queries.documents_like_benchmark,
]


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=lambda q: q.__name__)
def test_one_row_per_document(spark, query):
    folder = data_dir("odd")
    expected = sorted(r.doc_id for r in queries.documents(spark, folder).select("doc_id").collect())
    assert sorted(r.doc_id for r in query(spark, folder).collect()) == expected
