"""Tests that each corpus pipeline stage handles its injected bad records and preserves clean ones."""

import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from tests.helpers import assert_same_rows, create_df
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, with_conflicting_columns
from themeloom.llm.bpe import BpeTokenizer, decode_ids
from themeloom.llm.queries import tokenizer_path
from themeloom.llm.tables import SCHEMAS

ITEM = generate_text(20, 900)
PASSAGE = generate_text(60, 901)
CLEAN_DOCS = [
    (n, generate_text(120, n, lang), lang)
    for n, lang in enumerate(["en", "de", "fr"] * 4)
]


def documents(spark, rows):
    return create_df(
        spark,
        [(*row, None, row[1] and len(row[1]) or None) for row in rows],
        SCHEMAS["documents"],
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    create_df(spark, [(1, ITEM), (None, None)], SCHEMAS["benchmark"]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_pipeline_filters_bad_records_and_tokenizes_clean_documents(spark, data_dir):
    dirty_docs = [
        (20, "12345 !!!", "en"),
        (21, None, None),
        (22, CLEAN_DOCS[0][1], "en"),
        (23, CLEAN_DOCS[3][1].upper().replace(" ", "\n"), None),
        (24, f"{generate_text(90, 24)} before {PASSAGE} after", "en"),
        (25, f"{PASSAGE}\nnext {generate_text(90, 25)}", "en"),
        (26, PASSAGE, "en"),
        (27, f"{generate_text(200, 27)} {ITEM}", "en"),
    ]
    documents(spark, CLEAN_DOCS + dirty_docs).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    decoded_df = decode_ids(
        run(spark, data_dir).filter("is_lossless"),
        BpeTokenizer.load(spark, tokenizer_path()),
    )
    expected = [
        *CLEAN_DOCS,
        (24, f"{generate_text(90, 24)} before after", "en"),
        (25, f"next {generate_text(90, 25)}", "en"),
    ]
    assert_same_rows(decoded_df.select("doc_id", "decoded_text", "lang"), expected)


@pytest.mark.parametrize(
    ("name", "surviving"),
    [
        ("language_id", [4, 5, 7, 8, 9, 10, 11, 12, 12, 13, 13, None, -5]),
        ("simhash_near_dedup", [1, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 13, None, -5]),
        ("substring_dedup", [1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 13, 13, None, None, -5]),
        ("benchmark_decontamination", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
        ("bpe_encoding", [doc_id for doc_id, _ in EDGE_CASE_ROWS]),
    ],
)
def test_stage_handles_edge_case_rows(spark, data_dir, name, surviving):
    docs_df = documents(
        spark,
        [
            (doc_id, text, "en" if doc_id == 12 or doc_id == 11 else None)
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    rows = dict(STAGES)[name](
        spark, with_conflicting_columns(docs_df), data_dir
    ).collect()
    assert_same_rows([row[:1] for row in rows], zip(surviving))
    if name != STAGES[-1][0]:
        assert list(rows[0].asDict()) == DOCUMENT_COLUMNS and set(rows) <= set(
            docs_df.collect()
        )


def test_drops_unknown_languages_unless_corpus_is_unlabelled(spark, data_dir):
    language_stage = STAGES[0][1]
    unknown_lang_row = (99, generate_text(50, 0, "ru"), None)
    assert_same_rows(
        language_stage(
            spark, documents(spark, [*CLEAN_DOCS, unknown_lang_row]), data_dir
        ),
        documents(spark, CLEAN_DOCS),
    )
    unlabelled_df = documents(spark, [unknown_lang_row, (1, "1", None)])
    assert_same_rows(
        language_stage(spark, unlabelled_df, data_dir),
        documents(spark, [unknown_lang_row]),
    )


def test_substring_dedup_recomputes_n_chars(spark, data_dir):
    docs_df = documents(spark, [(n, f"{PASSAGE} é{n}", None) for n in (1, 22)])
    deduped_df = dict(STAGES)["substring_dedup"](spark, docs_df, data_dir)
    assert_same_rows(deduped_df.select("text", "n_chars"), [("é1", 2), ("é22", 3)])


def test_pipeline_handles_empty_input(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).collect() == []
