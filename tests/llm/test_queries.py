"""End-to-end tests of each query against brute-force results or held-out labels."""

import html
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.brute_force import rows_of
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from themeloom.llm import queries


@pytest.fixture(scope="module")
def texts(small_dir):
    return {row["doc_id"]: row["text"] for row in rows_of(small_dir, "documents")}


def is_held_out(doc_id: int, n_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % n_folds == 1


def test_language_id_is_accurate_on_held_out_documents(spark, small_dir):
    expected_langs = {
        row["doc_id"]: row["lang"] for row in rows_of(small_dir, "documents")
    }
    rows = queries.language_id(spark, small_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, is_held_out(doc_id, 3)) for doc_id in expected_langs],
    )
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in rows
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_warc_revisits_refer_to_first_page_with_same_payload(spark, medium_dir):
    pages = rows_of(medium_dir, "pages")
    first_id_by_html = {
        page["html"]: page["page_id"]
        for page in sorted(pages, key=lambda page: -page["page_id"])
    }
    expected = []
    for page_id, body in ((page["page_id"], page["html"]) for page in pages):
        record_fields = (
            ("response", None)
            if first_id_by_html[body] == page_id
            else ("revisit", first_id_by_html[body])
        )
        expected.append((page_id, len(body.encode()), sha256(body), *record_fields))
    assert_same_rows(queries.warc_revisits(spark, medium_dir), expected)


def test_repetition_metrics_match_brute_force(spark, small_dir, texts):
    metrics_df = queries.repetition_rules(spark, small_dir).select(
        "doc_id", *brute_force.repetition_metrics("")
    )
    assert_same_rows(
        metrics_df,
        [
            (doc_id, *brute_force.repetition_metrics(text).values())
            for doc_id, text in texts.items()
        ],
    )


def test_language_model_scores_match_brute_force(spark, small_dir, texts):
    train_texts = [text for doc_id, text in texts.items() if not is_held_out(doc_id, 5)]
    ppm = brute_force.Ppm(train_texts, 4)
    unigram_scores = brute_force.unigram_scores(train_texts, list(texts.values()))
    train_tokens = sum(len(brute_force.words_of(text)) + 1 for text in train_texts)
    expected = [
        (
            doc_id,
            is_held_out(doc_id, 5),
            n_tokens,
            n_known,
            train_tokens,
            base_score,
            ppm.score(text),
        )
        for (doc_id, text), (n_tokens, n_known, base_score) in zip(
            texts.items(), unigram_scores, strict=True
        )
    ]
    assert_same_rows(
        queries.ppm_scores(spark, small_dir).drop("bits_per_symbol"), expected
    )


def test_substring_dedup_matches_brute_force(spark, small_dir, texts):
    word_lists = list(map(brute_force.words_of, texts.values()))
    expected = [
        (
            doc_id,
            len(words),
            len(removed_positions),
            sha256(
                " ".join(
                    word for i, word in enumerate(words) if i not in removed_positions
                )
            ),
        )
        for doc_id, words, removed_positions in zip(
            texts,
            word_lists,
            brute_force.repeated_positions(word_lists, 35),
            strict=True,
        )
    ]
    assert_same_rows(queries.substring_dedup(spark, small_dir), expected)


def test_benchmark_decontamination_matches_brute_force(spark, small_dir, texts):
    items = {row["item_id"]: row["text"] for row in rows_of(small_dir, "benchmark")}
    contaminated_ids = [
        doc_id for doc_id, _ in brute_force.containment_scores(texts, items)
    ]
    flagged_df = queries.benchmark_decontamination(spark, small_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert contaminated_ids
    assert_same_rows(
        flagged_df,
        [
            (doc_id, doc_id in contaminated_ids, contaminated_ids.count(doc_id))
            for doc_id in texts
        ],
    )


def test_resampling_prefers_high_quality_held_out_documents(spark, medium_dir):
    selected = {
        row.doc_id: row.selected
        for row in queries.importance_resampling(spark, medium_dir).collect()
    }
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in rows_of(medium_dir, "labels")
    }
    assert len(selected) == len(rows_of(medium_dir, "documents"))
    assert (
        np.mean(
            [
                selected[doc_id]
                for doc_id, label in labels.items()
                if label == (1, 0) and is_held_out(doc_id, 5)
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [selected[doc_id] for doc_id, label in labels.items() if label != (1, 0)]
        )
        < 0.25
    )


def test_main_text_matches_article_element(spark, medium_dir):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search(r"(?s)<article>(.*)</article>", page_html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    expected = [
        (page["page_id"], page["url"], extract_article(page["html"]))
        for page in rows_of(medium_dir, "pages")
    ]
    assert_same_rows(
        queries.html_main_text(spark, medium_dir),
        [(*row, len(row[2])) for row in expected],
    )


def test_simhash_groups_match_brute_force(spark, small_dir, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force.simhash_components(fingerprints).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)


def test_token_digests_match_reference_tokenizer(spark, small_dir, texts):
    reference_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    token_ids = {
        doc_id: reference_tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(token_ids[doc_id]),
            sha256(",".join(map(str, token_ids[doc_id]))),
            sha256(text),
        )
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.bpe_round_trip(spark, small_dir), expected)
