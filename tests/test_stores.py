"""Tests that stored tables stay consistent under failures, replays and out-of-order changes."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.awkward_library import at
from tests.helpers import (
    Stop,
    assert_same_rows,
    create_corpus_df,
    create_documents_df,
    create_df,
    plan_of,
    fail_before_commit,
)
from themeloom.operators.changes import latest_changes
from themeloom.operators.terms import preprocess
from themeloom.operators.vectors import tf_idf_features
from themeloom.plans.features import FeatureTables, GrowingVocabulary
from themeloom.plans.upkeep import DocumentStore, WeightStore
from themeloom.sources.buckets import BucketStore, KeyedTable
from themeloom.sources.committed import COMMIT_MARKER
from themeloom.sources.scratch import ScratchTable, scratch_scope, get_checkpoint_folder

BOOKS = [
    ("a", "English", "the cat sat"),
    ("b", "English", "cat dog dog"),
    ("c", None, None),
]
CHANGES_SCHEMA = "doc_id string, change_kind string, text string, changed_at timestamp, change_id bigint"


def generate_changes(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = [None, "", "cat", "sea sea ship", "dog sea"]
    kinds = ["put", "put", "delete", "touch"]
    changes = [
        (
            rng.choice("abcdef"),
            rng.choice(kinds),
            rng.choice(texts),
            at(rng.randrange(5)),
            n,
        )
        for n in range(20)
    ]
    return rng.sample(changes + changes[:4], 24)


def apply_changes(changes: list[tuple]) -> dict[str, str | None]:
    texts = {doc_id: text for doc_id, _, text in BOOKS}
    for doc_id, kind, text, *_ in sorted(changes, key=lambda change: change[3:]):
        if kind == "put":
            texts[doc_id] = text
        elif kind == "delete":
            texts.pop(doc_id, None)
    return texts


def expected_weights(changes: list[tuple]) -> list[tuple]:
    term_counts = {
        doc_id: Counter((text or "").replace("the", "").split())
        for doc_id, text in apply_changes(changes).items()
    }
    return brute_force.Corpus(term_counts).weights()


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def test_changes_merge_correctly_across_batches_and_compactions(spark, tmp_path):
    changes = generate_changes(1)
    store = DocumentStore(spark, str(tmp_path / "run 10:00")).create(
        create_corpus_df(spark, BOOKS), n_buckets=2
    )
    languages = {doc_id: lang for doc_id, lang, _ in BOOKS}
    for end in range(5, 30, 5):
        store.merge(
            latest_changes(create_df(spark, changes[end - 5 : end], CHANGES_SCHEMA))
        )
        expected = [
            (doc_id, languages.get(doc_id), text)
            for doc_id, text in apply_changes(changes[:end]).items()
        ]
        assert_same_rows(store.read().drop("change_id"), expected)


def put(spark, doc_id: str, change_id: int):
    return latest_changes(
        create_df(
            spark,
            [(doc_id, "put", f"edit {change_id}", at(change_id), change_id)],
            CHANGES_SCHEMA,
        )
    )


def test_single_upsert_reads_and_writes_only_its_bucket(spark, settings, tmp_path):
    books = [(f"doc{n}", None, "text") for n in range(200)]
    store = DocumentStore(spark, str(tmp_path)).create(create_corpus_df(spark, books))
    contents = {path: path.read_bytes() for path in get_parquet_mtimes(tmp_path)}
    (bucket_file,) = (
        path
        for path in contents
        if "doc0" in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    )
    for path in contents.keys() - {bucket_file}:
        path.write_bytes(b"made unreadable for the test")
    store.merge(put(spark, "doc0", 1))
    (new_file,) = get_parquet_mtimes(tmp_path).keys() - contents.keys()
    assert (
        new_file.parent.name == bucket_file.parent.name
        and pq.read_metadata(new_file).num_rows == 1
    )

    for path, content in contents.items():
        path.write_bytes(content)
    assert_same_rows(
        store.read().drop("change_id"), [("doc0", None, "edit 1"), *books[1:]]
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "SortMergeJoin" not in plan_of(store.read())


def test_layer_and_version_counts_stay_bounded_over_many_small_batches(spark, tmp_path):
    table = KeyedTable(
        "sums", "id", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )
    initial_store = BucketStore(spark, str(tmp_path))
    version = initial_store.first_version(n_buckets=1)
    version.add(table, spark.range(50).selectExpr("id", "0L AS n"))
    initial_store.commit(version)
    initial_mtimes = get_parquet_mtimes(tmp_path)
    store = BucketStore(spark, str(tmp_path))
    for batch_id in range(100):
        version = store.latest()
        version.add(
            table, create_df(spark, [(batch_id % 50, 1)], "id bigint, n bigint")
        )
        store.commit(version)
        assert len(version.layers()) <= 4 and len(get_parquet_mtimes(tmp_path)) <= 9
    assert_same_rows(
        table.fold(store.latest().read(table)), [(key, 2) for key in range(50)]
    )
    assert len(list(tmp_path.glob("manifests/*"))) == 5
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()


def test_store_can_be_created_empty(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path)).create(create_corpus_df(spark, []))
    assert store.read().collect() == []
    store.merge(put(spark, "a", 1))
    assert_same_rows(store.read(), [("a", None, "edit 1", 1)])


def test_failed_merge_leaves_corpus_unchanged(spark, tmp_path):
    store = DocumentStore(spark, str(tmp_path)).create(create_corpus_df(spark, BOOKS))
    changes = latest_changes(
        create_df(spark, [("a", "delete", None, at(1), 1)], CHANGES_SCHEMA)
    )
    with fail_before_commit("manifests"), pytest.raises(Stop):
        store.merge(changes)
    assert_same_rows(store.read().drop("change_id"), BOOKS)
    store.merge(changes)
    assert_same_rows(store.read().drop("change_id"), BOOKS[1:])


def test_incremental_weights_match_full_recompute_after_failures_and_replays(
    spark, stop_lists, tmp_path
):
    changes = generate_changes(2)
    batches = (
        create_df(spark, rows, CHANGES_SCHEMA) for rows in (changes[:12], changes[12:])
    )
    first_batch, second_batch = (
        batch.withColumn("lang", F.lit("English")) for batch in batches
    )
    store = WeightStore(spark, str(tmp_path), stop_lists).create(
        create_corpus_df(spark, BOOKS)
    )

    def read_weights():
        return store.tf_idf().select("doc_id", "term", "tf", "df", "tfidf")

    with fail_before_commit("manifests"), pytest.raises(Stop):
        store.apply(first_batch)
    assert_same_rows(read_weights(), expected_weights([]))
    store.apply(second_batch)
    assert_same_rows(read_weights(), expected_weights(changes[12:]))
    store.apply(first_batch)
    assert_same_rows(read_weights(), expected_weights(changes))
    store.apply(first_batch.union(second_batch))
    assert_same_rows(read_weights(), expected_weights(changes))
    assert {row.term for row in store.idf().collect()} == {
        row[1] for row in expected_weights(changes)
    }


def test_restart_reuses_committed_stages_and_recomputes_uncommitted_stages(
    spark, stop_lists, tmp_path
):
    corpus = create_corpus_df(spark, BOOKS)
    with fail_before_commit("vocabulary"), pytest.raises(Stop):
        FeatureTables(corpus, stop_lists, str(tmp_path)).features()
    committed_mtimes = get_parquet_mtimes(tmp_path / "term_counts")
    uncommitted_mtimes = get_parquet_mtimes(tmp_path / "vocabulary")

    unreadable_corpus = corpus.withColumn(
        "text", F.raise_error("the corpus was read again").cast("string")
    )
    resumed = FeatureTables(unreadable_corpus, stop_lists, str(tmp_path)).features()
    assert_same_rows(
        resumed.vectors, tf_idf_features(preprocess(corpus, stop_lists)).vectors
    )
    assert get_parquet_mtimes(tmp_path / "term_counts") == committed_mtimes
    assert (
        uncommitted_mtimes
        and not uncommitted_mtimes.keys()
        & get_parquet_mtimes(tmp_path / "vocabulary").keys()
    )


def test_rebuilding_term_counts_invalidates_downstream_stages(
    spark, stop_lists, tmp_path
):
    FeatureTables(create_corpus_df(spark, BOOKS), stop_lists, str(tmp_path)).features()
    (tmp_path / "term_counts" / COMMIT_MARKER).unlink()
    extended_corpus = create_corpus_df(spark, [*BOOKS, ("d", None, "ant cat")])
    rebuilt = FeatureTables(extended_corpus, stop_lists, str(tmp_path)).features()
    assert_same_rows(
        rebuilt.vectors,
        tf_idf_features(preprocess(extended_corpus, stop_lists)).vectors,
    )


def test_extending_vocabulary_preserves_existing_indices(spark, tmp_path):
    saved_vocabulary = create_df(spark, [("m", 7)], "term string, term_index bigint")
    vocabulary = GrowingVocabulary(spark, str(tmp_path)).create(saved_vocabulary)
    documents = create_documents_df(spark, {"a": ["z", "m", "b"]})
    assert [vocabulary.extend(documents), vocabulary.extend(documents)] == [2, 0]
    vocabulary.extend(create_documents_df(spark, {"b": ["a", "z"]}))
    assert_same_rows(
        vocabulary.read(),
        [("m", 7, False), ("b", 8, True), ("z", 9, True), ("a", 10, True)],
    )


def test_scratch_tables_use_checkpoint_folder_and_are_deleted_on_scope_exit(spark):
    outer = ScratchTable(spark.range(3), "outer", total=F.sum("id"))
    with scratch_scope(spark):
        inner = ScratchTable(spark.range(3), "inner")
    assert get_checkpoint_folder(spark) in outer.path and outer.metrics == {"total": 3}
    assert Path(outer.path.removeprefix("file:")).exists()
    assert not Path(inner.path.removeprefix("file:")).exists()
