"""Incremental maintenance of a stored corpus and its weights as documents are inserted, updated and deleted.

A merge reads and writes only the buckets of the changed documents (see `themeloom.sources.buckets`), so a small
batch needs no full scan or rewrite of the corpus. An interrupted merge leaves the previous state intact.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from themeloom.operators.changes import (
    change_order,
    latest_changes,
    newest_per_document,
)
from themeloom.operators.lookup import lookup_join
from themeloom.operators.stop_lists import StopLists
from themeloom.operators.terms import preprocess, build_term_bags, explode_bags
from themeloom.operators.weights import with_tf_idf, with_idf
from themeloom.sources.buckets import BucketStore, KeyedTable, Version
from themeloom.sources.scratch import ScratchTable, materialize, scratch_scope

_DOCS_PER_BUCKET = 50_000
_MIN_BUCKETS, _MAX_BUCKETS = 8, 16_384


def _sum_frequency_deltas(adjustments: DataFrame) -> DataFrame:
    """Sum document frequency deltas by term, dropping terms whose total is zero."""
    return (
        adjustments.groupBy("term")
        .agg(F.sum("df").alias("df"))
        .filter(F.col("df") != 0)
    )


_DOCUMENTS = KeyedTable("documents", "doc_id", newest_per_document)
_FREQUENCIES = KeyedTable("frequencies", "term", _sum_frequency_deltas)


class DocumentStore:
    """A persisted table keyed by ``doc_id`` that supports upserts and deletes.

    Deletes leave a tombstone, so a late-arriving, older upsert cannot restore the document. Merges are therefore
    idempotent, and the result does not depend on how changes are batched or ordered.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = BucketStore(spark, path)

    def create(
        self, documents: DataFrame, n_buckets: int | None = None
    ) -> "DocumentStore":
        """Write the initial documents, unless the store already exists.

        :param n_buckets: fixed at creation and sized for ``documents`` by default. Set it if you expect major growth.
        """
        if not self._store.exists():
            self._store.commit(
                _create_initial_version(self._store, documents, n_buckets)
            )
        return self

    def merge(self, changes: DataFrame) -> None:
        """Merge the output of `latest_changes`, applying only changes newer than the stored rows.

        Columns missing from ``changes`` keep their stored values, even across a delete.
        """
        version = self._store.latest()
        with scratch_scope(self._store.spark):
            version.add(
                _DOCUMENTS,
                materialize(
                    _effective_changes(version, changes).drop("replaced"), "changes"
                ),
            )
        self._store.commit(version)

    def read(self) -> DataFrame:
        """Return the current, non-deleted documents. ``change_id`` is null for those that have never changed."""
        return _read_current_documents(self._store.latest())


class WeightStore:
    """Persisted term counts and document frequencies. Updates tokenize only the changed documents.

    TF-IDF weights are computed on read, because adding a single document changes all of them.
    """

    def __init__(self, spark: SparkSession, path: str, stop_lists: StopLists):
        self._store = BucketStore(spark, path)
        self._stop_lists = stop_lists

    def create(self, corpus: DataFrame, n_buckets: int | None = None) -> "WeightStore":
        """Write the initial counts, unless the store already exists. See `DocumentStore.create` for ``n_buckets``."""
        if self._store.exists():
            return self
        version = _create_initial_version(
            self._store,
            self._count_terms(corpus.select("doc_id", "lang", "text")),
            n_buckets,
        )
        bags = version.read(_DOCUMENTS)
        with scratch_scope(self._store.spark):
            frequencies = (
                explode_bags(bags).groupBy("term").agg(F.count("*").alias("df"))
            )
            version.add(_FREQUENCIES, materialize(frequencies, "frequencies"))
        version.facts["n_docs"] = bags.count()
        self._store.commit(version)
        return self

    def apply(self, changes: DataFrame) -> None:
        """Atomically merge a batch of raw changes into the counts and frequencies. Retry the batch if interrupted."""
        version = self._store.latest()
        is_upsert = ~F.col("deleted")
        was_active = F.col("replaced.deleted").eqNullSafe(False)
        with scratch_scope(self._store.spark):
            newer_changes = _effective_changes(
                version, self._count_terms(latest_changes(changes)), ["deleted", "bag"]
            )
            batch = ScratchTable(
                newer_changes,
                "changes",
                growth=F.count_if(is_upsert) - F.count_if(was_active),
            )
            increments, decrements = (
                batch.rows.filter(condition).select(
                    F.explode(terms_column).alias("term"), F.lit(delta).alias("df")
                )
                for condition, terms_column, delta in (
                    (is_upsert, "bag.term", 1),
                    (was_active, "replaced.bag.term", -1),
                )
            )
            version.add(_DOCUMENTS, batch.rows.drop("replaced"))
            version.add(
                _FREQUENCIES,
                materialize(
                    _sum_frequency_deltas(increments.union(decrements)), "adjustments"
                ),
            )
        version.facts["n_docs"] += batch.metrics["growth"]
        self._store.commit(version)

    def idf(self) -> DataFrame:
        """Return ``term, df, n_docs, idf`` for the current, non-deleted documents."""
        version = self._store.latest()
        frequencies = _sum_frequency_deltas(version.read(_FREQUENCIES))
        n_docs = version.facts["n_docs"]
        return with_idf(
            frequencies.withColumn("n_docs", F.lit(n_docs).cast("bigint")), n_docs
        )

    def tf_idf(self) -> DataFrame:
        """Return ``doc_id, term, tf, df, tfidf``, matching a full recomputation on the current corpus."""
        version = self._store.latest()
        counts = explode_bags(_read_current_documents(version).select("doc_id", "bag"))
        frequencies = materialize(
            _sum_frequency_deltas(version.read(_FREQUENCIES)), "frequencies"
        )
        return with_tf_idf(counts, frequencies, version.facts["n_docs"])

    def _count_terms(self, corpus: DataFrame) -> DataFrame:
        return build_term_bags(preprocess(corpus, self._stop_lists)).drop("lang")


def _create_initial_version(
    store: BucketStore, documents: DataFrame, n_buckets: int | None
) -> Version:
    n_buckets = n_buckets or min(
        max(math.ceil(documents.count() / _DOCS_PER_BUCKET), _MIN_BUCKETS), _MAX_BUCKETS
    )
    cdc_defaults = {
        "changed_at": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("bigint"),
        "deleted": F.lit(False),
    }
    version = store.first_version(n_buckets)
    version.add(_DOCUMENTS, documents.withColumns(cdc_defaults))
    return version


def _effective_changes(
    version: Version, changes: DataFrame, preimage_columns: Sequence[str] = ("deleted",)
) -> DataFrame:
    """Return changes newer than the stored rows, with the old ``preimage_columns`` values in a ``replaced`` struct."""
    changes = materialize(changes, "latest-changes")
    history = version.read(_DOCUMENTS, keys=changes)
    preserved_columns = [
        name for name in history.columns if name not in changes.columns
    ]
    projected = history.select(
        "doc_id", "changed_at", "change_id", *preimage_columns, *preserved_columns
    )
    current = newest_per_document(
        lookup_join(projected, changes.select("doc_id"), ["doc_id"], "left_semi")
    )
    stored = current.select(
        "doc_id",
        change_order().alias("stored"),
        F.struct(*preimage_columns).alias("replaced"),
        *preserved_columns,
    )
    newer_changes = changes.join(stored, "doc_id", "left").filter(
        F.isnull("stored") | (change_order() > F.col("stored"))
    )
    return newer_changes.select(*history.columns, "replaced")


def _read_current_documents(version: Version) -> DataFrame:
    """Return the current documents. Base layers are anti-joined with the changed IDs to avoid aggregating them."""
    base_rows = version.read(_DOCUMENTS, slice(1))
    changes = version.read(_DOCUMENTS, slice(1, None))
    unchanged_rows = lookup_join(
        base_rows, changes.select("doc_id"), ["doc_id"], "left_anti"
    )
    latest_rows = unchanged_rows.unionByName(newest_per_document(changes))
    return latest_rows.filter(~F.col("deleted")).drop("changed_at", "deleted")
