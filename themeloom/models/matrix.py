"""The document-term matrix, partitioned into blocks for iterative training.

A model has one row per term, and an unpruned vocabulary does not fit on a single machine, so the model is never
collected or broadcast. Each iteration runs two grouped Arrow steps, similar to alternating least squares:

1. each *stack* (a group of document blocks) computes partial sums for its terms, one block at a time;
2. each *shard* of the vocabulary aggregates its terms' partial sums and returns them to the stacks.

A term is therefore shuffled once per stack, regardless of its frequency. Blocks are small to bound task memory,
while stacks are large and hold a single language where possible, so that few of them need the same term.
The result is checkpointed to the shared directory every few iterations to truncate the lineage, so losing
an executor only requires recomputing the iterations since the last checkpoint.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from themeloom.models.block import Block
from themeloom.models.exchange import (
    PARTIAL_SUMS_SCHEMA,
    unpack_replies,
    reply,
    pack_partial_sums,
    iter_shard_terms,
    iter_states,
    to_arrow,
    with_summary,
)
from themeloom.models.stack import (
    Stack,
    merge_partial_sums,
    block_schema,
    iter_block_keys,
    pack_block,
    pack_blocks,
    union,
)
from themeloom.operators.lookup import lookup_join
from themeloom.session import use_small_batches
from themeloom.sources.scratch import ScratchTable

# A block's entry count times the model width. Limits the size of the dense arrays in a task.
BLOCK_CELLS_SETTING = "spark.themeloom.blockCells"
DEFAULT_BLOCK_CELLS = 6_000_000

# A stack's packed entries and its term matrix cells are each limited to this multiple of a block's cells.
_STACK_TO_BLOCK_CELL_RATIO = 4
# A stack holds the old and the new state of its documents, each a row of the model's width.
_STATES_PER_DOCUMENT = 2
_MIN_WIDTH = 8
_MIN_ENTRIES_PER_TASK = 25_000
_MAX_PARTITIONS = 20_000
_CHECKPOINT_INTERVAL = 5

# Both take a block, plus the aggregated term matrix and the block's state from the previous iteration.
# A StepFn returns partial sums and the new state; an OutputFn returns columns with one row per document.
StepFn = Callable[
    [Block, np.ndarray | None, np.ndarray | None], tuple[np.ndarray, np.ndarray | None]
]
OutputFn = Callable[
    [Block, np.ndarray | None, np.ndarray | None], dict[str, np.ndarray]
]


@dataclass(frozen=True)
class TermSums:
    """A term matrix, stored as rows keyed by destination stack."""

    rows: DataFrame
    table: ScratchTable | None = None

    def summary(self) -> np.ndarray:
        """Return the output of the last iteration's ``summarize`` function, summed over all shards."""
        return _sum_summaries(self.rows)


class DocumentMatrix:
    """Document vectors packed into blocks. When used as a context manager, it caches the blocks until exit.

    :param vectors: ``doc_id, vocabulary_size, indices, weights``. An optional zero-based ``corpus`` column
        separates corpora that have disjoint term indices and their own totals. An optional ``lang`` column
        does not affect results; it is used to co-locate documents that share many terms.
    :param width: the number of topics, clusters or components to compute.
    :param n_entries: the approximate number of entries in the vectors, if known. Avoids materializing them first.
    """

    def __init__(self, vectors: DataFrame, width: int, n_entries: int | None = None):
        vectors = vectors.filter(F.size("indices") > 0)
        if "corpus" not in vectors.columns:
            vectors = vectors.withColumn("corpus", F.lit(0))
        if n_entries is None:
            vectors_table = ScratchTable(
                vectors, "vectors", n_entries=F.sum(F.size("indices"))
            )
            vectors = vectors_table.rows
            n_entries = vectors_table.metrics["n_entries"] or 0

        spark = vectors.sparkSession
        width = max(width, _MIN_WIDTH)
        max_cells = int(spark.conf.get(BLOCK_CELLS_SETTING, str(DEFAULT_BLOCK_CELLS)))
        parallelism = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                n_entries // _MIN_ENTRIES_PER_TASK,
            ),
        )
        locality_key = F.hash("lang") if "lang" in vectors.columns else F.lit(0)
        vectors = vectors.select(
            "doc_id",
            "corpus",
            "vocabulary_size",
            "indices",
            "weights",
            locality_key.alias("kin"),
        )
        self._id_type = vectors.schema["doc_id"].dataType.simpleString()
        schema = block_schema(self._id_type)
        self._fits_one_wave = n_entries * width <= parallelism * max_cells
        if self._fits_one_wave:
            bucketed_df = vectors.withColumn(
                "block", F.pmod(F.xxhash64("doc_id"), parallelism).cast("int")
            )
            groups = bucketed_df.repartitionById(parallelism, "block").groupBy("block")
            blocks = groups.applyInArrow(
                lambda rows: pack_block(rows).append_column(
                    "serial", rows["block"][:1]
                ),
                f"{schema}, serial int",
            )
        else:
            blocks = vectors.sortWithinPartitions("kin").mapInArrow(
                partial(pack_blocks, max_cells // width), schema
            )
            blocks = blocks.withColumn("serial", F.monotonically_increasing_id())
        with use_small_batches(spark):
            table = ScratchTable(
                blocks,
                "blocks",
                large_rows=True,
                n_docs=F.sum(F.size("doc_ids")),
                mean_weight=F.try_divide(F.sum("weight"), F.sum("n_entries")),
            )
        self.n_docs = table.metrics["n_docs"] or 0
        self.mean_weight = table.metrics["mean_weight"] or 0.0
        if self._fits_one_wave or not self.n_docs:
            stacked_df = table.rows.withColumn("block", F.col("serial").cast("int"))
            self.n_stacks = parallelism
        else:
            stacked_df, self.n_stacks = _assign_stacks(
                table.rows, parallelism, width, _STACK_TO_BLOCK_CELL_RATIO * max_cells
            )
        self._blocks = self._spread(
            stacked_df.select("block", "serial", "keys", "packed", "doc_ids"), "block"
        )
        grouped_keys = self._spread(
            stacked_df.select("block", "keys"), "block"
        ).groupBy("block")
        self._terms = grouped_keys.applyInArrow(
            _list_block_terms, "block int, term_index bigint"
        )

    def __enter__(self) -> "DocumentMatrix":
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def iterate(
        self,
        steps: Sequence[StepFn],
        sums: TermSums | None,
        summarize: Callable | None = None,
        traces: np.ndarray | None = None,
        offsets: Sequence[np.ndarray | None] = (),
    ) -> TermSums:
        """Run each step on every block and sum its results per term. The input ``sums`` cannot be reused afterwards.

        :param summarize: reduces a chunk of the final keys and sums to a small array, which `TermSums.summary` sums.
        :param traces: per-column thresholds at or below which a stack's sum is set to zero.
        :param offsets: per step, the values that the next step adds to each column of its float32 sums, if any.
            They reduce the shuffle size for a large matrix; see `pack_sparse`.
        """
        checkpoint = sums and sums.table
        offsets = () if self._fits_one_wave else offsets
        for iteration, (step, step_offsets) in enumerate(
            zip_longest(steps, offsets), start=1
        ):
            is_last = iteration == len(steps)
            sums = TermSums(
                self._iteration(
                    step, sums, summarize if is_last else None, traces, step_offsets
                )
            )
            if is_last or iteration % _CHECKPOINT_INTERVAL == 0:
                prev_checkpoint = checkpoint
                checkpoint = ScratchTable(sums.rows, "term-sums", large_rows=True)
                sums = TermSums(checkpoint.rows, checkpoint)
                if prev_checkpoint:
                    prev_checkpoint.discard()
        return sums

    def multiply(
        self, step: StepFn, sums: TermSums | None, summarize: Callable
    ) -> TermSums:
        """Run one step as in `iterate`, for a term matrix that is only used to project the documents.

        A term that occurs in only one stack is fully summed there, so it is summarized and projected locally and never
        shuffled. Its row is returned as zeros, and the block state holds its missing contribution to `Block.project`.
        Finding these terms costs an extra exchange, which is not worthwhile for a matrix with one block per core.
        """
        n_shards = self.n_stacks

        def run_step_with_zero_state(*inputs) -> tuple[np.ndarray, np.ndarray]:
            partial_sums, _ = step(*inputs)
            return partial_sums, np.zeros(partial_sums.shape[1])

        if self._fits_one_wave:
            return self.iterate([run_step_with_zero_state], sums, summarize)

        def emit_term_presence(stack: Stack, _) -> pa.Table:
            return pack_partial_sums(
                stack.number,
                stack.keys,
                np.ones((len(stack.keys), 1), np.float32),
                None,
                n_shards,
            )

        def run_step(stack: Stack, replies: pa.Table) -> pa.Table:
            matrix, states = unpack_replies(stack, replies)
            is_shared = stack.keys < 0
            if states is None:
                is_shared, matrix = is_shared | (matrix[:, 0] > 1), None
            else:
                is_shared[stack.rows_of(union(iter_block_keys(replies)))] = True
            matrix, _ = _run_stack_step(stack, step, matrix, states)
            shared_sums, matrix[is_shared] = matrix[is_shared], 0
            states = [
                block.project(local_sums)
                for block, local_sums, _ in stack.blocks(matrix)
            ]
            rows = pack_partial_sums(
                stack.number, stack.keys[is_shared], shared_sums, states, n_shards
            )
            return with_summary(
                rows, summarize, stack.keys[~is_shared], matrix[~is_shared]
            )

        sums = sums or TermSums(self._exchange(emit_term_presence, None, None))
        checkpoint = ScratchTable(
            self._exchange(run_step, sums, summarize), "term-sums", large_rows=True
        )
        if sums.table:
            sums.table.discard()
        return TermSums(checkpoint.rows, checkpoint)

    def load(self, term_weights: DataFrame) -> TermSums:
        """Distribute a stored ``term_index, weights`` table to the stacks. It must cover all of their terms."""
        return TermSums(lookup_join(self._terms, term_weights, ["term_index"]))

    def term_table(
        self,
        sums: TermSums,
        finalize_fn: Callable | None = None,
        labels: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``term_index, weights`` for every term in the matrix.

        :param finalize_fn: maps a chunk of terms and their sums to the terms and weights to return.
        :param labels: a table with one row per ``term_index`` to join the result to. It is shuffled to the shards,
            because the unpacked weights are several times its size.
        """

        def export(replies: pa.Table) -> pa.Table:
            chunks = (
                finalize_fn(*chunk) if finalize_fn else chunk
                for chunk in iter_shard_terms(replies)
            )
            return pa.concat_tables(
                pa.table({"term_index": terms, "weights": to_arrow(weights)})
                for terms, weights in chunks
            )

        def export_with_labels(replies: pa.Table, label_rows: pa.Table) -> pa.Table:
            label_rows = label_rows.drop_columns("shard")
            if not len(replies) or not len(label_rows):
                return label_rows[:0].append_column(
                    "weights", to_arrow(np.zeros((0, 1)))
                )
            table = export(replies)
            indices = pc.index_in(
                table["term_index"], label_rows["term_index"].combine_chunks()
            )
            return (
                label_rows.take(indices)
                .append_column("weights", table["weights"])
                .filter(indices.is_valid())
            )

        if labels is None:
            return self._shards(sums).applyInArrow(
                export, "term_index bigint, weights array<double>"
            )
        labels = labels.select("term_index", *labels.drop("term_index").columns)
        sharded_labels = labels.select(
            F.pmod("term_index", self.n_stacks).cast("int").alias("shard"), "*"
        )
        groups = self._shards(sums).cogroup(
            self._spread(sharded_labels, "shard").groupBy("shard")
        )
        return groups.applyInArrow(
            export_with_labels,
            f"{labels.schema.toNullable().toDDL()}, weights array<double>",
        )

    def document_table(
        self, output_fn: OutputFn, sums: TermSums | None, schema: str
    ) -> DataFrame:
        """Return ``doc_id`` and the columns in ``schema``, which ``output_fn`` computes for each block."""

        def compute_outputs(stack: Stack, replies: pa.Table | None) -> pa.Table:
            results = (
                output_fn(*inputs)
                for inputs in stack.blocks(*unpack_replies(stack, replies))
            )
            return pa.concat_tables(
                pa.table(
                    {"doc_id": doc_ids}
                    | {name: to_arrow(values) for name, values in columns.items()}
                )
                for doc_ids, columns in zip(stack.doc_ids(), results, strict=True)
            )

        return self._on_stacks(
            compute_outputs, sums, f"doc_id {self._id_type}, {schema}", "doc_ids"
        )

    def total_over_blocks(
        self, summary_fn: Callable[..., np.ndarray], sums: TermSums
    ) -> np.ndarray:
        """Apply ``summary_fn`` to each block, its term matrix and its state, and sum the resulting small arrays."""

        def summarize_stack(stack: Stack, replies: pa.Table) -> pa.Table:
            blocks = stack.blocks(*unpack_replies(stack, replies))
            return pa.table(
                {"summary": [sum(summary_fn(*inputs).ravel() for inputs in blocks)]}
            )

        return _sum_summaries(
            self._on_stacks(summarize_stack, sums, "summary array<double>")
        )

    def total_over_states(
        self, summary_fn: Callable[[np.ndarray], np.ndarray], sums: TermSums
    ) -> np.ndarray:
        """Like `total_over_blocks`, but aggregate only the states, without reading the blocks or the term matrix."""

        def summarize_states(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for states in iter_states(batch):
                    yield pa.record_batch(
                        {
                            "summary": [
                                sum(summary_fn(state).ravel() for state in states)
                            ]
                        }
                    )

        return _sum_summaries(
            sums.rows.select("state").mapInArrow(
                summarize_states, "summary array<double>"
            )
        )

    def total_over_terms(
        self, summary_fn: Callable[[np.ndarray], np.ndarray], sums: TermSums
    ) -> np.ndarray:
        """Apply ``summary_fn`` to each chunk of the term matrix and sum the resulting small arrays."""

        def summarize_shard(replies: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "summary": [
                        sum(
                            summary_fn(chunk).ravel()
                            for _, chunk in iter_shard_terms(replies)
                        )
                    ]
                }
            )

        return _sum_summaries(
            self._shards(sums).applyInArrow(summarize_shard, "summary array<double>")
        )

    def probe(
        self, queries: DataFrame, query_fn: Callable, schema: str, n_buckets: int
    ) -> DataFrame:
        """Route each row of ``queries`` to the blocks that contain its ``term_index`` and evaluate it there.

        ``query_fn`` maps a block and an Arrow table of queries to a table matching ``schema``. Each stack's
        queries are hashed into ``n_buckets`` groups to limit the size of each group.
        """

        def query_blocks(blocks: pa.Table, query_rows: pa.Table) -> pa.Table:
            terms = query_rows["term_index"].to_numpy()
            return pa.concat_tables(
                query_fn(block, query_rows.filter(np.isin(terms, block.keys)))
                for block, *_ in Stack(blocks, 1).blocks()
            )

        bucket = F.pmod(F.xxhash64(*queries.columns), n_buckets).cast("int")
        routed_df = lookup_join(self._terms, queries, ["term_index"]).withColumn(
            "portion", bucket
        )
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias(
            "portion"
        )
        blocks = self._blocks.select(
            F.col("block").alias("block"), all_buckets, "serial", "keys", "packed"
        )
        groups = blocks.groupBy("block", "portion").cogroup(
            routed_df.groupBy("block", "portion")
        )
        return groups.applyInArrow(query_blocks, schema)

    def _iteration(
        self,
        step: StepFn,
        sums: TermSums | None,
        summarize: Callable | None,
        traces: np.ndarray | None,
        offsets: np.ndarray | None,
    ) -> DataFrame:
        n_shards = self.n_stacks

        def run_step(stack: Stack, replies: pa.Table | None) -> pa.Table:
            stack_sums, states = _run_stack_step(
                stack, step, *unpack_replies(stack, replies)
            )
            if traces is not None:
                stack_sums *= stack_sums > traces
            return pack_partial_sums(
                stack.number, stack.keys, stack_sums, states, n_shards, offsets
            )

        return self._exchange(run_step, sums, summarize, offsets)

    def _exchange(
        self,
        stack_fn: Callable,
        sums: TermSums | None,
        summarize: Callable | None,
        offsets: np.ndarray | None = None,
    ) -> DataFrame:
        shards = self._spread(
            self._on_stacks(stack_fn, sums, PARTIAL_SUMS_SCHEMA), "shard"
        ).groupBy("shard")
        return shards.applyInArrow(
            lambda partial_sums: reply(partial_sums, summarize, offsets),
            PARTIAL_SUMS_SCHEMA,
        )

    def _on_stacks(
        self, stack_fn: Callable, sums: TermSums | None, schema: str, *columns: str
    ) -> DataFrame:
        n_shards = self.n_stacks

        def process_stack(rows: pa.Table, replies: pa.Table | None) -> pa.Table:
            result = stack_fn(Stack(rows, n_shards), replies)
            # Python workers are reused in rotation, so each idle one would otherwise retain its last stack's freed memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
            return result

        # The alias gives the key a new expression ID, since both sides of the cogroup may derive from the blocks.
        blocks = self._blocks.select(
            F.col("block").alias("block"), "serial", "keys", "packed", *columns
        )
        if sums is None:
            return blocks.groupBy("block").applyInArrow(
                lambda rows: process_stack(rows, None), schema
            )
        groups = blocks.groupBy("block").cogroup(
            self._spread(sums.rows, "block").groupBy("block")
        )
        return groups.applyInArrow(process_stack, schema)

    def _shards(self, sums: TermSums) -> GroupedData:
        return self._spread(sums.rows.drop("state", "summary"), "shard").groupBy(
            "shard"
        )

    def _spread(self, df: DataFrame, partition_col: str) -> DataFrame:
        # Hash partitioning on so few IDs would cause skew: some tasks would get several stacks and others none.
        return df.repartitionById(min(self.n_stacks, _MAX_PARTITIONS), partition_col)


def _sum_summaries(df: DataFrame) -> np.ndarray:
    sums = df.select(F.posexplode("summary")).groupBy("pos").agg(F.sum("col"))
    return np.array([value for _, value in sorted(sums.collect())])


def _run_stack_step(
    stack: Stack, step: StepFn, sums: np.ndarray | None, states: list | None
) -> tuple[np.ndarray, list]:
    """Run a step on each block of a stack and return the merged partial sums and the new block states.

    This overwrites ``sums``: its buffer is reused for the new term matrix.
    """
    new_states = []

    def iter_partial_sums() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for row_indices, inputs in stack.placed_blocks(sums, states):
            partial_sums, state = step(*inputs)
            new_states.append(state)
            yield row_indices, partial_sums

    return (
        merge_partial_sums(iter_partial_sums(), stack.is_repeated, spare=sums),
        new_states,
    )


def _list_block_terms(blocks: pa.Table) -> pa.Table:
    keys = union(iter_block_keys(blocks))
    return pa.table(
        {"block": pa.repeat(blocks["block"][0], len(keys)), "term_index": keys}
    ).filter(keys >= 0)


def _assign_stacks(
    blocks: DataFrame, parallelism: int, width: int, max_cells: int
) -> tuple[DataFrame, int]:
    """Assign blocks, ordered by language, to as few balanced stacks as ``max_cells`` allows.

    The stack count is rounded up to a multiple of ``parallelism`` and capped at the number of blocks.
    Returns the blocks with their stack ID in ``block``, and the number of stacks. Only block sizes are collected
    to the driver: the entry count or, for very short documents, the size of their states.
    """
    size = F.greatest(
        "n_entries", F.size("doc_ids").cast("bigint") * _STATES_PER_DOCUMENT * width
    )
    _, block_ids, sizes = np.array(
        sorted(blocks.select("kin", "serial", size).collect())
    ).T
    midpoints = (np.cumsum(sizes) - sizes / 2) / sizes.sum()
    min_stacks = sizes.sum() / max_cells
    while True:
        n_stacks = min(len(sizes), parallelism * math.ceil(min_stacks / parallelism))
        stack_ids = (
            midpoints * n_stacks if n_stacks < len(sizes) else np.arange(n_stacks)
        )
        assignments_df = blocks.sparkSession.createDataFrame(
            pa.table({"serial": block_ids, "block": stack_ids.astype(np.int32)})
        )
        stacked_df = blocks.join(F.broadcast(assignments_df), "serial")
        if n_stacks == len(sizes):
            return stacked_df, n_stacks
        grouped_keys = stacked_df.select("block", "keys").groupBy("block")
        key_counts = grouped_keys.applyInArrow(
            lambda rows: pa.table({"n": [len(union(iter_block_keys(rows)))]}), "n long"
        )
        load_factor = key_counts.agg(F.max("n")).first()[0] * width / max_cells
        if load_factor <= 1:
            return stacked_df, n_stacks
        min_stacks = n_stacks * load_factor
