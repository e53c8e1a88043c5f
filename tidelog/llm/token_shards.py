"""A tokenized corpus stored as a folder of wavelet-matrix shards, and the Spark jobs that query it.

The folder also holds a Parquet `manifest` with one row per shard: `file`, `start` (the token count
of all preceding shards), `n_tokens` and `n_docs`. The manifest is written last and only the files
it lists are read, so orphan files from lost executors are harmless. Tasks access the folder through
Arrow file systems: a shared mount, HDFS or an object store.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, xxhash64

from tidelog.folders import Folder, materialize, workspace
from tidelog.llm.batches import LARGE_CHUNK_BYTES, iter_chunk_slices
from tidelog.llm.encoding import TOKEN_ID_DTYPE, Encoder
from tidelog.llm.wavelet import Shard, serialize_shard

MANIFEST = "manifest"
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_docs long"

# Positions are matched to shards with an equi-join on chunks of this many tokens.
_CHUNK_SIZE = 2**20
_POSITION_BATCH_SIZE = 2**16


@dataclass(frozen=True)
class TokenShards:
    folder: Folder

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: Folder,
        encoder: Encoder,
        end_id: int,
        shard_tokens: int = 2**21,
    ) -> "TokenShards":
        """Tokenize documents into an empty or missing folder, appending `end_id` to each one.

        Documents are sorted by ascending `doc_id`, nulls first, with a text hash as the tiebreaker.
        Duplicate rows are kept. Null or empty text encodes to just `end_id`, and empty input
        produces no shards. The text is shuffled once, to range-partition it by id. Each task
        buffers one shard at a time and flushes it once it reaches `shard_tokens` tokens; documents
        are never split across shards.
        """
        if folder.names():
            raise FileExistsError(f"{folder.path} is not empty")
        docs_df = documents.select(col("doc_id").cast("long"), "text")
        encode = partial(
            _encode_shards, encoder=encoder, end_id=end_id, shard_tokens=shard_tokens
        )
        written_df = docs_df.orderBy("doc_id", xxhash64("text")).mapInArrow(
            partial(_write_shards, encode=encode, uri=folder.uri),
            "part int, file string, offset long, n_tokens long, n_docs long",
        )
        with workspace(folder.spark, "shards") as work_dir:
            shards_df = materialize(written_df, "written", within=work_dir)
            # This running total is the only single-partition step, and has just one row per task.
            totals_df = shards_df.groupBy("part").agg(F.sum("n_tokens").alias("total"))
            partition_start = F.sum("total").over(Window.orderBy("part")) - col("total")
            offsets_df = shards_df.join(
                totals_df.select("part", partition_start.alias("before")), "part"
            )
            manifest_df = offsets_df.selectExpr(
                "file", "before + offset AS start", "n_tokens", "n_docs"
            )
            manifest_df.write.parquet((folder / MANIFEST).path)
        return cls(folder)

    def manifest(self) -> DataFrame:
        reader = self.folder.spark.read.schema(_MANIFEST_SCHEMA)
        return reader.parquet((self.folder / MANIFEST).path)

    def documents(self) -> DataFrame:
        """Return each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""

        def decode_documents(shard: Shard, row: dict) -> Iterator[dict]:
            offsets = shard.doc_offsets
            buffers = [
                None,
                pa.py_buffer(offsets * TOKEN_ID_DTYPE.itemsize),
                pa.py_buffer(shard.tokens()),
            ]
            token_ids = pa.Array.from_buffers(
                pa.large_binary(), len(shard.doc_ids), buffers
            )
            yield {
                "doc_id": shard.doc_ids,
                "start": row["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": token_ids.cast(pa.binary()),
            }

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return self._ask(self.manifest(), decode_documents, schema, whole=True)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and `occurrences` for each given id, using only rank queries."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_occurrences(shard: Shard, row: dict) -> Iterator[dict]:
            token_counts = np.fromiter(map(shard.count, unique_ids), np.int64)
            yield {"token_id": unique_ids, "occurrences": token_counts}

        shard_counts_df = self._ask(
            self.manifest(), count_occurrences, "token_id long, occurrences long"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id`, `position`, `doc_id` and in-document `offset` for each occurrence."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def find_occurrences(shard: Shard, row: dict) -> Iterator[dict]:
            for token_id in unique_ids:
                positions = shard.positions(token_id)
                doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
                yield {
                    "token_id": np.full(len(positions), token_id),
                    "position": row["start"] + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.doc_offsets[doc_indices],
                }

        schema = "token_id long, position long, doc_id long, offset long"
        return self._ask(self.manifest(), find_occurrences, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `position` and `token_id` for each distinct `position` within the corpus."""

        def lookup_tokens(shard: Shard, row: dict) -> Iterator[dict]:
            global_positions = np.array(row["positions"], np.int64)
            tokens = shard.access(global_positions - row["start"])
            yield {"position": global_positions, "token_id": tokens.astype(np.int64)}

        chunk_ids_sql = f"sequence(start div {_CHUNK_SIZE}, (start + n_tokens - 1) div {_CHUNK_SIZE})"
        shards_df = self.manifest().withColumn("stretch", explode(expr(chunk_ids_sql)))
        requested_df = positions.selectExpr(
            "position", f"position div {_CHUNK_SIZE} AS stretch"
        ).distinct()
        matched_df = requested_df.join(shards_df, "stretch").where(
            "position - start BETWEEN 0 AND n_tokens - 1"
        )
        batch_id = expr(f"position div {_POSITION_BATCH_SIZE} AS lot")
        grouped = matched_df.groupBy("file", "start", batch_id)
        requests_df = grouped.agg(collect_list("position").alias("positions"))
        return self._ask(requests_df, lookup_tokens, "position long, token_id long")

    def _ask(
        self,
        requests_df: DataFrame,
        query_fn: Callable[[Shard, dict], Iterable[dict]],
        schema: str,
        whole: bool = False,
    ) -> DataFrame:
        """Run `query_fn` on each request's shard `file` in a task; `whole` loads it in one read."""
        uri = self.folder.uri

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(uri)
            for batch in batches:
                for request in batch.to_struct_array():
                    row = request.as_py()
                    with fs.open_input_file(f"{root}/{row['file']}") as file:
                        shard = Shard(
                            pa.BufferReader(file.read_buffer()) if whole else file
                        )
                        yield from map(pa.record_batch, query_fn(shard, row))

        # Requests are tiny but expensive to process, so size-based partitioning gives too few tasks.
        num_partitions = int(self.folder.spark.conf.get("spark.sql.shuffle.partitions"))
        return requests_df.repartition(num_partitions).mapInArrow(
            process_partition, schema
        )


EncodedShard = tuple[pa.Array, np.ndarray, np.ndarray]


def _encode_shards(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, shard_tokens: int
) -> Iterator[EncodedShard]:
    """Tokenize the batches and yield each shard's document ids, document lengths and tokens."""

    def concat_chunks(chunks: list[EncodedShard]) -> EncodedShard:
        doc_ids, lengths, tokens = zip(*chunks)
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(lengths),
            np.concatenate(tokens),
        )

    chunks, n_buffered_tokens = [], 0
    for batch in batches:
        for chunk_slice in iter_chunk_slices(
            batch["text"], min(LARGE_CHUNK_BYTES, 2 * shard_tokens)
        ):
            token_ids, offsets = encoder.encode(
                batch["text"][chunk_slice].fill_null("")
            )
            tokens = np.insert(token_ids, offsets[1:], end_id)
            chunks.append((batch["doc_id"][chunk_slice], np.diff(offsets) + 1, tokens))
            n_buffered_tokens += len(tokens)
            if n_buffered_tokens >= shard_tokens:
                yield concat_chunks(chunks)
                chunks, n_buffered_tokens = [], 0
    if n_buffered_tokens:
        yield concat_chunks(chunks)


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encode: Callable[[Iterator[pa.RecordBatch]], Iterator[EncodedShard]],
    uri: str,
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    offset = 0
    for shard_index, (doc_ids, lengths, tokens) in enumerate(encode(batches)):
        filename = f"shard-{partition_id:07d}-{shard_index:05d}-{attempt_id}.wvm"
        with fs.open_output_stream(f"{root}/{filename}") as file:
            file.write(serialize_shard(doc_ids, lengths, tokens))
        metadata = {
            "offset": [offset],
            "n_tokens": [len(tokens)],
            "n_docs": [len(lengths)],
        }
        yield pa.record_batch(
            {
                "part": pa.array([partition_id], pa.int32()),
                "file": [filename],
                **metadata,
            }
        )
        offset += len(tokens)
