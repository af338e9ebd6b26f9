"""Read and write a tokenised corpus as compressed files with random access by document.

A corpus directory contains:

- `tokens/part-*.uint16.zst` or `.uint32.zst`: seekable zstandard files with one frame of
  little-endian token ids per document. File names and frames are ordered by `doc_id`.
- `index`: a Parquet table mapping each document to its file and frame.
- `files`: a Parquet table of each file's starting token offset. It is written last.

Each task attempt writes uniquely named files, and Spark commits the index rows of only one
attempt, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from fleetsieve.filesystem import Folder
from fleetsieve.llm.arrays import (
    binary_array,
    bounded_slices,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from fleetsieve.llm.chunks import (
    CHUNK_BYTES,
    configure_arrow_batch_size,
    iter_text_chunks,
)
from fleetsieve.llm.frames import (
    document_id,
    document_text,
    materialise,
    cache_per_worker,
    row_key,
)
from fleetsieve.llm.library_tokenizer import LibraryTokenizer
from fleetsieve.llm.seekable import SeekableReader, SeekableWriter
from fleetsieve.llm.segments import append_token_id, read_tokenizer_file
from fleetsieve.operators.ordering import Ordering, running_sum
from fleetsieve.operators.skew import shuffle_width
from fleetsieve.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_INDEX_SCHEMA = "doc_id bigint, file string, frame int, n_tokens bigint"
_FILES_SCHEMA = "file string, file_number bigint, start bigint, n_tokens bigint"


def write_token_files(
    documents: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    file_tokens: int = 1 << 28,
    file_documents: int = 1 << 17,
    level: int = 3,
) -> None:
    """Tokenise each `text` in full, append `end_id`, and write the token ids in `doc_id` order.

    Null or empty text is encoded as just `end_id`, and invalid UTF-8 is replaced with U+FFFD. Every
    row is written: ties on `doc_id` are ordered deterministically, and null ids sort last. Heavily
    duplicated rows are split across several tasks.

    Args:
        path: A new or empty directory on a file system accessible to both Spark and pyarrow.
        tokenizer_path: A `tokenizers` JSON file on the submitting machine. Defaults to
            `DEFAULT_TOKENIZER` in TOKENIZER_DIR.
        file_tokens: Roll over to a new file after the document that reaches this token count.
        file_documents: Maximum number of documents per file.
        level: The zstandard compression level.
    """
    spark = documents.sparkSession
    folder = Folder(spark, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    tokenizer_json = read_tokenizer_file(tokenizer_path, DEFAULT_TOKENIZER)
    load_tokenizer = cache_per_worker(spark, LibraryTokenizer, tokenizer_json)
    (folder / "tokens").create()
    location = (folder / "tokens").location()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encode(load_tokenizer(), end_id, batches)
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex[:12]
        for file_index, first_row in enumerate(encoded):
            name = f"part-{partition_id:08d}-{file_index:06d}-{attempt_id}.{first_row[1].dtype.name}.zst"
            rows = _take_until_limit(
                chain([first_row], encoded), file_tokens, file_documents
            )
            yield _write_file(location, name, rows, level)

    configure_arrow_batch_size(spark)
    texts = _sort_corpus(documents).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        (folder / "index").path
    )
    _compute_file_offsets(_read_index(spark, folder)).write.parquet(
        (folder / "files").path
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: DataFrame | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read each document's `doc_id`, `start` (corpus token offset), `n_tokens` and `token_ids`.

    Every frame is verified against its checksum, and corruption fails the job.

    Args:
        doc_ids: A table of `doc_id`. Only the frames of these documents are read and decompressed.
        as_bytes: Return token ids as packed little-endian uint32 values instead of an array.
    """
    folder = Folder(spark, path)
    index = _read_index(spark, folder)
    if doc_ids is not None:
        index = index.join(doc_ids.select(document_id()), "doc_id", "left_semi")
    # The number of documents per file is capped, so the collected lists are bounded.
    requests = index.groupBy("file").agg(
        sort_array(collect_list(struct("frame", "doc_id"))).alias("documents")
    )
    files = spark.read.schema(_FILES_SCHEMA).parquet((folder / "files").path)
    requests = requests.join(files, "file").repartitionById(
        shuffle_width(spark), col("file_number").cast("int")
    )
    id_column, id_type = (
        (_ids_as_bytes, "binary") if as_bytes else (_ids_as_lists, "array<int>")
    )
    return requests.mapInArrow(
        partial(_read_files, (folder / "tokens").location(), id_column),
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type}",
    )


def _sort_corpus(documents: DataFrame) -> DataFrame:
    """Sort globally, using a unique row id so that identical rows can span range partitions."""
    sort_keys = asc_nulls_last("doc_id"), asc("row_key")
    texts = documents.select(document_id(), row_key(), document_text())
    # Sort first so that a retried task assigns the same row ids.
    numbered = texts.sortWithinPartitions(*sort_keys).withColumn(
        "n", monotonically_increasing_id()
    )
    partitioned = numbered.repartitionByRange(
        shuffle_width(documents.sparkSession), *sort_keys, "n"
    )
    return partitioned.sortWithinPartitions(*sort_keys)


def _read_index(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet((folder / "index").path)


def _compute_file_offsets(index: DataFrame) -> DataFrame:
    files = materialise(
        index.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")), "files"
    )
    file_offsets = Ordering.sampled(files, [], ["file"]).scan(
        files,
        file_number=running_sum(lit(1)).before(),
        start=running_sum(col("n_tokens")).before(),
    )
    return file_offsets.select("file", "file_number", "start", "n_tokens")


def _encode(
    tokenizer: LibraryTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int | None, np.ndarray]]:
    id_dtype = "<u2" if max(tokenizer.largest_id, end_id) < 1 << 16 else "<u4"
    for chunk in iter_text_chunks(batches):
        ids, offsets = flatten_lists(
            append_token_id(tokenizer.encode(chunk["text"]), end_id)
        )
        yield from zip(
            chunk["doc_id"].to_pylist(), np.split(ids.astype(id_dtype), offsets[1:-1])
        )


def _take_until_limit(
    rows: Iterable[tuple[int | None, np.ndarray]], token_budget: int, max_documents: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for count, (doc_id, ids) in enumerate(rows, 1):
        yield doc_id, ids
        token_budget -= len(ids)
        if token_budget <= 0 or count >= max_documents:
            return


def _write_file(
    location: str, name: str, rows: Iterable[tuple[int | None, np.ndarray]], level: int
) -> pa.RecordBatch:
    """Write one token file and return its index rows."""
    filesystem, folder = fs.FileSystem.from_uri(location)
    doc_ids, lengths = [], []
    with filesystem.open_output_stream(
        f"{folder}/{name}", None, buffer_size=1 << 20
    ) as stream:
        writer = SeekableWriter(stream, level)
        for doc_id, ids in rows:
            writer.add(ids.tobytes())
            doc_ids.append(doc_id)
            lengths.append(len(ids))
        writer.finish()
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "file": pa.repeat(name, len(doc_ids)),
            "frame": np.arange(len(doc_ids), dtype=np.int32),
            "n_tokens": lengths,
        }
    )


def _read_files(
    location: str,
    id_column: Callable[[np.ndarray, np.ndarray], pa.Array],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = fs.FileSystem.from_uri(location)
    for request in chain.from_iterable(batch.to_struct_array() for batch in batches):
        name = request["file"].as_py()
        documents = request["documents"].values
        id_dtype = np.dtype(name.split(".")[-2]).newbyteorder("<")
        frames = documents.field("frame").to_numpy()
        with filesystem.open_input_file(f"{folder}/{name}") as file:
            reader = SeekableReader(file)
            starts = reader.content_offsets // id_dtype.itemsize
            lengths = np.diff(starts)[frames]
            for batch_slice in bounded_slices(4 * lengths, CHUNK_BYTES):
                ids = np.frombuffer(
                    b"".join(map(reader.frame, frames[batch_slice])), id_dtype
                )
                yield pa.record_batch(
                    {
                        "doc_id": documents.field("doc_id")[batch_slice],
                        "start": request["start"].as_py() + starts[frames[batch_slice]],
                        "n_tokens": lengths[batch_slice],
                        "token_ids": id_column(
                            ids, lengths_to_offsets(lengths[batch_slice])
                        ),
                    }
                )


def _ids_as_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return list_array(ids.astype(np.int32), offsets)


def _ids_as_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets)
