"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Documents are range-partitioned by id, and each task streams its partition into one *part*:

    NAME.ids      concatenated token ids: unsigned little-endian, 16 bits if they fit, else 32
    NAME.offsets  n + 1 unsigned little-endian 64-bit token offsets into NAME.ids, starting at 0
    NAME.docs     n records of a little-endian signed 64-bit id and a byte that is 1 for a null id

`manifest.json` lists the parts in order, each with its `base`: the total token count of all
preceding parts. It is written last and references only files from successful task attempts, so an
aborted job or a lost executor never exposes a partially written corpus.

Edge cases: null text is treated as empty and encodes to just `end_id`. Texts are never truncated.
Every row is written: null ids sort first, and rows with duplicate ids are ordered by text hash.
Other columns are ignored, regardless of name. Empty input produces a corpus with no parts.
"""

import json
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from plumbline.llm.support.arrays import as_binary, as_lists, permute
from plumbline.llm.support.tables import select_id_and_text
from plumbline.llm.support.tasks import (
    Columns,
    chunk_bounds,
    map_partitions,
    iter_text_chunks,
)
from plumbline.llm.tokenizer import Tokenizer
from plumbline.sources import files

MANIFEST = "manifest.json"

_OFFSET_DTYPE = np.dtype("<u8")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])

_ID_READ_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class TokenFilePart:
    """Metadata for one part. `first_doc` and `base` are its global document and token offsets."""

    name: str
    n_docs: int
    n_tokens: int
    first_doc: int
    base: int


@dataclass(frozen=True)
class TokenFiles:
    """A stored corpus. `folder` is a URI that Arrow can open: a mounted path, HDFS or S3.

    `fingerprint` identifies the documents, tokenizer and `end_id` used to build it.
    """

    folder: str
    tokenizer: str
    id_type: str
    end_id: int
    parts: tuple[TokenFilePart, ...]
    fingerprint: str = ""

    @classmethod
    def open(cls, folder: str) -> "TokenFiles":
        """Open the corpus at an absolute path or URI. Does not require a Spark session."""
        with _open_file(folder, MANIFEST) as file:
            manifest = json.loads(file.read())
        parts = tuple(TokenFilePart(**part) for part in manifest.pop("parts"))
        return cls(folder, parts=parts, **manifest)

    def __len__(self) -> int:
        return self.parts[-1].first_doc + self.parts[-1].n_docs if self.parts else 0

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index `number`, including `end_id`."""
        if not 0 <= number < len(self):
            raise IndexError(number)
        part = self.parts[
            bisect_right(self.parts, number, key=lambda p: p.first_doc) - 1
        ]
        with _open_file(self.folder, f"{part.name}.offsets") as offsets_file:
            start, end = _read_array(
                offsets_file, _OFFSET_DTYPE, number - part.first_doc, 2
            ).tolist()
        with _open_file(self.folder, f"{part.name}.ids") as ids_file:
            return _read_array(ids_file, np.dtype(self.id_type), start, end - start)

    def training_order(self, steps: Sequence[int], seed: int = 0) -> np.ndarray:
        """Return the document indices to read at the given steps of a shuffled epoch.

        An epoch visits each document once. Copies of a document are stored adjacently, so shuffling
        spreads them across the epoch. Each seed gives a different order without rewriting the
        files, and training can resume from any step.
        """
        steps = np.asarray(steps, np.int64)
        if np.any((steps < 0) | (steps >= len(self))):
            raise IndexError(f"an epoch has the steps from 0 to below {len(self)}")
        return permute(steps, len(self), seed)

    def read(self, spark: SparkSession, packed: bool = False) -> DataFrame:
        """Return one row per document with doc_id, start (global token offset), n_tokens and ids.

        `ids` is an array or, if `packed` is set, binary little-endian unsigned 32-bit integers.
        """
        corpus_bc = spark.sparkContext.broadcast(self)

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for part_index in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from corpus_bc.value._read_part(
                    corpus_bc.value.parts[part_index], packed
                )

        part_indices_df = spark.range(
            len(self.parts), numPartitions=max(len(self.parts), 1)
        )
        ids_sql_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_sql_type}"
        return map_partitions(part_indices_df, read_parts, schema)

    def _read_part(self, part: TokenFilePart, packed: bool) -> Iterator[Columns]:
        to_arrow = as_binary if packed else as_lists
        with _open_file(self.folder, f"{part.name}.offsets") as file:
            offsets = _read_array(file, _OFFSET_DTYPE, 0, part.n_docs + 1).astype(
                np.int64
            )
        with _open_file(self.folder, f"{part.name}.docs") as file:
            docs = _read_array(file, _DOCUMENT_DTYPE, 0, part.n_docs)
        with _open_file(self.folder, f"{part.name}.ids") as file:
            for start, end in chunk_bounds(np.diff(offsets), _ID_READ_BATCH_SIZE):
                bounds, records = offsets[start : end + 1], docs[start:end]
                ids = _read_array(
                    file, np.dtype(self.id_type), bounds[0], bounds[-1] - bounds[0]
                )
                yield {
                    "doc_id": pa.array(
                        records["id"].copy(), mask=records["is_null"].copy()
                    ),
                    "start": part.base + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_arrow(ids.astype("<u4"), bounds - bounds[0]),
                }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    resume: bool = False,
) -> TokenFiles:
    """Encode each text, append `end_id`, and write the token ids in ascending document id order.

    `folder` must be shared by all executors. If it already holds a complete corpus, this raises
    `FileExistsError` unless `resume` is set and the fingerprint matches. Each non-empty shuffle
    partition is written as one part, and partition size does not affect task memory usage.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 2**31:
        raise ValueError("the end id must be a non-negative 32-bit integer")
    uri = files.make_folder(spark, folder)
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "tie", xxhash64("doc_id", "text")
    )

    def build_fingerprint(checksum: int) -> str:
        return f"{checksum % 2**64:016x}-{tokenizer.digest}-{end_id}"

    if files.exists(spark, f"{folder}/{MANIFEST}"):
        if not resume:
            raise FileExistsError(f"{folder} already holds a corpus")
        (checksum,) = texts.agg(F.sum(col("tie").cast("decimal(28)"))).first()
        if (existing_corpus := TokenFiles.open(uri)).fingerprint != build_fingerprint(
            int(checksum or 0)
        ):
            raise FileExistsError(
                f"{folder} holds a corpus of other documents or settings"
            )
        return existing_corpus
    id_type = "<u2" if max(tokenizer.n_ids - 1, end_id) < 2**16 else "<u4"
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = iter_text_chunks(batches)
        if (first_chunk := next(chunks, None)) is not None:
            yield _write_part(
                chain([first_chunk], chunks), uri, tokenizer_bc.value, end_id, id_type
            )

    sorted_df = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    schema = "name string, n_docs long, n_tokens long, checksum long"
    part_stats = map_partitions(sorted_df, write_partition, schema).collect()

    parts, first_doc, base = [], 0, 0
    for name, n_docs, n_tokens, _ in sorted(part_stats):
        parts.append(TokenFilePart(name, n_docs, n_tokens, first_doc, base))
        first_doc = first_doc + n_docs
        base = base + n_tokens
    fingerprint = build_fingerprint(sum(part.checksum for part in part_stats))
    corpus = TokenFiles(uri, tokenizer.name, id_type, end_id, tuple(parts), fingerprint)
    manifest = {
        name: value for name, value in asdict(corpus).items() if name != "folder"
    }
    files.write_text(spark, f"{folder}/{MANIFEST}", json.dumps(manifest))
    return corpus


def _write_part(
    chunks: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    id_type: str,
) -> Columns:
    # Use a unique name per task attempt so a retry never collides with a straggler's files.
    name = f"tokens-{TaskContext.get().partitionId():09d}-{uuid4().hex[:12]}"
    file_system, path = _resolve_filesystem(folder)
    n_docs = n_tokens = checksum = 0
    with ExitStack() as stack:
        ids_file, offsets_file, docs_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{path}/{name}.{extension}")
            )
            for extension in ("ids", "offsets", "docs")
        )
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE))
        for chunk in chunks:
            for ids, ends in tokenizer.encode(chunk["text"]):
                ids_file.write(np.insert(ids.astype(id_type), ends, end_id))
                offsets_file.write(
                    (n_tokens + ends + np.arange(1, len(ends) + 1)).astype(
                        _OFFSET_DTYPE
                    )
                )
                n_tokens += len(ids) + len(ends)
            docs = np.empty(len(chunk), _DOCUMENT_DTYPE)
            docs["id"], docs["is_null"] = (
                chunk["doc_id"].fill_null(0),
                chunk["doc_id"].is_null(),
            )
            docs_file.write(docs.tobytes())
            n_docs += len(chunk)
            checksum = chunk["tie"].to_numpy().sum(initial=checksum)
    return {
        "name": [name],
        "n_docs": [n_docs],
        "n_tokens": [n_tokens],
        "checksum": [checksum],
    }


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _open_file(folder: str, name: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    file_system, path = _resolve_filesystem(folder)
    if isinstance(file_system, LocalFileSystem):
        return pa.memory_map(f"{path}/{name}")
    return file_system.open_input_file(f"{path}/{name}")


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int
) -> np.ndarray:
    file.seek(start * dtype.itemsize)
    return np.frombuffer(file.read_buffer(count * dtype.itemsize), dtype)
