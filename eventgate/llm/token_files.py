"""Token-id files for training: flat unsigned integers with 64-bit document offsets.

A dataset is a folder of file pairs.  ``part-N.ids`` holds the ids of consecutive
documents without any separator but the end id; ``part-N.docs`` holds two 64-bit
integers per document, its id and the position after its last token in the file.  Both
can be memory-mapped.  Documents ascend by id through the files, and a prefix sum over
the files' token counts gives each file its place in the whole sequence.

Null and empty texts have only the end id.  Rows that repeat an id follow each other,
ordered by a hash of the text.  Null ids are left out, as the format has no place for them.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.llm.storage import read_table
from eventgate.session import new_run_folder

#: The split pattern of the byte-level vocabularies: no merge crosses its matches.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The faster library can't split white space much longer than this.
LONG_SPACE = re.compile(r"\s{5000}")
SLICE = 1 << 20


def byte_letters() -> dict[str, int]:
    """Which byte each letter of a byte-level vocabulary stands for: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in seen} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in seen)}


class Encoder:
    """Byte-level BPE encoder for a vocabulary file of the tokenizers library.

    The vocabulary is handed to tiktoken, which gives the same ids in a fifth of the time.
    Texts with very long white space go to the tokenizers library itself.  Strings of special
    tokens are ordinary text.
    """

    def __init__(self, tokenizer_file: str, dtype: np.dtype) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(tokenizer_file)
        self.library.encode_special_tokens = True
        letters = byte_letters()
        self.tokens = {i: bytes(map(letters.__getitem__, token)) for token, i in self.library.get_vocab(with_added_tokens=False).items()}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks={token: i for i, token in self.tokens.items()}, special_tokens={})
        self.dtype = dtype

    def ids(self, text: str) -> np.ndarray:
        if LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, self.dtype)
        return np.array(self.fast.encode_ordinary(text), self.dtype)

    def encode(self, text: str) -> bytes:
        """Ids of the text as packed integers."""
        return self.ids(text).tobytes()


def id_type(tokenizer_file: str) -> np.dtype:
    """The smallest unsigned type that holds every id of the vocabulary."""
    from tokenizers import Tokenizer

    return np.dtype(np.min_scalar_type(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1)).newbyteorder("<")


def _write_part(batches: Iterator[pd.DataFrame], folder: str, tokenizer_file: str, dtype: np.dtype, end_id: int) -> Iterator[pd.DataFrame]:
    """Write the documents of one task in their order.

    Every attempt has files of its own names; only those that the finished task reports
    belong to the dataset, so a lost or repeated attempt does no harm.
    """
    from pyspark import TaskContext

    encoder, end = Encoder(tokenizer_file, dtype), np.array([end_id], dtype).tobytes()
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}-{uuid.uuid4().hex[:8]}"
    total = docs = 0
    ids = marks = None
    for batch in batches:
        if ids is None:
            ids, marks = fs.open_output_stream(f"{root}/{name}.ids"), fs.open_output_stream(f"{root}/{name}.docs")
        for doc, text in zip(batch["id"], batch["text"]):
            packed = encoder.encode(text) + end
            total, docs = total + len(packed) // dtype.itemsize, docs + 1
            ids.write(packed)
            marks.write(np.array([doc, total], "<i8").tobytes())
    if ids is not None:
        ids.close()
        marks.close()
        yield pd.DataFrame({"part": [part], "name": [name], "n_docs": [docs], "n_tokens": [total]})


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> list[dict]:
    """Encode the documents into ``folder`` and return the list of files, each with ``base``, the tokens before it."""
    spark = docs.sparkSession
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(root, recursive=True)
    dtype = id_type(tokenizer_file)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).where("id IS NOT NULL")
    order = ["id", F.xxhash64("text")]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (
        rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        .mapInPandas(lambda it: _write_part(it, folder, tokenizer_file, dtype, end_id), "part int, name string, n_docs long, n_tokens long")
        .collect()
    )
    files = [r.asDict() for r in sorted(files, key=lambda r: r["part"])]
    for file, base in zip(files, accumulate((f["n_tokens"] for f in files), initial=0)):
        file |= {"base": base, "dtype": dtype.str}
    return files


def _mapped(folder: str, name: str, dtype: str) -> np.ndarray:
    """The file as an array: memory-mapped where the folder is mounted, else read."""
    fs, root = pyarrow.fs.FileSystem.from_uri(folder)
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        return np.memmap(f"{root}/{name}", dtype, "r")
    with fs.open_input_file(f"{root}/{name}") as file:
        return np.frombuffer(file.read(), dtype)


def documents_in(folder: str, file: dict) -> Iterator[tuple[int, int, np.ndarray]]:
    """Id, global start and token ids of each document of one file."""
    ids, marks = _mapped(folder, file["name"] + ".ids", file["dtype"]), _mapped(folder, file["name"] + ".docs", "<i8").reshape(-1, 2)
    start = 0
    for doc, end in marks.tolist():
        yield doc, file["base"] + start, ids[start:end]
        start = end


def _check_sums(rows: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    for batch in rows:
        for file in batch.to_dict("records"):
            found = []
            for doc, start, ids in documents_in(folder, file):
                crc = 0
                for at in range(0, len(ids), SLICE):
                    crc = zlib.crc32(ids[at : at + SLICE].astype("<u4").tobytes(), crc)
                found.append((doc, start, len(ids), crc))
            yield pd.DataFrame(found, columns=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark, folder: str, files: list[dict]) -> DataFrame:
    """Per document, from the files: ``doc_id, start, n_tokens, ids_crc32`` (of the ids as 32-bit integers)."""
    schema = "part int, name string, n_docs long, n_tokens long, base long, dtype string"
    table = spark.createDataFrame([tuple(f[k] for k in ("part", "name", "n_docs", "n_tokens", "base", "dtype")) for f in files], schema)
    return table.repartition(max(1, len(files)), "part").mapInPandas(lambda it: _check_sums(it, folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_layout(spark, folder: str) -> DataFrame:
    """Encode ``documents`` with the 50k byte-level vocabulary in ``TOKENIZER_DIR`` and read the files back."""
    target = new_run_folder(spark, "token-files")
    files = write_token_files(read_table(spark, folder, "documents"), target, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, target, files)
