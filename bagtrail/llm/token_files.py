"""Token ids of a corpus in compressed binary files.

Documents are tokenised once and laid out in ascending order of their ids, in blocks that hold whole
documents. A static range asymmetric numeral system codes the blocks: one table of token frequencies,
counted over the whole corpus, serves them all, and each block interleaves many coder states, so that
numpy handles a step of all of them at once. At regular steps a block keeps a checkpoint, the states and
a checksum, from which a reader can start; blocks and checkpoints are decoded independently.
"""

from __future__ import annotations

import functools
import itertools
import os
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bagtrail.llm.common import read_tasks, run_dir, stage

# Tokens of a block, about: it ends with the document that reaches them.
BLOCK = 1 << 20
# Coder states of a block, and the steps from one checkpoint to the next.
LANES = 1024
STEPS = 256
# States stay between LEAST and LEAST << 32; 32 bits at a time move to the file.
LEAST = 1 << 31
# Words that a worker remembers, and bytes of text among which it looks for equal words at once.
WORDS, TEXT_BYTES = 1 << 20, 8 << 20
# Where a word ends before punctuation. Apostrophes may belong to the word, brackets and bars to a special token.
BEFORE_PUNCTUATION = r'([0-9A-Za-zÀ-ÖØ-öø-ÿ])([.,;:!?"()*#$%&])'
DIRECTORY = "part int, file string, offset long, length long, first_id long, docs long, tokens long"


class WordEncoder:
    """Tokenises texts word by word, each distinct word once; see :func:`tokenise` for the tokenizers it suits."""

    def __init__(self, tokenizer: Tokenizer, width: int):
        self.tokenizer = tokenizer
        self.width = width
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode words in long strings, which takes half the time.

        Offsets tell them apart. They are slow to read, and not needed if the tokenizer finds as many words as
        there are and all consist of letters, so that none was dropped.
        """
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        groups = [part[i:i + 300] for part in (letters, others) for i in range(0, len(part), 300)]
        for group, found in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            word_ids = found.word_ids if group[0].isalpha() else []
            if word_ids and word_ids[-1] == len(group) - 1:
                ends = np.searchsorted(word_ids, np.arange(len(group)), "right")
            else:
                at = np.fromiter(itertools.chain.from_iterable(found.offsets), np.int64, 2 * len(found.ids))[::2]
                ends = np.searchsorted(at, np.cumsum([len(w) + 1 for w in group]))
            ids, edges = np.array(found.ids, f"<u{self.width}").tobytes(), [0, *(self.width * ends).tolist()]
            self.known.update(zip(group, [ids[a:b] for a, b in zip(edges[:-1], edges[1:])]))

    def look_up(self, words: pa.Array) -> pa.Array:
        """The token ids of distinct words."""
        wanted = words.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in wanted if w not in self.known]
        if len(self.known) + len(new) > WORDS:
            self.known.clear()
            new = wanted
        self.learn(new)
        return pa.array([self.known[w] for w in wanted], pa.large_binary())

    def encode_words(self, words: pa.Array) -> pa.Array:
        """The token ids of words that may hold punctuation, which is looked up apart from the letters before it."""
        apart = pc.replace_substring_regex(words, BEFORE_PUNCTUATION, r"\1 \2")
        return joined(pc.ascii_split_whitespace(apart), self.look_up)

    def encode(self, texts: pa.Array) -> pa.Array:
        """The token ids of every text."""
        return joined(pc.ascii_split_whitespace(texts), self.encode_words)


def joined(lists: pa.ListArray, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """For every list of words their encoded values, one after the other; ``encode`` gets each distinct word once."""
    coded = lists.flatten().dictionary_encode()
    values = encode(coded.dictionary).take(coded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(lists.offsets, values), pa.scalar(b"", values.type))


@functools.lru_cache(maxsize=1)
def word_encoder(spec: str, width: int) -> WordEncoder:
    """The encoder of this Python worker; later tasks find the words of earlier ones."""
    return WordEncoder(Tokenizer.from_str(spec), width)


def encode_texts(spec: str, width: int, texts: pa.Array) -> pa.Array:
    """Token ids like those of :meth:`WordEncoder.encode`, for any tokenizer: every text as a whole."""
    found = Tokenizer.from_str(spec).encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([np.array(f.ids, f"<u{width}").tobytes() for f in found], pa.large_binary())


def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of ``TEXT_BYTES`` or more."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= TEXT_BYTES:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def tokenise(documents: DataFrame, spec: str, end_id: int, *, id_col: str = "doc_id", text_col: str = "text",
             by_word: bool = False) -> DataFrame:
    """``(id, width, ids)`` of every document: its token ids as little-endian unsigned integers of ``width`` bytes.

    ``spec`` is the tokenizer's JSON text. ``by_word`` saves most of the time with tokenizers that drop white
    space and part a word from punctuation after it, so that no token depends on the word before. Null texts
    count as empty; ``end_id`` ends every text.
    """
    width = 2 if max(end_id + 1, Tokenizer.from_str(spec).get_vocab_size()) <= 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for each core
        end = pa.scalar(end_id.to_bytes(width, "little"), pa.large_binary())
        for batch in merged(batches) if by_word else batches:
            texts = batch.column("text")
            ids = word_encoder(spec, width).encode(texts) if by_word else encode_texts(spec, width, texts)
            ids = pc.binary_join_element_wise(ids, end, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.full(len(ids), width, np.int32)), ids], ["id", "width", "ids"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "id long, width int, ids binary")


def binary(ids: np.ndarray, until: np.ndarray) -> pa.Array:
    """A column of binary values: the stretches of ``ids`` that end at ``until``."""
    size = ids.itemsize
    edges = np.concatenate([[0], size * until])
    if edges[-1] < 1 << 31:
        return pa.Array.from_buffers(pa.binary(), len(until), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids)])
    return pa.array([ids[a // size:b // size].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())


def unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The token ids of every document."""
    for width, ids in zip(batch.column("width").to_numpy(), batch.column("ids")):
        yield np.frombuffer(ids.as_buffer(), f"<u{width}")


def shared_table(tokens: DataFrame) -> tuple[np.ndarray, int]:
    """Frequency of every token id, scaled to a sum of ``1 << bits``; ids that occur get one at least."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if len(batch):
                own = np.bincount(np.concatenate(list(unpacked(batch))), minlength=len(total))
                own[:len(total)] += total
                total = own
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counts = tokens.select("width", "ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    size = int(counts["token"].max()) + 1 if len(counts) else 1  # a row per entry of the vocabulary at most
    bits = max(16, size.bit_length() + 3)
    table = np.zeros(size, np.int64)
    share = counts["n"].to_numpy(np.float64) / max(1, counts["n"].sum())
    table[counts["token"].to_numpy(np.int64)] = 1 + np.floor(share * ((1 << bits) - len(counts)))
    table[table.argmax()] += (1 << bits) - table.sum()
    return table, bits


def encode_block(ids: np.ndarray, table: np.ndarray, bits: int) -> bytes:
    """Checkpoints and coded words of a block's token ids."""
    freq, low = table.astype(np.uint64), (np.cumsum(table) - table).astype(np.uint64)
    states = np.full(LANES, LEAST, np.uint64)
    words, saved, written = [], [], 0
    # From the last step to the first, as the decoder takes out last what was put in first.
    for step in range(-(-len(ids) // LANES) - 1, -1, -1):
        part = ids[step * LANES:(step + 1) * LANES]
        x, f = states[:len(part)], freq[part]
        full = x >= f << np.uint64(63 - bits)
        words.append(x[full].astype(np.uint32))
        written += len(words[-1])
        x[full] >>= np.uint64(32)
        whole, rest = np.divmod(x, f)
        x[:] = (whole << np.uint64(bits)) + rest + low[part]
        if step % STEPS == 0:
            check = zlib.crc32(ids[step * LANES:(step + STEPS) * LANES].astype("<u4"))
            saved.append(struct.pack("<QI", written, check) + states.astype("<u8").tobytes())
    return b"".join([struct.pack("<QQ", len(saved), written), *reversed(saved), *(w.astype("<u4").tobytes() for w in reversed(words))])


def decoder(table: np.ndarray, bits: int) -> Callable[[bytes, int, int, int], np.ndarray]:
    """A function of (coded block, its number of tokens, first, until) that returns these tokens.

    It starts at the last checkpoint before ``first``. A wrong checksum raises an error.
    """
    freq, low = table.astype(np.uint64), (np.cumsum(table) - table).astype(np.uint64)
    token_of = np.repeat(np.arange(len(table), dtype=np.uint32), table)
    mask, size = np.uint64((1 << bits) - 1), 12 + 8 * LANES

    def decode(data: bytes, tokens: int, first: int, until: int) -> np.ndarray:
        n, written = struct.unpack_from("<QQ", data)
        words = np.frombuffer(data, "<u4", written, 16 + n * size)
        out, reach = [np.zeros(0, np.uint32)], STEPS * LANES
        for k in range(first // reach, -(-until // reach)):
            left, check = struct.unpack_from("<QI", data, 16 + k * size)
            states = np.frombuffer(data, "<u8", LANES, 28 + k * size).astype(np.uint64)
            at, stretch = written - left, np.empty(min(reach, tokens - k * reach), np.uint32)
            for begin in range(0, len(stretch), LANES):
                part = stretch[begin:begin + LANES]
                x = states[:len(part)]
                slot = x & mask
                part[:] = token_of[slot]
                x[:] = freq[part] * (x >> np.uint64(bits)) + slot - low[part]
                low_states = np.flatnonzero(x < LEAST)
                at += len(low_states)
                if at > written:
                    raise ValueError("damaged block: it ends too early")
                x[low_states] = x[low_states] << np.uint64(32) | words[at - len(low_states):at]
            if zlib.crc32(stretch.astype("<u4")) != check:
                raise ValueError("damaged block: the checksum of its tokens differs")
            out.append(stretch)
        skipped = first // reach * reach
        return np.concatenate(out)[first - skipped:until - skipped]

    return decode


def write_token_files(tokens: DataFrame, folder: str) -> DataFrame:
    """Write staged tokens (see :func:`tokenise`) below ``folder``, which all executors share; return the directory.

    Documents are in ascending order of their ids, null first; those with equal ids are all kept. A block
    starts with the ids and token counts of its documents. A task that is run again writes a new file, and
    the directory names only those of runs that succeeded.
    """
    table, bits = shared_table(tokens)
    spark = tokens.sparkSession
    spark.createDataFrame(pd.DataFrame({"token": np.arange(len(table)), "n": table})).coalesce(1).write.parquet(f"{folder}/frequencies")
    target = f"{folder}/blocks"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        out = path = None
        held = 0

        def close_block() -> None:
            block = np.concatenate(ids)
            known = np.array([d is not None for d in docs])
            names = np.array([d or 0 for d in docs], "<i8")
            data = b"".join([struct.pack("<Q", len(docs)), known.tobytes(), names.tobytes(),
                             np.array([len(i) for i in ids], "<i8").tobytes(), encode_block(block, table, bits)])
            rows.append((TaskContext.get().partitionId(), path, out.tell(), len(data), docs[0], len(docs), len(block)))
            out.write(data)
            docs.clear()
            ids.clear()

        for batch in batches:
            for doc, own in zip(batch.column("id").to_pylist(), unpacked(batch)):
                if out is None:
                    files, root = fs.FileSystem.from_uri(target)
                    files.create_dir(root, recursive=True)
                    path = f"{root}/{uuid.uuid4().hex}.ids"
                    out = files.open_output_stream(path, compression=None)
                docs.append(doc)
                ids.append(own)
                held += len(own)
                if held >= BLOCK:
                    close_block()
                    held = 0
        if out is not None:
            if docs:
                close_block()
            out.close()
        names = [c.split()[0] for c in DIRECTORY.split(", ")]
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema(
            [("part", pa.int32()), ("file", pa.string()), *[(c, pa.int64()) for c in names[2:]]]))

    tie = F.xxhash64("ids")
    ordered = tokens.repartitionByRange("id", tie).sortWithinPartitions("id", tie)
    return stage(ordered.mapInArrow(write, DIRECTORY), f"{folder}/directory")


def read_token_files(folder: str, spark: SparkSession, doc_ids: list[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of all documents, or of those named, from the files below ``folder``.

    ``start`` counts the tokens of all documents before; ``ids`` are little-endian unsigned integers of 32
    bits. For named documents only the stretches between checkpoints that hold them are decoded.
    """
    table = spark.read.parquet(f"{folder}/frequencies").orderBy("token").toPandas()["n"].to_numpy()
    bits = int(table.sum()).bit_length() - 1
    directory = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    in_file = Window.partitionBy("part").orderBy("offset")
    parts = directory.groupBy("part").agg(F.sum("tokens").alias("n"))  # a row per file
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    blocks = directory.withColumn("start", F.sum("tokens").over(in_file) - F.col("tokens")).join(parts, "part")
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = fs.FileSystem.from_uri(folder)
        decode = decoder(table, bits)
        for block in (b for batch in batches for b in batch.to_pylist()):
            with files.open_input_file(block["file"]) as source:
                data = source.read_at(block["length"], block["offset"])
            n = struct.unpack_from("<Q", data)[0]
            known = np.frombuffer(data, bool, n, 8)
            names, counts = np.frombuffer(data, "<i8", n, 8 + n), np.frombuffer(data, "<i8", n, 8 + 9 * n)
            until, coded = np.cumsum(counts), memoryview(data)[8 + 17 * n:]
            if wanted is None:
                chosen, ids = np.arange(n), decode(coded, int(until[-1]), 0, int(until[-1]))
            else:
                chosen = np.flatnonzero(known & np.isin(names, list(wanted)))
                ids = np.concatenate([np.zeros(0, np.uint32), *(
                    decode(coded, int(until[-1]), int(until[k] - counts[k]), int(until[k])) for k in chosen)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[chosen], mask=~known[chosen]), pa.array((until - counts)[chosen] + block["start"] + block["before"]),
                 binary(ids.astype("<u4"), np.cumsum(counts[chosen]))], ["doc_id", "start", "ids"])

    tasks = read_tasks(spark, *directory.agg(F.count(F.lit(1)), F.sum("length")).first())
    return blocks.repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """Every document's place, number of tokens and checksum, as read back from token files.

    ``tokenizer`` is the path of a tokenizer that drops white space and parts words from punctuation after them.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer, encoding="utf-8") as source:
        spec = source.read()
    folder = run_dir(spark, "token-files")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokens = stage(tokenise(documents, spec, end_id, by_word=True), f"{folder}/tokens", compression="zstd")
    write_token_files(tokens, folder)
    return read_token_files(folder, spark).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
