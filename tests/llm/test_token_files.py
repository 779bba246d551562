"""Token files give back what the tokenizer makes of whole texts; the texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bagtrail.llm import token_files
from bagtrail.llm.common import run_dir, stage

END = 1
TEXTS = [None, "", " \t\n", "Hello, world's  end.", "né́e   x y \x1c z \x00 a\x0bb ́c", "<|endoftext|> a<|startoftext|>b",
         "\U0001f600\U0001f600 don't DON'T 12345 ...!?", "word " * 3000, "x" * 5000, "one two", "one two",
         "It's (so) good,*** he said: \"we'll\"; 3.14% é, e\u0301, \u0130, x-. a_. ,'s a,'s a.b,c d\u00a0e \u00a0 =\u0338 f,\u0338 \u0958!",
         "<|endoftext|>. a<|startoftext|>, \u4e2d\u6587. \u00a0 \ufeff\u200b, A'S! B'd? $5,000.00 #tag a@b.cd **bold** #1, \u03a3\u0391\u03a3."]


@pytest.fixture(scope="module")
def spec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as source:
        return source.read()


def written(spark, spec, rows, **options):
    folder = run_dir(spark, "test-token-files")
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    token_files.write_token_files(stage(token_files.tokenise(table, spec, END, **options), f"{folder}/tokens"), folder)
    return folder


@pytest.mark.parametrize("by_word", [True, False])
def test_files_give_back_every_token(spark, spec, by_word, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 2000)
    monkeypatch.setattr(token_files, "STEPS", 2)
    rows = [(len(TEXTS) - k, t, "clash") for k, t in enumerate(TEXTS)]
    folder = written(spark, spec, [*rows, rows[3], (None, "no id", "clash")], by_word=by_word)
    tokenizer = Tokenizer.from_str(spec)
    want, start = [], 0
    for doc, text in [(None, "no id"), *sorted([r[:2] for r in [*rows, rows[3]]], key=lambda r: r[0])]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        want.append((doc, start, ids))
        start += len(ids)
    got = [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_token_files(folder, spark).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    some = token_files.read_token_files(folder, spark, [4, 11, 99]).collect()
    assert sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in some) == [w for w in want if w[0] in (4, 11)]


def test_a_word_is_encoded_once_whatever_punctuation_follows(spec):
    tokenizer, seen = Tokenizer.from_str(spec), []

    class Recorder:
        def encode_batch(self, texts, **options):
            seen.extend(texts)
            return tokenizer.encode_batch(texts, **options)

    encoder = token_files.WordEncoder(Recorder(), 2)
    for text in ("harbour, harbour. (harbour)", "harbour! harbour"):
        got = encoder.encode(pa.array([text, ""])).to_pylist()
        assert [np.frombuffer(ids, "<u2").tolist() for ids in got] == [tokenizer.encode(text, add_special_tokens=False).ids, []]
    assert " ".join(seen).split().count("harbour") == 1


def test_an_empty_table_gives_no_document(spark, spec):
    folder = written(spark, spec, [])
    assert token_files.read_token_files(folder, spark).count() == 0


def test_blocks_decode_from_any_checkpoint_and_notice_damage():
    rng = np.random.default_rng(3)
    table = np.zeros(500, np.int64)
    table[:300] = 1
    table[7] += (1 << 16) - 300
    ids = np.where(rng.random(700_000) < 0.3, rng.integers(0, 300, 700_000), 7).astype(np.uint32)
    data = token_files.encode_block(ids, table, 16)
    decode = token_files.decoder(table, 16)
    for first, until in [(0, len(ids)), (0, 0), (0, 1), (262_143, 262_145), (600_000, 700_000)]:
        assert (decode(data, len(ids), first, until) == ids[first:until]).all()
    with pytest.raises(ValueError, match="damaged"):
        decode(data[:-400] + bytes(400), len(ids), 0, len(ids))
