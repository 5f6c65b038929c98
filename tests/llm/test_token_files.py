"""Token files against the tokeniser itself; all texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import token_files, words
from tessera.llm.token_ids import token_coder
from tessera.session import run_folder


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_block_coding_equals_the_tokenizer(tokenizer_path):
    draw = random.Random(3)
    letters = "abAZ'stm09 _-.,<|>\n\téÉ×÷İßſı̃́世界  \x00\x1c\x85Σς½²"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randrange(25))) for _ in range(3000)]
    texts += ["<|endoftext|>", "a<|startoftext|>b it's 'SUN x'", "", None]
    coder = token_coder(tokenizer_path)
    got = []
    for block in words.blocks(pa.array(texts), 5000):
        ids, sizes = coder.encode(block)
        got += [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
    assert got == [coder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_a_full_word_table_keeps_coding(tokenizer_path):
    from tessera.llm.token_ids import TokenCoder

    coder = TokenCoder(tokenizer_path)
    coder.table.limit = 50
    texts = [f"word{chr(97 + k % 26)}{chr(97 + k // 26)} again" for k in range(600)]
    for block in words.blocks(pa.array(texts), 300):
        ids, sizes = coder.encode(block)
        expected = [coder.tokenizer.encode(block.text(r).decode(), add_special_tokens=False).ids
                    for r in range(block.rows)]
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_files_hold_all_documents_in_id_order(spark, tokenizer_path):
    draw = random.Random(7)
    rows = [(k * 3, " ".join(draw.choice(("rain", "Sun", "snow,", "é9")) for _ in range(draw.randrange(40))), "x")
            for k in range(200)]
    rows += [(None, "no id", "x"), (9, "same id", "x"), (9, None, "x"), (9, "same id", "x"), (-5, "", "x"),
             (700, "long " * 50000, "x")]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_token_files(docs, run_folder(spark, "token_files"), tokenizer_path)
    got = token_files.read_token_files(spark, files, ids_at_once=300).collect()
    tokenizer = token_coder(tokenizer_path).tokenizer
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids[-1]) == (start, len(r.ids), 1)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        start += r.n_tokens
    coded = sorted((r.doc_id is not None, r.doc_id or 0, r.ids[:-1]) for r in got)
    assert coded == sorted((i is not None, i or 0, tokenizer.encode(t or "", add_special_tokens=False).ids)
                           for i, t, _ in rows)
    raw = np.concatenate([token_files.open_numbers(f"{s.path}.ids", f"<u{files.width}", 0, s.n_ids)
                          for s in files.shards])
    assert raw.tolist() == [i for r in got for i in r.ids] and raw.dtype.itemsize == 2


def test_no_documents_give_no_shards(spark, tokenizer_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = token_files.write_token_files(docs, run_folder(spark, "token_files"), tokenizer_path)
    assert files.shards == () and token_files.read_token_files(spark, files).count() == 0
