"""Pieces are powers of two, cover each document's tokens once and are exact."""

import json
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyho.llm import packing
from tallyho.llm.tokens import encoder, tokenizer_file

# Made-up texts: empty, control strings, white space of all kinds, several scripts, very long.
TEXTS = [None, "", " ", "a", "<|endoftext|>", "it's  two\n\n lines\t x", "żółć 漢字 😀 ١٢٣", "word " * 5000, "x" * 3000]


def test_pieces_join_to_the_ids_of_the_whole_text(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, "a")], "doc_id long, text string").selectExpr(
        "*", "'clash' as start", "0 as ids"
    )
    reference = Tokenizer.from_file(tokenizer_file())
    pieces = packing.pack(docs, tokenizer_file(), longest=64).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    for doc, text in enumerate(TEXTS):
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        own = own[::2] if doc == 3 else own  # the repeated row
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert all(p.length in (1, 2, 4, 8, 16, 32, 64) and p.doc_tokens == len(ids) for p in own)


def test_fast_ids_equal_those_of_the_tokenizer():
    fast, reference = encoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(3)
    for _ in range(300):
        text = "".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0x2000), rng.randrange(0x1F300, 0x1F700)]))
                       for _ in range(rng.randrange(60)))
        assert fast(text) == reference.encode(text, add_special_tokens=False).ids


def test_added_tokens_in_a_text_get_their_own_ids(tmp_path):
    # Made up for the test: texts that hold the string of the tokenizer's added token.
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|>\n y", "<|endoftext|", "<|ENDOFTEXT|>"]
    reference = Tokenizer.from_file(tokenizer_file())
    definition = json.loads(reference.to_str())
    definition["added_tokens"][0]["rstrip"] = True
    other = tmp_path / "other.json"
    other.write_text(json.dumps(definition))
    for path in (tokenizer_file(), str(other)):
        plain = Tokenizer.from_file(path)
        assert [list(encoder(path)(t)) for t in texts] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(encoder(tokenizer_file())(texts[0])) == 4


def test_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(), longest=100)
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).count() == 0


def test_a_bucket_holds_one_length_and_is_read_alone(spark, scratch):
    docs = spark.createDataFrame([(i, "word " * i) for i in range(1, 60)], "doc_id long, text string")
    packed = packing.pack(docs, tokenizer_file(), longest=32)
    stored = packing.write_buckets(packed, f"{scratch}/pieces")
    assert stored.columns == packed.columns and stored.count() == packed.count()
    for length in (1, 2, 4, 8, 16, 32):
        bucket = spark.read.parquet(f"{scratch}/pieces/length={length}")
        assert {len(r.ids) for r in bucket.select("ids").collect()} == {4 * length}
        plan = stored.where(f"length = {length}")._jdf.queryExecution().executedPlan().toString()
        assert f"= {length})" in plan.split("PartitionFilters: [")[1].split("]")[0]
