"""Sentence-piece encoding gives the ids, spans and texts of the library it follows."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as model_format

from retainlens.llm import pieces

PARTS = [
    "a", "b", "the", " ", "  ", "\n", "▁", "é", "é", "漢", "🎉", "1", "23", "\0", "\r", "<s>", "<0x41>", "　", "ﬁ", "�", "ing", " " * 17,
    "​", "Ａ", "가", "가",
]


def made_up_texts(count):
    draw = random.Random(4)
    return ["", " ", *("".join(draw.choices(PARTS, k=draw.randrange(1, 40))) for _ in range(count))]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_and_decoding_equal_the_library(model_file):
    model, library = pieces.PieceModel(model_file), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in [*made_up_texts(2000), "a" * 5000]:
        ids, starts, ends = model.encode(text)
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert model.decode(ids.tolist()) == library.decode(ids.tolist())
        spans = [(piece.begin, piece.end) for piece in library.encode(text, return_type="proto").pieces]
        assert list(zip(starts.tolist(), ends.tolist(), strict=True))[1:-1] == spans
    draw = random.Random(5)
    for _ in range(500):
        ids = [draw.choice([draw.randrange(32000), draw.randrange(3, 259), 0, 1, 2]) for _ in range(6)]
        assert model.decode(ids) == library.decode(ids)


@pytest.mark.parametrize("tidy", [True, False])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps_are_applied_with_offsets(rule, tidy):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule, escape_whitespaces=True, add_dummy_prefix=True, remove_extra_whitespaces=tidy)
    settings = model_format.NormalizerSpec()
    settings.ParseFromString(library.serialized_normalizer_spec())
    normalizer = pieces.Normalizer(settings)
    for text in made_up_texts(1000):
        wanted, offsets = library.normalize(text, with_offsets=True)
        found, source = normalizer.normalize(text)
        assert found == wanted
        assert not found or source.tolist() == list(offsets)


def test_odd_rows_are_encoded(spark, model_file):
    texts = {1: None, 2: "", 3: "Été\n 🎉", 4: "Été\n 🎉", None: " x"}
    rows = [(doc_id, text, "clash") for doc_id, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = {row.doc_id: row for row in pieces.encode_documents(documents, model_file).collect()}
    assert {doc_id: row.decoded for doc_id, row in found.items()} == {doc_id: text or "" for doc_id, text in texts.items()}
    assert found[1].ids == found[2].ids == [1, 2] and found[3].ids == found[4].ids
    raw = texts[3].encode()
    assert b"".join(raw[a:b] for a, b in zip(found[3].starts, found[3].ends, strict=True)) == raw
    assert pieces.encode_documents(documents.where("false"), model_file).count() == 0
    assert pieces.digest_encodings(documents, model_file).where("doc_id = 1").first().n_tokens == 2
