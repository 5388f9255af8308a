"""Test SentencePiece encoding and decoding against the sentencepiece library and with round trips."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from equity_engine.llm import pieces
from equity_engine.llm.pieces import PieceModel, decode, encode, load_model
from equity_engine.workspace import create_small_df
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import make_documents, generate_words, add_extra_columns

EDGE_CASE_TEXTS = [
    *[
        "",
        " ",
        "  two  spaces ",
        "\n",
        "a\r\nb;\r\n\n",
        "\ttab",
        " " * 41 + "x",
        "<s> </s> <unk> <0x41>",
        "\x00\x7f",
    ],
    *[
        "naïve 梦 𝄞 🙂",
        "12345.678",
        "ab" * 20_000,
        "same",
        "same",
        " ".join(generate_words(Random(0), 30_000)),
    ],
]


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model.serialized)


@pytest.fixture(scope="module")
def encoder(model):
    return pieces._Encoder(model)


def make_unigram_model(path, scores: dict[str, float]) -> PieceModel:
    proto = ModelProto()
    proto.normalizer_spec.name = "identity"
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        proto.pieces.add(piece=piece, score=score)
    path.write_bytes(proto.SerializeToString())
    return load_model(str(path))


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, model, library):
    docs = add_extra_columns(
        make_documents(spark, [None, *EDGE_CASE_TEXTS]), "token_ids"
    ).repartition(3)
    round_trip_df = encode(docs, model).select(
        "doc_id", "token_ids", decode(F.col("token_ids"), model)
    )
    assert to_sorted_tuples(round_trip_df) == [
        (0, None, None),
        *((n, library.encode(text), text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)),
    ]
    assert encode(make_documents(spark, []), model).collect() == []


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.one_of(
                st.sampled_from(" \n\r▁;.theinra=-"), st.characters(codec="utf-8")
            )
        ),
        min_size=1,
    )
)
def test_arbitrary_batches_match_sentencepiece(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, num_threads=1
    )


def test_unigram_encoding_matches_sentencepiece(tmp_path):
    rng = Random(1)
    vocabulary = {
        "".join(rng.choices("abc", k=length))
        for length in (1, 2, 3, 4)
        for _ in range(12)
    }
    model_pieces = [
        "▁",
        *sorted(vocabulary),
        *(f"▁{piece}" for piece in sorted(vocabulary)[::3]),
    ]
    model = make_unigram_model(
        tmp_path / "unigram.model",
        {piece: -rng.randrange(64, 4096) / 256 for piece in model_pieces},
    )
    texts = ["".join(rng.choices("aaabbbccc  x\n", k=length)) for length in range(200)]
    expected = SentencePieceProcessor(model_proto=model.serialized).encode(
        texts, num_threads=1
    )
    assert pieces._Encoder(model).encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("merges", [True, False])
def test_user_defined_symbols_are_not_split(model, tmp_path, merges):
    base_model = (
        model
        if merges
        else make_unigram_model(
            tmp_path / "plain.model", {"▁": -2.0, "the": -3.0, "s": -4.0, "<": -5.0}
        )
    )
    proto = ModelProto.FromString(base_model.serialized)
    symbols = ["<sep>", "<sep>>", "[a▁b]", "\n\n", "𝄞"]
    for symbol in symbols:
        proto.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    (path := tmp_path / "symbols.model").write_bytes(proto.SerializeToString())
    parts = ["<sep>", "<sep", ">", "[a b]", "[a ", "\n\n.", "𝄞", "the", "s", " "]
    rng = Random(2)
    texts = ["".join(rng.choices(parts, k=length % 20)) for length in range(300)]
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts, num_threads=1)
    assert (
        pieces._Encoder(load_model(str(path))).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_each_trie_node_is_scored_once(model):
    class LookupRecorder(dict):
        def __missing__(self, key):
            lookups.append(key)
            return transitions[key]

    encoder, lookups = pieces._Encoder(model), []
    encoder.encode(pa.array([""]))
    transitions, encoder.moves = encoder.moves, LookupRecorder()
    encoder.encode(pa.array(["there then the", "then theme there"]))
    assert len(lookups) == len(
        {
            word[:end]
            for word in (" there", " then", " theme")
            for end in range(1, len(word) + 1)
        }
    )


def test_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(pieces, "_MAX_REMEMBERED_STEPS", 3)
    encoder = pieces._Encoder(model)
    for text in ("the first batch", "the second batch"):
        assert encoder.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("hello")
    cases = [
        ([1, *hello_ids, 2], "hello"),
        ([*hello_ids, None], "hello"),
        ([0], "⁇ "),
        ([-1, 10**6], "⁇  ⁇ "),
        ([258], "�"),
    ]
    cases_df = create_small_df(spark, cases, "ids array<int>, expected string")
    assert (
        cases_df.filter(
            ~decode(F.col("ids"), model).eqNullSafe(F.col("expected"))
        ).collect()
        == []
    )


def test_rejects_pieces_that_span_words(tmp_path):
    with pytest.raises(ValueError, match="spans words"):
        make_unigram_model(tmp_path / "spanning.model", {"a": -1.0, "a▁a": -1.0})
