"""Test n-best segmentation against brute-force enumeration, SentencePiece and round trips."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_df, prose
from viewtide.llm.queries import SENTENCEPIECE_MODEL, nbest_segmentation
from viewtide.llm.segmentation import decode, encode, get_segmentation_ids
from viewtide.llm.vocabulary import Vocabulary

# A synthetic unigram model with many tied scores.
TOY_SCORES = {
    " ": -2,
    "a": -2,
    "b": -3,
    "ab": -4,
    "ba": -5,
    "aa": -4,
    " a": -3.5,
    "aba": -6.25,
}


@pytest.fixture(scope="module")
def model_bytes() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model_bytes) -> Vocabulary:
    return Vocabulary(model_bytes)


def toy_vocabulary(scores, tidies_spaces=False) -> Vocabulary:
    model = sentencepiece_model_pb2.ModelProto()
    model.normalizer_spec.remove_extra_whitespaces = tidies_spaces
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece.replace(" ", "▁"), score=score)
    return Vocabulary(model.SerializeToString())


def all_segmentations(text, scores):
    if not text:
        yield ()
    for piece_id, piece in enumerate(scores, 1):
        if text.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in all_segmentations(text[len(piece) :], scores)
            )


def n_best(spark, texts, vocabulary, n):
    """Return the n-best (ids, log probability) pairs for each text, best first."""
    encoded = encode(make_df(spark, enumerate(texts)), vocabulary, n)
    all_ids = F.transform(
        F.sequence(F.lit(1), F.size("runners_up") + 1),
        lambda rank: get_segmentation_ids(rank),
    )
    rows = collect_by_id(encoded.withColumn("every", all_ids))
    return [
        [
            (tuple(ids), x["log_prob"])
            for ids, x in zip(row["every"], [row, *row["runners_up"]])
        ]
        for _, row in sorted(rows.items())
    ]


@pytest.mark.parametrize(
    "scores", [TOY_SCORES, TOY_SCORES | {"b a": -5}], ids=["words", "phrases"]
)
@pytest.mark.parametrize("n", [1, 3, 12])
def test_n_best_matches_brute_force(spark, rng, scores, n):
    texts = ["".join(rng.choices("aaabb  ", k=rng.randint(1, 16))) for _ in range(300)]
    score_by_id = dict(enumerate(scores.values(), 1))
    for text, actual in zip(texts, n_best(spark, texts, toy_vocabulary(scores), n)):
        candidates = {
            ids: sum(map(score_by_id.get, ids))
            for ids in all_segmentations(" " + text, scores)
        }
        assert [score for _, score in actual] == sorted(
            candidates.values(), reverse=True
        )[:n]
        assert (
            len(dict(actual)) == len(actual)
            and dict(actual).items() <= candidates.items()
        )


def test_n_best_scores_match_sentencepiece(spark, rng, model_bytes, vocabulary):
    unigram = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
    unigram.trainer_spec.model_type = unigram.trainer_spec.UNIGRAM
    for piece, score in zip(unigram.pieces, vocabulary.scores):
        piece.score = score
    processor = SentencePieceProcessor(model_proto=unigram.SerializeToString())
    texts = [prose(rng, 12) for _ in range(40)] + [
        "Unbelievably   tokenized;\r\n\t𝔘 text"
    ]
    for text, segmentations in zip(texts, n_best(spark, texts, vocabulary, 6)):
        reference_ids = processor.nbest_encode(text, nbest_size=6)
        expected = [vocabulary.scores[ids].sum() for ids in reference_ids]
        actual = [vocabulary.scores[list(ids)].sum() for ids, _ in segmentations]
        assert actual == pytest.approx(expected, abs=1e-3)
        assert {processor.decode(list(ids)) for ids, _ in segmentations} == {text}


def test_segmentations_round_trip(spark, rng, vocabulary):
    long_texts = [
        prose(rng, 30_000),
        "".join(rng.choices("漢字だけの文章。", k=300_000)),
    ]
    encoded = encode(
        make_df(spark, enumerate(EDGE_CASE_TEXTS + long_texts)), vocabulary
    )
    last_ids = get_segmentation_ids(F.size("runners_up") + 1)
    result = encoded.select(
        "text", "lossless", decode("ids", vocabulary), decode(last_ids, vocabulary)
    )
    for text, lossless, *decoded in result.collect():
        assert lossless and decoded == [text or ""] * 2


def test_segmentation_is_independent_of_other_rows_in_batch(spark, rng, vocabulary):
    texts = [prose(rng, 40) for _ in range(30)]
    assert n_best(spark, texts, vocabulary, 4)[:2] == n_best(
        spark, texts[:2], vocabulary, 4
    )


def test_unknown_characters_and_normalisation_are_flagged_as_lossy(spark):
    vocabulary = toy_vocabulary(TOY_SCORES, tidies_spaces=True)
    encoded = encode(
        make_df(spark, enumerate(["ab", "aéb", " a   b ", None])), vocabulary
    )
    rows = collect_by_id(encoded.withColumn("back", decode("ids", vocabulary)))
    actual = [(row["back"], row["lossless"]) for _, row in sorted(rows.items())]
    assert actual == [("ab", True), ("a ⁇ b", False), ("a b", False), ("", True)]


def test_decode_handles_edge_case_ids(spark, vocabulary):
    lone_lead_byte = int(vocabulary.byte_pieces[0xC3])
    id_lists = [None, [], [1, 22557, 2], [None, 10**6, -5], [lone_lead_byte]]
    df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>").coalesce(
        1
    )
    actual = [row[0] for row in df.select(decode("ids", vocabulary)).collect()]
    assert actual == [None, "", "Hello", "⁇  ⁇  ⁇ ", "�"]


def test_sample_documents_encode_losslessly(spark, sample_dir):
    assert nbest_segmentation(spark, sample_dir).where("lossless").count() == 1000
