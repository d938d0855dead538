"""N-best segmentations against all segmentations, and exact decoding."""

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tutorscope.llm.piece_lattice import SPACE, Pieces, encoded, piece_counts, piece_model

TEXTS = ["the cat", "a  bé\nx ", " ", "", None, "日本 ab", "same same", "x" * 3000, "tab\there ▁", "🦊 fox"]


def _all_scores(pieces, vocabulary, text):
    """Scores of every segmentation of the text, best first."""
    text = SPACE + text.replace(" ", SPACE)
    found = [[0.0]]
    for end in range(1, len(text) + 1):
        scores = []
        for start in range(max(0, end - pieces.longest), end):
            cost = vocabulary.get(text[start:end])
            if cost is None and end - start == 1:
                cost = sum(pieces.score_of[pieces.first_byte + b] for b in text[start].encode())
            if cost is not None:
                scores += [s + cost for s in found[start]]
        found.append(sorted(scores)[::-1][:6])
    return found[-1]


def _changed(ids, changes):
    for c in sorted(changes, key=lambda c: -c["at"]):
        ids = ids[: c["at"]] + c["ids"] + ids[c["at"] + c["dropped"] :]
    return ids


def test_best_segmentations(spark):
    docs = spark.createDataFrame([(k, t, 7) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    pieces = Pieces(piece_model(), piece_counts(docs, piece_model()))
    vocabulary = {pieces.bytes[k].decode().replace(" ", SPACE): pieces.score_of[k] for k in pieces.ids.tolist()}
    rows = encoded(docs, piece_model(), n_best=4).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        if not r.text:
            assert r.ids == [] and r.others == [] and r.round_trip
            continue
        wanted = _all_scores(pieces, vocabulary, r.text)[:4]
        assert [r.score, *[o.score for o in r.others]] == pytest.approx(wanted)
        assert r.round_trip == (SPACE not in r.text)
        ways = [r.ids] + [_changed(r.ids, [c.asDict() for c in o.changes]) for o in r.others]
        assert len({tuple(w) for w in ways}) == len(ways)
        assert {pieces.decode(w) for w in ways} == {r.text.replace(SPACE, " ")}


PROSE = [
    "The children counted the apples and put them into three baskets.",
    "There were more apples in the first basket than in the second one.",
    "Die Kinder zählten die Äpfel und legten sie in drei Körbe.",
    "In dem ersten Korb waren mehr Äpfel als in dem zweiten.",
    "The teacher asked how many apples were left, and nobody knew.",
]


def test_counts_are_those_of_the_own_encoding(spark):
    docs = spark.createDataFrame([(t,) for t in [*PROSE, *TEXTS] * 2], "text string").repartition(3)
    wanted = np.zeros(32_000)
    for ids in SentencePieceProcessor(model_file=piece_model()).encode([t or "" for t in [*PROSE, *TEXTS]]):
        np.add.at(wanted, ids, 2)
    assert (piece_counts(docs, piece_model()) == wanted).all()


def test_whole_words_are_single_pieces(spark):
    model = SentencePieceProcessor(model_file=piece_model())
    rows = encoded(spark.createDataFrame(list(enumerate(PROSE)), "doc_id long, text string"), piece_model()).collect()
    found = {r.doc_id: [model.id_to_piece(k) for k in r.ids] for r in rows}
    assert found[0][0] == "▁The" and {"▁children", "▁and", "▁three"} <= set(found[0])
    assert found[2][0] == "▁Die" and {"▁Kinder", "▁und", "▁drei"} <= set(found[2])
    assert sum(map(len, found.values())) <= 1.02 * sum(map(len, model.encode(PROSE)))


def test_earlier_counts_fix_the_encoding(spark):
    counts = piece_counts(spark.createDataFrame([(t,) for t in PROSE], "text string"), piece_model())
    docs = spark.createDataFrame(list(enumerate(PROSE)), "doc_id long, text string")
    whole = {r.doc_id: r.score for r in encoded(docs, piece_model(), counts=counts).collect()}
    assert {r.doc_id: r.score for r in encoded(docs.where("doc_id = 3"), piece_model(), counts=counts).collect()} == {3: whole[3]}


def test_empty_table(spark):
    assert encoded(spark.createDataFrame([], "doc_id long, text string"), piece_model()).count() == 0
