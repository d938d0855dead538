"""Encode texts into SentencePiece pieces, with the N best segmentations.

Every segmentation of a text is a path through the lattice of vocabulary pieces; its score
is its log-probability, the sum of its pieces' ones. Byte-pair models hold no probabilities, only the order
of their merges, so Spark counts how often the model's own encoding of all texts uses each piece. A forward Viterbi pass gives the best score up to each
position. A backward A-star search from the end uses these as its estimate of what is
left; as they are exact, it finishes complete paths in order of their scores.

No piece joins a space to the letters before it, so a text's lattice is a chain of small
ones, one per word with its leading spaces. The forward pass runs once over the different words of
a run of documents, and their segmentations are remembered for the next runs. The N best paths of a text can only leave the best one in the N - 1 words
where that costs least, so only those are searched.
"""

from __future__ import annotations

import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tutorscope.llm.words import mix, slices

SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
SLICE = 1 << 20
#: Words are remembered until their segmentations hold so many pieces, some tens of MB.
KEPT = 1 << 19
#: Bytes of different words that a task encodes at once to count their pieces.
CODED = 1 << 17
#: Pieces that the merge order stands for beside the counted ones, so that rare pieces have a probability.
PRIOR = 10_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The words of a text, each without the first of the spaces before it; one more space stands before the text."""
    if not text:
        return []
    if SPACE not in text and "  " not in text and text[0] != " " != text[-1]:
        return text.split(" ")
    return [w[1:] for w in WORDS.findall(f"{SPACE}{text}".replace(" ", SPACE))]


def piece_counts(docs: DataFrame, path: str) -> np.ndarray:
    """How often the model's own encoding of all texts of ``docs`` uses each of its pieces."""
    model = SentencePieceProcessor(model_file=path)
    size, proto = model.get_piece_size(), model.serialized_model_proto()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, totals = SentencePieceProcessor(model_proto=proto), np.zeros(size)
        for part in (part for batch in batches for part in slices(batch, "word", CODED)):
            times = part["n"].to_numpy()
            ids = coder.encode(part["word"].to_pylist(), num_threads=1)
            n_pieces = np.fromiter(map(len, ids), np.int64, len(ids))
            totals += np.bincount(np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(times, n_pieces), size)
            totals[coder.piece_to_id(SPACE)] += times[n_pieces == 0].sum()  # a last space encoded by itself vanishes
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used].astype(np.int64))], ["piece", "n"])

    # each different word is encoded once, with all spaces before it but the first
    words = F.explode(F.split(F.translate("text", SPACE, " "), "(?<=[^ ]) ")).alias("word")
    words = docs.where("text <> ''").select(words).groupBy("word").agg(F.count("*").alias("n"))
    out = np.zeros(size)
    for piece, n in words.mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n")).collect():
        out[piece] = n
    return out


class Pieces:
    """The pieces of a model, found by the hash of their characters, with log-probabilities from ``counts``."""

    def __init__(self, path: str, counts: np.ndarray) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.first_byte = next(k for k in ids if model.is_byte(k))
        plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        texts = [model.id_to_piece(k) for k in plain]
        self.longest = max(map(len, texts))
        sizes = np.array([len(t) for t in texts])
        hashes, starts = np.zeros(len(texts), np.uint64), np.cumsum(sizes) - sizes
        for length, (at, keys) in enumerate(self.hashes(self.codes("".join(texts)), sizes), 1):
            whole = np.flatnonzero(sizes == length)
            hashes[whole] = keys[np.searchsorted(at, starts[whole])]
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(plain)[order]
        # pieces merged earlier are likelier; bytes come after all of them
        rank = np.full(len(ids), len(ids))
        rank[plain] = [-model.get_score(k) for k in plain]
        prior = 1 / (10.0 + np.maximum(rank, 0))
        self.score_of = np.log((counts + PRIOR * prior / prior.sum()) / (counts.sum() + PRIOR))
        # pieces whose hashes begin alike stand together; each beginning has its first piece's place, or -1
        begins, first, self.alike = np.unique(self.keys >> np.uint64(44), return_index=True, return_counts=True)
        self.place, self.alike = np.full(1 << 20, -1, np.int32), int(self.alike.max())
        self.place[begins] = first
        self.bytes = [b""] * len(ids)
        for k, text in zip(plain, texts):
            self.bytes[k] = text.replace(SPACE, " ").encode()
        for value in range(256):
            self.bytes[self.first_byte + value] = bytes([value])

    @staticmethod
    def codes(text: str) -> np.ndarray:
        return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)

    @staticmethod
    def hashes(codes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length from 1, where strings of that length begin within a word, and their hashes; ``sizes`` are the words' ones."""
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
        at, run = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for length in range(1, int(sizes.max(initial=0)) + 1):
            inside = left[at] >= length
            at = at[inside]
            run = run[inside] * _FACTOR + codes[at + length - 1] + np.uint64(1)
            yield at, mix(run)

    def spelled(self, character: int) -> list[int]:
        """The byte pieces of a character that is no piece."""
        return [self.first_byte + b for b in chr(character).encode(errors="replace")]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded as ``ids``."""
        return b"".join([self.bytes[k] for k in ids])[1:].decode(errors="replace")


class Lattice:
    """Forward pass over many words at once; node k of a word stands before its character k."""

    def __init__(self, pieces: Pieces, words: list[str]) -> None:
        self.pieces, self.words = pieces, words
        sizes = np.array([len(w) for w in words])
        self.start = np.cumsum(sizes) - sizes
        self.node = self.start + np.arange(len(words))
        codes = Pieces.codes("".join(words))
        self.codes = codes
        self.found = np.full((pieces.longest, len(codes)), -1, np.int32)
        for length, (begins, keys) in enumerate(islice(pieces.hashes(codes, sizes), pieces.longest)):
            place = pieces.place[keys >> np.uint64(44)]
            likely = place >= 0
            place, begins, keys = place[likely], begins[likely], keys[likely]
            for step in range(pieces.alike):
                near = np.minimum(place + step, len(pieces.keys) - 1)
                same = pieces.keys[near] == keys
                self.found[length, begins[same]] = pieces.ids[near[same]]
        # an unknown character is written as its bytes; such a step holds -2 - its code
        alone = self.found[0] < 0
        self.found[0, alone] = -2 - codes[alone].astype(np.int64)
        strange, which = np.unique(codes[alone], return_inverse=True)
        self.bytes_score = np.zeros(len(codes))
        self.bytes_score[alone] = np.array([pieces.score_of[pieces.spelled(c)].sum() for c in strange.tolist()])[which]
        self.best = np.full(len(codes) + len(words), -np.inf)
        self.second, self.back = self.best.copy(), np.zeros(len(self.best), np.int64)
        self.best[self.node] = 0
        order = np.argsort(-sizes, kind="stable")
        shrinking = -sizes[order]
        for k in range(1, int(sizes.max(initial=0)) + 1):
            own = order[: np.searchsorted(shrinking, -k, "right")]
            node, start = self.node[own] + k, self.start[own] + k
            best, second, back = np.full(len(own), -np.inf), np.full(len(own), -np.inf), np.zeros(len(own), np.int64)
            for length in range(1, min(k, pieces.longest) + 1):
                found = self.found[length - 1].take(start - length)
                at = np.flatnonzero(found != -1)  # few long strings are pieces
                from_node, piece = node[at] - length, found[at]
                cost = pieces.score_of[piece] if length > 1 else np.where(piece < 0, self.bytes_score[start[at] - 1], pieces.score_of[np.maximum(piece, 0)])
                one, two = self.best[from_node] + cost, self.second[from_node] + cost
                so_far = best[at]
                second[at] = np.maximum(np.maximum(second[at], two), np.minimum(so_far, one))
                back[at[one >= so_far]] = length
                best[at] = np.maximum(so_far, one)
            self.best[node], self.second[node], self.back[node] = best, second, back
        self.end = self.node + sizes
        self._trace()

    def _trace(self) -> None:
        """Pieces of every word's best path, one word after the other."""
        at, own, parts = self.end.copy(), np.arange(len(self.words)), []
        while len(own):
            length = self.back[at[own]]
            at[own] -= length
            parts.append((own, self.found[length - 1, at[own] - own]))
            own = own[at[own] > self.node[own]]
        words = np.concatenate([w for w, _ in parts]) if parts else np.zeros(0, np.int64)
        turn = np.repeat(np.arange(len(parts)), [len(w) for w, _ in parts])
        order = np.lexsort((-turn, words))
        flat = np.concatenate([f for _, f in parts])[order] if parts else np.zeros(0, np.int64)
        self.path, n = self.spelled(flat, words[order])
        self.n_pieces = n

    def spelled(self, found: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with unknown characters as bytes, and how many each word has."""
        lengths, texts = np.ones(len(found), np.int64), {}
        for k in np.flatnonzero(found < 0).tolist():
            texts[k] = self.pieces.spelled(-2 - int(found[k]))
            lengths[k] = len(texts[k])
        out = np.repeat(found, lengths)
        starts = np.cumsum(lengths) - lengths
        for k, ids in texts.items():
            out[starts[k] : starts[k] + len(ids)] = ids
        return out, np.bincount(words, lengths, len(self.words)).astype(np.int64)

    def best_paths(self, word: int, n: int) -> list[tuple[float, np.ndarray]]:
        """The ``n`` best segmentations of a word, by A-star from its end."""
        low, shift = int(self.node[word]), int(self.start[word] - self.node[word])
        end = int(self.end[word])
        # of equal paths the one nearest to the start goes first, else all of them would be opened side by side
        line, out, count = [(-self.best[end], end, 0, 0.0, None)], [], 0
        while line and len(out) < n:
            _, at, _, so_far, path = heapq.heappop(line)
            if at == low:
                found = []
                while path:
                    found.append(path[0])
                    path = path[1]
                out.append((so_far, self.spelled(np.array(found), np.zeros(len(found), np.int64))[0].astype(np.int32)))
                continue
            for length in range(1, min(at - low, self.pieces.longest) + 1):
                piece = int(self.found[length - 1, at - length + shift])
                if piece != -1:
                    count += 1
                    total = so_far + float(self.pieces.score_of[piece] if piece >= 0 else self.bytes_score[at - length + shift])
                    heapq.heappush(line, (-(total + self.best[at - length]), at - length, count, total, (piece, path)))
        return out


def _combined(choices: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` best ways to pick one loss from each ascending list, by their sums."""
    first = (0,) * len(choices)
    line, seen, out = [(0.0, first)], {first}, []
    while line and len(out) < n:
        loss, picks = heapq.heappop(line)
        out.append((loss, picks))
        for k, pick in enumerate(picks):
            more = (*picks[:k], pick + 1, *picks[k + 1 :])
            if pick + 1 < len(choices[k]) and more not in seen:
                seen.add(more)
                heapq.heappush(line, (loss + choices[k][pick + 1] - choices[k][pick], more))
    return out


class Words:
    """Best segmentations of the words met so far, so that a repeated word costs a look-up."""

    def __init__(self, pieces: Pieces, n_best: int) -> None:
        self.pieces, self.n_best = pieces, n_best
        self._forget()

    def _forget(self) -> None:
        self.index: defaultdict[str, int] = defaultdict()
        self.index.default_factory = self.index.__len__  # a new word gets the next number
        self.texts: list[str] = []
        self.searched: dict[int, list[tuple[float, np.ndarray]]] = {}
        self.best, self.gaps = np.zeros(0), np.zeros(0)
        self.n_pieces, self.path = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def rows(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of each text's words; they hold until the next call."""
        if len(self.path) > KEPT:
            self._forget()
        number = self.index.__getitem__
        rows = [np.array([*map(number, words_of(t))], np.int64) for t in texts]
        if new := list(islice(self.index, len(self.texts), None)):
            lattice = Lattice(self.pieces, [SPACE + w for w in new])
            best = lattice.best[lattice.end]
            self.texts += new
            self.best = np.concatenate([self.best, best])
            self.gaps = np.concatenate([self.gaps, best - lattice.second[lattice.end]])
            self.n_pieces = np.concatenate([self.n_pieces, lattice.n_pieces])
            self.path = np.concatenate([self.path, lattice.path.astype(np.int32)])
            self.path_start = np.cumsum(self.n_pieces) - self.n_pieces
        return rows

    def search(self, words: set[int]) -> None:
        """Find the next best segmentations of words that were not searched before."""
        if new := sorted(words - self.searched.keys()):
            lattice = Lattice(self.pieces, [SPACE + self.texts[k] for k in new])
            self.searched |= {k: lattice.best_paths(at, self.n_best) for at, k in enumerate(new)}

    def spelled(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of a text's best segmentation, and where each of its words ends in them."""
        n = self.n_pieces[row]
        ends = np.cumsum(n)
        if not len(n):
            return self.path[:0], ends
        return self.path[np.arange(ends[-1]) + np.repeat(self.path_start[row] - ends + n, n)], ends

    def others(self, row: np.ndarray, near: list[int], ends: np.ndarray) -> list[dict]:
        """The next best segmentations of a text, which differ from the best one in the words at ``near``."""
        paths, out = [self.searched[int(row[k])] for k in near], []
        for loss, picks in _combined([[p[0][0] - s for s, _ in p] for p in paths], self.n_best)[1:]:
            changes = [(int(ends[k]), len(p[0][1]), p[pick][1]) for k, p, pick in zip(near, paths, picks) if pick]
            changes = [{"at": end - dropped, "dropped": dropped, "ids": ids} for end, dropped, ids in sorted(changes, key=lambda c: c[0])]
            out.append({"score": float(self.best[row].sum()) - loss, "changes": changes})
        return out


def encoded(docs: DataFrame, model: str, n_best: int = 3, keep_text: bool = True, counts: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``ids``, the pieces of each text's best segmentation, and ``others``, the next best.

    ``model`` is the path of a SentencePiece model. Each of ``others`` has its ``score`` and the ``changes`` that turn
    ``ids`` into it: from piece ``at`` on, ``dropped`` pieces give way to ``ids``. ``score`` is the best
    segmentation's; ``round_trip`` tells whether ``ids`` decode to the text. A null or empty text has no pieces.
    Columns of these names are replaced. Without ``keep_text`` the texts are left out. Pieces are as likely as
    ``counts`` says (see ``piece_counts``), by default those of ``docs``; give earlier counts to encode new texts like old ones.
    """
    pieces = Pieces(model, piece_counts(docs, model) if counts is None else counts)
    docs = docs.drop("ids", "score", "others", "round_trip")
    change = pa.struct([("at", pa.int64()), ("dropped", pa.int64()), ("ids", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(change))]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(pieces, n_best)
        for part in (part for batch in batches for part in slices(batch, most=SLICE)):
            texts = [x or "" for x in part["text"].to_pylist()]
            rows = words.rows(texts)
            nearest = []
            for row in rows:
                gaps = words.gaps[row]
                near = np.argsort(gaps, kind="stable")[: n_best - 1]
                nearest.append(near[np.isfinite(gaps[near])].tolist())
            words.search({int(row[k]) for row, near in zip(rows, nearest) for k in near})
            ids, others, same = [], [], []
            for text, row, near in zip(texts, rows, nearest):
                own, ends = words.spelled(row)
                ids.append(own)
                others.append(words.others(row, near, ends))
                same.append(pieces.decode(own.tolist()) == text)
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            columns = {
                "ids": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                "score": pa.array([float(words.best[row].sum()) for row in rows], pa.float64()),
                "others": pa.array(others, other),
                "round_trip": pa.array(same, pa.bool_()),
            }
            if not keep_text:
                part = part.drop_columns(["text"])
            for name, values in columns.items():
                part = part.append_column(name, values)
            yield part

    kinds = {
        "ids": "array<int>",
        "score": "double",
        "others": "array<struct<score:double,changes:array<struct<at:bigint,dropped:bigint,ids:array<int>>>>>",
        "round_trip": "boolean",
    }
    out = docs if keep_text else docs.drop("text")
    return docs.mapInArrow(encode, out.withColumns({c: F.lit(None).cast(k) for c, k in kinds.items()}).schema)


def piece_model() -> str:
    """Path of the piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces and next best segmentations of all ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encoded(docs, piece_model(), keep_text=False)
