"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

A rank file fixes the merges. Greedy merging has a local property: a sequence of
tokens is the encoding of its bytes exactly if each neighbouring pair of tokens
is the encoding of the pair's bytes. So one pass over the bytes can follow every
token that may still be under way; once all of them agree on what came before,
those tokens are final and are emitted. The sets of tokens under way are the
states of a deterministic transducer, built only as texts ask for them.

Texts repeat most of their words, so a batch of texts is first taken apart into
its different pieces. These go through the transducer together: all take their
n-th step at once, and pieces that begin alike share the states made for them.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import schema_with, table, tokenizer_file

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# White space as Unicode defines it; ``\s`` of Python has four control characters more.
_BLANK = r"\t-\r \x85\xa0  -     　"
SPLIT_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_BLANK}\p{{L}}\p{{N}}]+"
                 rf"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+")
# Moves and pairs of tokens that a worker keeps; they bound memory, not results.
MAX_MOVES = 250_000
MAX_PAIRS = 200_000
PAIR_SLOTS = 1 << 20
# Undecided steps after which the transducer looks for tokens to emit; longer pieces go through it one by one.
LOOKAHEAD = 64
# Rows, pieces, characters and tokens handled at once.
SLICE_ROWS = 1000
PIECES_AT_ONCE = 1 << 19
SPLIT_AT_ONCE = 1 << 20
DECODED_AT_ONCE = 1 << 16


def parse_ranks(data: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, data.splitlines()) if piece}


class MergeTable:
    """What the ranks say about single tokens and neighbouring pairs of tokens.

    The tokens' bytes form a trie with its root at node 0: ``after`` leads from a
    node and a byte to the next node, ``ends`` has the token that ends at a node.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, int], list[int]] = {}
        self._pairs: dict[int, bool] = {}
        self.after: dict[int, int] = {}
        self.ends: list[int] = [-1]
        self.open = bytearray(1)
        for piece, rank in ranks.items():
            node = 0
            for byte in piece:
                self.open[node] = 1
                step = node << 8 | byte
                node = self.after.get(step, 0)
                if not node:
                    node = self.after[step] = len(self.ends)
                    self.ends.append(-1)
                    self.open.append(0)
            self.ends[node] = rank

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens that merge into this one; None for a byte or a token no merge reaches."""
        if token not in self._halves:
            piece = self.pieces[token]
            parts = [piece[i:i + 1] for i in range(len(piece))]
            while len(parts) > 2:
                best = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], token))
                if self.ranks.get(parts[best] + parts[best + 1], token) >= token:
                    break
                parts[best:best + 2] = [parts[best] + parts[best + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def reachable(self, token: int) -> bool:
        return len(self.pieces[token]) == 1 or self.halves(token) is not None

    def edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one end (0 left, 1 right) of ``token`` as it grows from a byte."""
        if (token, side) not in self._edges:
            halves = self.halves(token)
            self._edges[token, side] = [*(self.edge(halves[side], side) if halves else []), token]
        return self._edges[token, side]

    def follows(self, before: int, token: int) -> bool:
        """Whether merging can end in ``token`` right after the token ``before`` (-1: at the start)."""
        pair = (before + 1) << 32 | token
        known = self._pairs.get(pair)
        if known is None:
            known = self.reachable(token) and (before < 0 or self._stay_apart(before, token))
            if len(self._pairs) >= MAX_PAIRS:
                self._pairs = _newer_half(self._pairs)
            self._pairs[pair] = known
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens ends in just these two tokens.

        Both ends grow in the order of ranks. The border falls if at some moment
        the tokens beside it merge before either of them grows.
        """
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        never = len(self.ranks)
        while True:
            grows_left = a[i + 1] if i + 1 < len(a) else never
            grows_right = b[j + 1] if j + 1 < len(b) else never
            across = self.ranks.get(self.pieces[a[i]] + self.pieces[b[j]], never)
            if across < grows_left and across <= grows_right and across < never:
                return False
            if grows_left == grows_right == never:
                return True
            if grows_left <= grows_right:
                i += 1
            else:
                j += 1


def _newer_half(known: dict) -> dict:
    return dict(islice(known.items(), len(known) // 2, None))


class Transducer:
    """Deterministic transducer from bytes to tokens, with states made on demand.

    A state stands for the tokens under way: for each the trie node of its bytes so
    far and the token before it. A move says from which path each path of the new
    state comes, and which token it ends. Tokens are read off backwards once all
    paths come from one. Each such pair is one number (``HIGH`` separates its halves,
    the token plus 1 is below), which keeps Python's garbage collector out of the tables.
    """

    HIGH = 32
    LOW = (1 << HIGH) - 1

    def __init__(self, merges: MergeTable):
        self.merges = merges
        self._reset()

    def _reset(self) -> None:
        self.paths: list[tuple[int, ...]] = [(0,)]
        self.states = {self.paths[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}

    def _move(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        merges = self.merges
        after, ends, open_ = merges.after, merges.ends, merges.open
        paths, back, ended = [], [], -1
        for i, path in enumerate(self.paths[state]):
            node = after.get(path >> self.HIGH << 8 | byte)
            if node is None:
                continue
            before = path & self.LOW
            if open_[node]:
                paths.append(node << self.HIGH | before)
                back.append(i << self.HIGH)
            # only one token can end here, whatever follows
            if ended < 0 and ends[node] >= 0 and merges.follows(before - 1, ends[node]):
                ended = i << self.HIGH | ends[node] + 1
        paths.append(ended & self.LOW)
        back.append(ended)
        key = tuple(paths)
        new = self.states.setdefault(key, len(self.paths))
        if new == len(self.paths):
            self.paths.append(key)
        move = self.moves[state << 8 | byte] = new, tuple(back)
        return move

    def _tokens(self, steps: list[tuple[int, ...]], path: int) -> list[int]:
        out = []
        for back in reversed(steps):
            move = back[path]
            path = move >> self.HIGH
            if token := move & self.LOW:
                out.append(token - 1)
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece of the split pattern."""
        whole = self.merges.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.moves) > MAX_MOVES:
            self._reset()
        out: list[int] = []
        steps: list[tuple[int, ...]] = []
        state, known = 0, self.moves.get
        for byte in piece:
            state, back = known(state << 8 | byte) or self._move(state, byte)
            if len(steps) >= LOOKAHEAD and len({move >> self.HIGH for move in back}) == 1:
                out += self._tokens(steps, back[0] >> self.HIGH)
                steps.clear()
            steps.append(back)
        return out + self._tokens(steps, -1)


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places in stretches with the given starts and lengths, one after the other."""
    upto = np.cumsum(lengths)
    return np.repeat(starts - upto + lengths, lengths) + np.arange(upto[-1] if len(upto) else 0)


class PairTable:
    """``MergeTable.follows`` for many pairs at once; each slot keeps the last pair that fell into it."""

    def __init__(self, merges: MergeTable):
        size = max(merges.pieces) + 1
        self.halves = np.full((2, size), -1)
        self.made = np.full(size, -1)  # when merging makes a token; -1: it is a byte
        self.reachable = np.zeros(size, bool)
        joined = {}
        for token, piece in merges.pieces.items():
            self.reachable[token] = merges.reachable(token)
            if halves := merges.halves(token):
                self.halves[:, token], self.made[token] = halves, token
            for i in range(1, len(piece)):
                left, right = merges.ranks.get(piece[:i]), merges.ranks.get(piece[i:])
                if left is not None and right is not None:
                    joined[left << 32 | right] = token
        self.never = size
        self.joined = np.array([*sorted(joined), 1 << 62])
        self.joined_token = np.array([*(joined[key] for key in self.joined[:-1].tolist()), size])
        self.slots = np.full(PAIR_SLOTS, -1)  # the pair's number, doubled, plus 1 if it holds

    def follows(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        pairs = before + 1 << 31 | token
        slots = (pairs * 0x9E3779B97F4A7C1 >> 24) % PAIR_SLOTS
        found = self.slots[slots]
        new = np.flatnonzero(found >> 1 != pairs)
        if len(new):
            holds = self.reachable[token[new]]
            apart = np.flatnonzero(holds & (before[new] >= 0))
            holds[apart] = self._stay_apart(before[new[apart]], token[new[apart]])
            found[new] = self.slots[slots[new]] = pairs[new] << 1 | holds
        return (found & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """As in ``MergeTable``, but from the whole tokens back to the bytes beside the border."""
        apart = np.ones(len(left), bool)
        which = np.arange(len(left))
        grows_left = grows_right = np.full(len(left), self.never)
        while len(which):
            pairs = left << 32 | right
            at = np.searchsorted(self.joined, pairs)
            across = np.where(self.joined[at] == pairs, self.joined_token[at], self.never)
            falls = (across < grows_left) & (across <= grows_right)
            apart[which[falls]] = False
            made_left, made_right = self.made[left], self.made[right]
            on = ~falls & (np.maximum(made_left, made_right) >= 0)
            back_right = made_right >= made_left
            grows_left, grows_right = np.where(back_right, grows_left, made_left)[on], np.where(back_right, made_right, grows_right)[on]
            left, right = np.where(back_right, left, self.halves[1, left])[on], np.where(back_right, self.halves[0, right], right)[on]
            which = which[on]
        return apart


class BatchTransducer:
    """The transducer for many pieces that all take their n-th step at once.

    A state is made for each different beginning of the pieces. It knows the token
    that ends there, the state where that token began, and the tokens under way:
    for each the trie node of its bytes so far and the state where it began.
    """

    def __init__(self, merges: MergeTable):
        self.pairs = PairTable(merges)
        self.ends = np.array(merges.ends)
        self.open = np.frombuffer(merges.open, np.uint8).astype(bool)
        # only nodes that lead on have a row of next nodes
        self.row = np.cumsum(self.open) - 1
        self.after = np.zeros((self.row[-1] + 1, 256), np.int32)
        steps = np.fromiter(merges.after, np.int64, len(merges.after))
        self.after[self.row[steps >> 8], steps & 255] = np.fromiter(merges.after.values(), np.int32, len(steps))

    def encode(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces, end to end, and their number in each.

        ``data`` has the pieces end to end, sorted, so that those that begin alike are neighbours.
        """
        starts = np.cumsum(lengths) - lengths
        token, origin, count = (np.zeros(lengths.sum() + 1, np.int64) for _ in range(3))
        token[0] = -1
        state, on = np.zeros(len(starts), np.int64), np.flatnonzero(lengths)
        # tokens under way, by state of the last step
        node, began, first = np.zeros((3, 1), np.int64)
        many, base, made = np.ones(1, np.int64), 0, 1
        for k in range(lengths.max(initial=0)):
            come, byte = state[on], data[starts[on] + k]
            new = np.append(True, (come[1:] != come[:-1]) | (byte[1:] != byte[:-1]))
            state[on] = made + np.cumsum(new) - 1
            come, byte = come[new] - base, byte[new]
            states = len(come)
            # each token under way takes the byte, or is dropped
            owner = np.repeat(np.arange(states), many[come])
            paths = _stretches(first[come], many[come])
            node, began = self.after[self.row[node[paths]], byte[owner]], began[paths]
            alive = np.flatnonzero(node)
            owner, node, began = owner[alive], node[alive], began[alive]
            # only one token can end here, whatever follows
            may_end = np.flatnonzero(self.ends[node] >= 0)
            ended = may_end[self.pairs.follows(token[began[may_end]], self.ends[node[may_end]])]
            if not np.array_equal(owner[ended], np.arange(states)):
                raise ValueError("the rank file lacks a single byte")
            here = slice(made, made + states)
            token[here], origin[here], count[here] = self.ends[node[ended]], began[ended], count[began[ended]] + 1
            # what stays under way, and behind it the token that begins after this byte
            on = on[lengths[on] > k + 1]
            goes_on = np.zeros(states, bool)
            goes_on[state[on] - made] = True
            stay = np.flatnonzero(self.open[node] & goes_on[owner])
            owner, many = owner[stay], np.bincount(owner[stay], minlength=states) + 1
            first = np.cumsum(many) - many
            place, stayed = np.arange(len(stay)) + owner, (node[stay], began[stay])
            node, began = np.zeros((2, len(stay) + states), np.int64)
            node[place], began[place] = stayed
            began[first + many - 1] = np.arange(made, made + states)
            base, made = made, made + states
        # read off backwards
        counts = count[state]
        place, out = np.cumsum(counts) - 1, np.zeros(counts.sum(), np.int64)
        while len(state):
            left = np.flatnonzero(state)
            state, place = state[left], place[left]
            out[place] = token[state]
            state, place = origin[state], place - 1
        return out, counts


class ByteBpe:
    """Encoder and decoder of whole texts for one rank file."""

    def __init__(self, rank_data: bytes):
        self.merges = MergeTable(parse_ranks(rank_data))
        self.transducer = Transducer(self.merges)
        self.split = regex.compile(SPLIT_PATTERN)
        self.together = BatchTransducer(self.merges)
        pieces = [self.merges.pieces.get(i, b"") for i in range(max(self.merges.pieces) + 1)]
        self.lengths = np.array(list(map(len, pieces)))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.whole = pa.array(self.merges.ranks, pa.binary())
        self.whole_rank = np.fromiter(self.merges.ranks.values(), np.int64, len(self.merges.ranks))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text."""
        return [token for piece in self.split.findall(text) for token in self.transducer.encode(piece.encode())]

    def _split(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, in lists of bounded size."""
        at, size = 0, SPLIT_AT_ONCE
        while at < len(text):
            pieces = self.split.findall(text, at, at + size)
            if at + size < len(text):
                # what follows can change the last two pieces: 'r, e
                del pieces[-2:]
                if not pieces:
                    size *= 2
                    continue
            yield pieces
            at, size = at + sum(map(len, pieces)), SPLIT_AT_ONCE

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all pieces, end to end, and their number in each; each different piece is encoded once."""
        coded = pa.array(pieces, pa.string()).dictionary_encode()
        different, which = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy()
        in_ranks, lengths = pc.index_in(different, self.whole), pc.binary_length(different).to_numpy()
        is_token = in_ranks.is_valid().to_numpy(zero_copy_only=False)
        whole = np.flatnonzero(is_token)
        short = np.flatnonzero(~is_token & (lengths <= LOOKAHEAD))
        long = np.flatnonzero(~is_token & (lengths > LOOKAHEAD))
        short = short[pc.sort_indices(different.take(pa.array(short))).to_numpy()]
        data = np.frombuffer(b"".join(different.take(pa.array(short)).to_pylist()), np.uint8)
        tokens, counts = self.together.encode(data, lengths[short].astype(np.int64))
        alone = [self.transducer.encode(different[i].as_py()) for i in long.tolist()]
        flat = np.concatenate([self.whole_rank[in_ranks.drop_null().to_numpy()], tokens, *alone]).astype(np.int32)
        # where the tokens of each different piece begin, and their number
        laid = np.concatenate([whole, short, long])
        many = np.concatenate([np.ones(len(whole), np.int64), counts, np.array(list(map(len, alone)), np.int64)])
        begin, number = np.zeros((2, len(laid)), np.int64)
        begin[laid], number[laid] = np.cumsum(many) - many, many
        return flat[_stretches(begin[which], number[which])], number[which]

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        lengths = np.zeros(len(texts), np.int64)
        done: list[np.ndarray] = [np.zeros(0, np.int32)]
        pieces: list[str] = []
        owners: list[tuple[int, int]] = []  # text and number of its pieces

        def flush():
            tokens, counts = self._encode_pieces(pieces)
            done.append(tokens)
            text, many = np.array(owners).T
            np.add.at(lengths, np.repeat(text, many), counts)
            pieces.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for part in self._split(text.as_py()):
                pieces += part
                owners.append((i, len(part)))
                if len(pieces) >= PIECES_AT_ONCE:
                    flush()
        if pieces:
            flush()
        return np.split(np.concatenate(done), np.cumsum(lengths)[:-1]) if len(texts) else []

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Characters as soon as their last byte has come; broken bytes become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for token in ids:
            if text := decoder.decode(self.merges.pieces[token]):
                yield text
        if text := decoder.decode(b"", True):
            yield text

    def decode(self, ids: np.ndarray) -> str:
        """The text of many tokens, decoded as a stream of blocks of bytes."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        blocks = (ids[at:at + DECODED_AT_ONCE] for at in range(0, len(ids), DECODED_AT_ONCE))
        return "".join(decoder.decode(self.bytes[_stretches(self.starts[b], self.lengths[b])].tobytes()) for b in blocks) + decoder.decode(b"", True)


_codecs: dict[int, ByteBpe] = {}


def _codec(rank_data: bytes) -> ByteBpe:
    """One codec for each Python worker, kept between its tasks."""
    key = hash(rank_data)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = ByteBpe(rank_data)
    return _codecs[key]


def encode_and_decode(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """Append ``ids`` (token ids) and ``decoded`` (the text that the ids give back) to each row.

    A null or empty text has no ids. Every text is encoded whole. Columns of
    ``docs`` with one of the two names are replaced. Rows are independent, so
    repeats and ties need no rule, and an empty table gives an empty table.
    """
    spark = docs.sparkSession
    with open(rank_file or tokenizer_file(None, RANK_FILE), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    docs = docs.drop(*({"ids", "decoded"} - {text}))
    kept = [c for c in docs.columns if c not in ("ids", "decoded")]

    def encode(batches):
        codec = _codec(ranks.value)
        for whole in batches:
            for at in range(0, whole.num_rows, SLICE_ROWS):
                batch = whole.slice(at, SLICE_ROWS)
                ids = codec.encode_all(pc.fill_null(batch.column(text), ""))
                lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
                decoded = pa.array(map(codec.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists, decoded], [*kept, "ids", "decoded"])
                gc.freeze()  # the tables have no cycles to look for

    return docs.mapInArrow(encode, schema_with(docs.select(*kept), "ids array<int>, decoded string"))


def token_digests_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes of every document."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    done = encode_and_decode(docs)
    return done.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
