"""Exact byte-level BPE by dynamic programming over prefixes.

For each prefix of a byte string there is exactly one token that can end its
encoding.  Storing that token per prefix gives the encoding of every prefix at
once: appended bytes extend the table, and after an edit only the prefixes near
it change.  Ranks come from a ``.tiktoken`` file; a text is first cut by the split
pattern published with those ranks, and each piece is encoded on its own.

Defined results for unusual rows: a missing or empty text has no tokens.  Text in
any script, and strings that look like special tokens, are ordinary bytes.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 500_000
CACHED_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def last_merges(ranks: dict[bytes, int]) -> dict[bytes, int]:
    """For each token that the merges can build, the length of the left of the two parts joined last.

    It is 0 for a single byte.
    """
    cuts = {}
    for token, own in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merges = [ranks.get(a + b, own) for a, b in zip(parts, parts[1:])]
            lowest = min(merges)
            if lowest >= own:
                break
            at = merges.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) <= 2:
            cuts[token] = len(parts[0]) if len(parts) == 2 else 0
    return cuts


class Encoder:
    """Encodes byte strings by one table of ranks; ``cuts`` comes from ``last_merges``."""

    def __init__(self, ranks: dict[bytes, int], cuts: dict[bytes, int] | None = None):
        self.ranks = ranks
        self.cuts = last_merges(ranks) if cuts is None else cuts
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The longest token by its last three bytes: prefixes need to try no longer ones.
        self._reach: dict[bytes, int] = {}
        for token in self.cuts:
            if len(token) > self._reach.get(token[-3:], 2):
                self._reach[token[-3:]] = len(token)
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Tokens that stood at one edge of ``token`` while it grew, each with the rank that absorbed it."""
        edge = self._edges[side].get(token)
        if edge is None:
            edge, absorbed, part = [], float("inf"), token
            while part:
                edge.append((part, absorbed))
                absorbed, cut = self.ranks[part], self.cuts[part]
                part = (part[cut:] if side else part[:cut]) if cut else b""
            self._edges[side][token] = edge
        return edge

    def fits(self, left: bytes, right: bytes) -> bool:
        """Whether both tokens survive side by side: no merge across their border comes first."""
        rank_of, ok = self.ranks.get, True
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                rank = rank_of(a + b)
                # Equal merges run from the left, so the border wins a tie with the right side.
                if rank is not None and rank < a_until and rank <= b_until:
                    ok = False
        if len(self._fits) >= CACHED_PAIRS:
            self._fits.clear()
        self._fits[left, right] = ok
        return ok

    def extend(self, data: bytes, ends: list[bytes], stop: int | None = None) -> None:
        """Grow ``ends``, the last token of each prefix of ``data``, up to ``stop`` bytes."""
        cuts, known, fits, reach = self.cuts, self._fits, self.fits, self._reach
        for end in range(len(ends) + 1, (len(data) if stop is None else stop) + 1):
            first = end - reach.get(data[end - 3:end], 2) if end > 2 else 0
            for start in range(first if first > 0 else 0, end):
                token = data[start:end]
                if token in cuts:
                    if not start:
                        break
                    before = ends[start - 1]
                    ok = known.get((before, token))
                    if ok or ok is None and fits(before, token):
                        break
            ends.append(token)

    def edit(self, data: bytes, ends: list[bytes], start: int, stop: int, new: bytes) -> tuple[bytes, list[bytes]]:
        """Replace ``data[start:stop]`` by ``new``; recompute prefixes only until the tables agree again."""
        changed, fresh = data[:start] + new + data[stop:], ends[:start]
        shift, agreed = len(new) - (stop - start), 0
        while len(fresh) < len(changed):
            self.extend(changed, fresh, len(fresh) + 1)
            old = len(fresh) - shift - 1
            agreed = agreed + 1 if old >= stop and ends[old] == fresh[-1] else 0
            if agreed >= self.longest:  # later entries depend on these alone
                return changed, fresh + ends[old + 1:]
        return changed, fresh

    def read(self, ends: list[bytes]) -> list[int]:
        """The encoding that a table of last tokens holds."""
        out, at = [], len(ends)
        while at:
            out.append(self.ranks[ends[at - 1]])
            at -= len(ends[at - 1])
        return out[::-1]

    def encode(self, data: bytes) -> list[int]:
        if data in self.ranks:
            return [self.ranks[data]]
        ends: list[bytes] = []
        self.extend(data, ends)
        return self.read(ends)


class _Pieces(dict):
    """Encodings of the pieces seen lately."""

    def __init__(self, encoder: Encoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= CACHED_PIECES:
            self.clear()
        made = self[piece] = tuple(self.encoder.encode(piece.encode()))
        return made


_ready: dict[int, tuple] = {}


def _tools(shared) -> tuple:
    """The encoder of this worker process; it outlives a task, so later tasks find its cache filled."""
    if shared.value["key"] not in _ready:
        _ready.clear()
        encoder = Encoder(shared.value["ranks"], shared.value["cuts"])
        _ready[shared.value["key"]] = (_Pieces(encoder), encoder.tokens, {r: str(r) for r in encoder.tokens})
    return _ready[shared.value["key"]]


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                     with_tokens: bool = True) -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256, tokens) per document.

    ``decoded_sha256`` is taken from the bytes that the token ids decode to.
    ``with_tokens=False`` leaves the token arrays out.
    """
    ranks = read_ranks(rank_file)
    key = hash((rank_file, len(ranks)))
    shared = docs.sparkSession.sparkContext.broadcast({"ranks": ranks, "cuts": last_merges(ranks), "key": key})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, tokens, names = _tools(shared)
        split = regex.compile(PATTERN).findall
        sha = hashlib.sha256
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                rows = []
                for text in batch.column(1):
                    ids = list(chain.from_iterable(map(pieces.__getitem__, split(text.as_py() or ""))))
                    rows.append((len(ids), sha(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                                 sha(b"".join(map(tokens.__getitem__, ids))).hexdigest(), ids if with_tokens else None))
                counts, coded, decoded, ids = zip(*rows)
                columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(coded), pa.array(decoded)]
                if with_tokens:
                    columns.append(pa.array(ids, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names_out)

    names_out = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["tokens"] * with_tokens
    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", tokens array<int>" * with_tokens)
    return out.withColumnRenamed("id", id_col)
