"""Byte-level BPE as a streaming transducer with bounded lookahead.

Future input can change only the last few tokens, and the merge list bounds how many bytes those can span
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder emits all earlier tokens, so its
state stays bounded, even within a gigabyte-long word.
"""

import codecs
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfledger.llm.arrays import (
    flatten_bytes,
    flatten_values,
    from_values,
    unpack_ids,
)
from shelfledger.llm.tasks import Columns, plain_text, with_computed_columns
from shelfledger.llm.vocabulary import Vocabulary, pretokenizer_pattern

# A piece longer than this is a run of one character class, so its last few characters suffice to find its end.
_CONTEXT_LENGTH = 3
_CHUNK_SIZE = 2**14
_REMEMBERED_PIECES = 2**19
_LONGEST_REMEMBERED = 32


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids`, the token ids of the full text. Rows are encoded independently; null or empty text has no tokens."""
    encoder = docs.sparkSession.sparkContext.broadcast(StreamingEncoder(vocabulary))
    return with_computed_columns(
        docs,
        plain_text(),
        lambda texts: [_encode_batch(texts, encoder.value)],
        "ids array<int>",
    )


def decode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded`, the text decoded from `ids`.

    A null array is treated as empty, null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = docs.sparkSession.sparkContext.broadcast(StreamingDecoder(vocabulary))
    return with_computed_columns(
        docs,
        col("ids"),
        lambda id_lists: [_decode_batch(id_lists, decoder.value)],
        "decoded string",
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse `encode_documents` and `decode_documents` in one worker to avoid a JVM round trip for the ids."""
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        (StreamingEncoder(vocabulary), StreamingDecoder(vocabulary))
    )

    def round_trip(texts: pa.Array) -> Columns:
        encoder, decoder = broadcast_codec.value
        ids = _encode_batch(texts, encoder)
        return ids, _decode_batch(ids, decoder)

    return with_computed_columns(
        docs, plain_text(), round_trip, "ids array<int>, decoded string"
    )


def compute_lookahead_bound(vocabulary: Vocabulary) -> int:
    """Return an upper bound on how many bytes after a token can affect it.

    The unstable suffix starts at the end of the known bytes. It grows leftward only when a merge could join a stable
    token to the unstable one after it, and merges apply in rank order. For each token, this tracks how far from the
    end it can start while it is the first unstable token.
    """
    depth = [0] * len(vocabulary.tokens)
    for left, right, merged in vocabulary.merges:
        depth[left] = depth[merged] = max(
            depth[left], depth[right] + len(vocabulary.tokens[left])
        )
    return max(depth)


class StreamingEncoder:
    """Encodes text chunks as token ids packed into 32-bit integers. The ids don't depend on chunk boundaries."""

    def __init__(self, vocabulary: Vocabulary):
        self.lookahead = compute_lookahead_bound(vocabulary)
        # Python matches a character class twice as fast if it is limited to the BMP, which covers most texts.
        self._narrow_pieces = pretokenizer_pattern(0xFFFF)
        self._any_pieces = pretokenizer_pattern()
        self._added = vocabulary.added
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )
        self._longest_added = max(map(len, longest_first), default=1)
        self._piece_ids = _CachedPieceEncoder(vocabulary)

    def encode(self, chunks: Iterable[str]) -> Iterator[bytes]:
        """Yield packed ids as they become stable, and flush the remainder at the end of the input."""
        # Carried state: the tail of a possibly incomplete piece, and that piece's unstable bytes preceding the tail.
        pending_text, pending_bytes = "", b""
        for text, terminator in self._between_added_tokens(chunks):
            pieces = self._split(pending_text + text)
            pending_text = ""
            piece_prefix = ""
            if terminator is None and pieces:
                piece_prefix, pending_text = _pop_incomplete_pieces(pieces)
            if pending_bytes and pieces:
                yield _pack_tokens(
                    self._piece_ids.merge(pending_bytes + pieces.pop(0).encode())
                )
                pending_bytes = b""
            yield b"".join(map(self._piece_ids.__getitem__, pieces)) + (
                terminator or b""
            )
            pending_bytes += piece_prefix.encode()
            if len(pending_bytes) > 2 * self.lookahead:
                tokens = self._piece_ids.merge(pending_bytes)
                stable_end = max(
                    pos
                    for pos in range(len(pending_bytes) - self.lookahead)
                    if tokens[pos] is not None
                )
                yield _pack_tokens(tokens[:stable_end])
                pending_bytes = pending_bytes[stable_end:]

    def _split(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._narrow_pieces if is_bmp_only else self._any_pieces).findall(text)

    def _between_added_tokens(
        self, chunks: Iterable[str]
    ) -> Iterator[tuple[str, bytes | None]]:
        """Split the input on added tokens, yielding (text, terminator) pairs.

        The terminator is the added token's packed id, empty at the end of the input, or None if the text may continue.
        """
        buffer = ""
        for chunk, is_last in _flag_last_chunk(chunks):
            buffer, consumed = buffer + chunk, 0
            safe_end = len(buffer) if is_last else len(buffer) - self._longest_added + 1
            for match in self._added_pattern.finditer(buffer):
                if match.start() < safe_end:
                    yield buffer[consumed : match.start()], _pack_tokens(
                        [self._added[match[0]]]
                    )
                    consumed = match.end()
            safe_end = max(consumed, safe_end)
            yield buffer[consumed:safe_end], b"" if is_last else None
            buffer = buffer[safe_end:]


class _CachedPieceEncoder(dict):
    """Maps a complete piece to its packed ids, caching a bounded number of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self._byte_ids = vocabulary.byte_ids
        self._merges = {
            (left, right): (rank, merged)
            for rank, (left, right, merged) in enumerate(vocabulary.merges)
        }

    def __missing__(self, piece: str) -> bytes:
        ids = _pack_tokens(self.merge(piece.encode()))
        if len(self) == _REMEMBERED_PIECES:
            # Frequent pieces tend to be cached early, so evict the newer half.
            for _ in range(_REMEMBERED_PIECES // 2):
                self.popitem()
        if len(piece) <= _LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int | None]:
        """Apply merges by rank, leftmost first. Each token id is stored at its first byte offset, with None elsewhere."""
        tokens = [*map(self._byte_ids.__getitem__, data), None]
        get_merge = self._merges.get
        next_pos = list(range(1, len(data) + 2))
        prev_pos = list(range(-1, len(data)))
        queue = [
            (merge, pos)
            for pos, merge in enumerate(map(get_merge, zip(tokens, tokens[1:])))
            if merge
        ]
        heapq.heapify(queue)
        while queue:
            merge, pos = heapq.heappop(queue)
            if get_merge((tokens[pos], tokens[next_pos[pos]])) is merge:
                tokens[pos], tokens[next_pos[pos]] = merge[1], None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                if merge := get_merge((tokens[prev_pos[pos]], tokens[pos])):
                    heapq.heappush(queue, (merge, prev_pos[pos]))
                if merge := get_merge((tokens[pos], tokens[next_pos[pos]])):
                    heapq.heappush(queue, (merge, pos))
        return tokens


class StreamingDecoder:
    """Decodes chunks of token ids to text, buffering only the bytes of an incomplete character between chunks."""

    def __init__(self, vocabulary: Vocabulary):
        self._unknown = len(vocabulary.tokens)
        self._tokens = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def decode(self, id_chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Yield the characters each chunk completes, then U+FFFD if the input ends mid-character."""
        utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for ids in id_chunks:
            data, _ = flatten_bytes(
                self._tokens.take(
                    np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
                )
            )
            yield utf8_decoder.decode(data.tobytes())
        yield utf8_decoder.decode(b"", final=True)


def _encode_batch(texts: pa.Array, encoder: StreamingEncoder) -> pa.Array:
    packed = [
        b"".join(encoder.encode(_iter_chunks(text))) for text in texts.to_pylist()
    ]
    return from_values(*unpack_ids(pa.array(packed, pa.binary())))


def _decode_batch(id_lists: pa.Array, decoder: StreamingDecoder) -> list[str]:
    ids, offsets = flatten_values(id_lists, null=-1)
    return [
        "".join(decoder.decode(_iter_chunks(row)))
        for row in np.split(ids, offsets[1:-1])
    ]


def _pop_incomplete_pieces(pieces: list[str]) -> tuple[str, str]:
    """Pop the trailing pieces that more input could change. Return (confirmed piece prefix, text to split again)."""
    last = pieces.pop()
    if len(last) > _CONTEXT_LENGTH:
        return last[:-_CONTEXT_LENGTH], last[-_CONTEXT_LENGTH:]
    return "", pieces.pop() + last if pieces[-1:] == ["'"] else last


def _flag_last_chunk(chunks: Iterable[str]) -> Iterator[tuple[str, bool]]:
    remaining = iter(chunks)
    chunk = next(remaining, "")
    for next_chunk in remaining:
        yield chunk, False
        chunk = next_chunk
    yield chunk, True


def _iter_chunks(sequence: str | np.ndarray) -> Iterator:
    return (
        sequence[start : start + _CHUNK_SIZE]
        for start in range(0, len(sequence), _CHUNK_SIZE)
    )


def _pack_tokens(tokens: list[int | None]) -> bytes:
    return array("i", [token for token in tokens if token is not None]).tobytes()
