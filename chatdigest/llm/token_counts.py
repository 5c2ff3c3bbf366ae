"""Count tokens for a SentencePiece BPE model using vectorised merges over symbol arrays.

Each task splits its texts into pre-tokens at boundaries that no vocabulary piece can span, and stores the
distinct pre-tokens as one ragged array of symbols. Each iteration merges the lowest-ranked pair in every
pre-token. The symbols that remain are the tokens.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from chatdigest.llm.batches import code_points, offsets, slice_text_batches

# Each iteration merges one pair per pre-token, so the cost is quadratic in length. Longer pre-tokens use a heap.
MAX_VECTORIZED_LENGTH = 512

_SPACE_MARK = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary stored as lookup arrays.

    Symbols are piece ids, followed by one byte-fallback symbol per UTF-8 length for out-of-vocabulary characters.
    """

    symbol_of_character: np.ndarray
    tokens_of_symbol: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    can_cut: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "MergeTable":
        """Load a byte-fallback BPE model that only escapes spaces and adds a dummy prefix. Reject other models."""
        model = SentencePieceProcessor(model_file=model_path)
        vocab_size = model.get_piece_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            i
            for i in range(vocab_size)
            if not any(check(i) for check in special_checks)
        ]
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in normal_ids
        }
        rank_by_id = np.unique(
            [-model.get_score(piece_id) for piece_id in range(vocab_size)],
            return_inverse=True,
        )[1]

        symbols = (
            vocab_size
            + np.searchsorted([0x80, 0x800, 0x10000], np.arange(0x110000), side="right")
        ).astype(np.int32)
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        merges = [(np.iinfo(np.int64).max, _NO_MERGE_RANK, 0)]
        for piece, piece_id in vocab.items():
            if len(piece) == 1:
                symbols[ord(piece)] = piece_id
            piece_bytes = list(piece.encode())
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
            splits = (
                (vocab.get(piece[:pos]), vocab.get(piece[pos:]))
                for pos in range(1, len(piece))
            )
            merges += [
                (pair[0] << 32 | pair[1], rank_by_id[piece_id], piece_id)
                for pair in splits
                if None not in pair
            ]
        pairs, ranks, results = np.array(sorted(merges)).T.copy()
        token_counts = np.concatenate([np.ones(vocab_size, np.int32), [1, 2, 3, 4]])
        table = cls(
            symbols,
            token_counts,
            pairs,
            ranks.astype(np.int32),
            results.astype(np.int32),
            can_split.ravel(),
        )

        probe = "  Unbelievably ﬁne\ttokenisation,  1234 times \U0010fffd\n"
        if table.count(pa.array([probe]))[0] != len(model.encode(probe)):
            raise ValueError(
                f"{model_path} is no BPE model with byte fallback and without normalisation"
            )
        return table

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text. Texts must be non-null."""
        pre_tokens, text_offsets = self._pre_tokens(texts)
        encoded = pre_tokens.dictionary_encode()
        symbols = self.symbol_of_character[code_points(encoded.dictionary)]
        lengths = pc.utf8_length(encoded.dictionary).to_numpy()
        seq_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        is_short = lengths <= MAX_VECTORIZED_LENGTH
        counts = self._merge_together(
            symbols[is_short[seq_ids]], seq_ids[is_short[seq_ids]], len(lengths)
        )
        starts = offsets(lengths)
        for seq_id in np.flatnonzero(~is_short):
            counts[seq_id] = self._merge_alone(
                symbols[starts[seq_id] : starts[seq_id + 1]]
            )
        return np.diff(offsets(counts[encoded.indices.to_numpy()])[text_offsets])

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens in order, and each text's offset into them."""
        unescaped = pc.replace_substring(
            texts.cast(pa.large_string()), _SPACE_MARK, " "
        )
        prefixed = pc.if_else(
            pc.equal(unescaped, ""),
            unescaped,
            pc.binary_replace_slice(unescaped, 0, 0, " "),
        )
        byte_offsets = offsets(pc.binary_length(prefixed).to_numpy())
        data = np.frombuffer(prefixed.buffers()[2] or b"", np.uint8, byte_offsets[-1])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.can_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return pre_tokens, np.searchsorted(boundaries, byte_offsets)

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's row in the merge table, or -1 (the sentinel row) if the pair has no merge."""
        keys = left.astype(np.int64) << 32 | right
        rows = np.searchsorted(self.pairs, keys).astype(np.int32)
        return np.where(self.pairs[rows] == keys, rows, -1)

    def _merge_together(
        self, symbols: np.ndarray, seq_ids: np.ndarray, num_sequences: int
    ) -> np.ndarray:
        """Count tokens per sequence of a ragged array, where ``seq_ids`` maps each symbol to its sequence."""
        counts = np.zeros(num_sequences, np.int64)
        merge_rows = np.full(len(symbols), -1, np.int32)
        stale = np.ones(len(symbols), bool)
        while len(symbols):
            is_last = np.append(seq_ids[1:] != seq_ids[:-1], True)
            merge_rows[stale] = -1
            changed = np.flatnonzero(stale & ~is_last)
            merge_rows[changed] = self._merge_of(symbols[changed], symbols[changed + 1])

            starts = np.flatnonzero(np.append(True, is_last[:-1]))
            # Break ties by position so that the leftmost of equally ranked pairs merges first.
            best = np.minimum.reduceat(
                self.ranks[merge_rows].astype(np.int64) << 32 | np.arange(len(symbols)),
                starts,
            )
            done = best >> 32 == _NO_MERGE_RANK
            counts[seq_ids[starts[done]]] = np.add.reduceat(
                self.tokens_of_symbol[symbols], starts
            )[done]

            positions = best[~done] & 0xFFFFFFFF
            symbols[positions] = self.results[merge_rows[positions]]
            stale = np.zeros(len(symbols), bool)
            stale[positions] = stale[positions - 1] = True
            keep = np.repeat(~done, np.diff(starts, append=len(symbols)))
            keep[positions + 1] = False
            symbols = symbols[keep]
            seq_ids = seq_ids[keep]
            merge_rows = merge_rows[keep]
            stale = stale[keep]
        return counts

    def _merge_alone(self, sequence: np.ndarray) -> int:
        """Count tokens in one long sequence using a heap, in the same merge order as the vectorised path."""
        merge_cache: dict[tuple[int, int], tuple[int, int]] = {}
        symbols, heap = [-1, *sequence.tolist(), -1], []
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def push_candidate(pos: int) -> None:
            pair = symbols[pos], symbols[next_pos[pos]]
            if pair not in merge_cache:
                row = self._merge_of(*np.array(pair)[:, None])[0]
                merge_cache[pair] = int(self.ranks[row]), int(self.results[row])
            if merge_cache[pair][0] != _NO_MERGE_RANK:
                heapq.heappush(heap, (merge_cache[pair][0], pos, pair))

        for pos in range(1, len(sequence)):
            push_candidate(pos)
        while heap:
            _, pos, pair = heapq.heappop(heap)
            if (symbols[pos], symbols[right_pos := next_pos[pos]]) == pair:
                symbols[pos], symbols[right_pos] = merge_cache[pair][1], -1
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return int(
            self.tokens_of_symbol[[symbol for symbol in symbols if symbol >= 0]].sum()
        )


def count_tokens(documents: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``n_bytes`` (UTF-8) and ``n_tokens`` of the full ``text`` for each input row.

    Counts match SentencePiece without BOS and EOS tokens; strings like ``<s>`` are treated as plain text.
    A null text is treated as empty and has no tokens. Other columns are ignored.
    """
    table_broadcast = documents.sparkSession.sparkContext.broadcast(
        vars(MergeTable.load(model_path))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MergeTable(**table_broadcast.value)
        for batch in slice_text_batches(batches):
            texts = batch["text"].fill_null("")
            byte_counts = pc.binary_length(texts).cast(pa.int64())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": byte_counts,
                    "n_tokens": table.count(texts),
                }
            )

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(
        count_partition,
        StructType([texts.schema[0]]).add("n_bytes", "long").add("n_tokens", "long"),
    )
