"""Find the positions of potentially duplicated n-grams in a corpus, and group positions by document.

A position is a (`doc_id`, `start`) pair. Most n-grams in a corpus are unique, and this prefilter rules them out at a
shuffle cost of about nine bytes each. It allows a few false positives, but never misses a duplicated n-gram.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stallmark.llm.arrays import (
    change_mask,
    factorize,
    unpack_cells,
    lists,
    pack_by_partition,
    rebatch_by_text_size,
)
from stallmark.llm.corpus import group_by_partition
from stallmark.llm.words import first_and_duplicate_masks, hash_to_partition, rehash

PACKED_POSITIONS_SCHEMA = "part int, doc_ids binary, starts binary"

# The start value of a placeholder entry for positions that have already been emitted as duplicates.
DUPLICATE_SENTINEL = -1


class NgramBatch(NamedTuple):
    """The n-grams of a batch of documents. Equal n-grams must be in the same partition."""

    doc_ids: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    parts: np.ndarray


def assign_doc_partitions(doc_ids: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the partition that receives each document's positions."""
    return hash_to_partition(rehash(doc_ids), num_partitions)


def unpack_positions(partition: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        unpack_cells(partition["doc_ids"], np.int64)[0],
        unpack_cells(partition["starts"], np.int32)[0],
    )


def pack_positions(
    doc_ids: np.ndarray, starts: np.ndarray, num_partitions: int
) -> pa.Table:
    """Pack positions into the format expected by `runs_by_document`."""
    return pa.Table.from_batches(
        [
            pack_by_partition(
                assign_doc_partitions(doc_ids, num_partitions),
                doc_ids=doc_ids,
                starts=starts,
            )
        ]
    )


def find_duplicate_candidates(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], NgramBatch],
    num_partitions: int,
) -> DataFrame:
    """Find positions whose n-gram shares its partition and 32-bit checksum with another, packed for `runs_by_document`.

    An n-gram repeated within a batch is a known duplicate. Its positions bypass the checksum partitions, which receive
    only one sentinel entry for it, so that a frequent n-gram cannot skew a partition.
    """

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ngrams in map(extract_ngrams, rebatch_by_text_size(batches)):
            (is_first, is_duplicate), starts = first_and_duplicate_masks(
                ngrams.hashes
            ), ngrams.starts.astype(np.int32)
            yield pack_by_partition(
                np.concatenate(
                    [
                        ngrams.parts[is_first],
                        num_partitions
                        + assign_doc_partitions(
                            ngrams.doc_ids[is_duplicate], num_partitions
                        ),
                    ]
                ),
                doc_ids=np.concatenate(
                    [ngrams.doc_ids[is_first], ngrams.doc_ids[is_duplicate]]
                ),
                starts=np.concatenate(
                    [
                        np.where(is_duplicate, DUPLICATE_SENTINEL, starts)[is_first],
                        starts[is_duplicate],
                    ]
                ),
                checksums=np.pad(
                    (rehash(ngrams.hashes[is_first]) >> 32).astype(np.uint32),
                    (0, is_duplicate.sum()),
                ),
            )

    def filter_candidates(partition: pa.Table) -> pa.Table:
        doc_ids, starts = unpack_positions(partition)
        is_candidate = starts != DUPLICATE_SENTINEL
        if partition["part"][0].as_py() < num_partitions:
            is_candidate &= first_and_duplicate_masks(
                unpack_cells(partition["checksums"], np.uint32)[0].astype(np.uint64)
                << 32
            )[1]
        return pack_positions(
            doc_ids[is_candidate], starts[is_candidate], num_partitions
        )

    return group_by_partition(
        texts.mapInArrow(
            partition_ngrams, f"{PACKED_POSITIONS_SCHEMA}, checksums binary"
        )
    ).applyInArrow(filter_candidates, PACKED_POSITIONS_SCHEMA)


def runs_by_document(
    positions: DataFrame, reach: int = 1, cut_every: int = 2**31 - 1
) -> DataFrame:
    """Merge the positions of each `doc_id` into sorted `runs`, each holding its `first` and `last` start position.

    A run continues while the next start is at most `reach` away, but never crosses a multiple of `cut_every`.
    """

    def build_runs(partition: pa.Table) -> pa.Table:
        doc_ids, starts = unpack_positions(partition)
        order = np.argsort(factorize(doc_ids).astype(np.int64) << 32 | starts)
        doc_ids, starts = doc_ids[order], starts[order]
        run_offsets = np.flatnonzero(
            change_mask(doc_ids, starts // cut_every)
            | (np.diff(starts, prepend=0) > reach)
        )
        runs = pa.StructArray.from_arrays(
            [starts[run_offsets], starts[np.roll(run_offsets, -1) - 1]],
            ["first", "last"],
        )
        doc_offsets = np.flatnonzero(change_mask(doc_ids[run_offsets]))
        return pa.table(
            {
                "doc_id": doc_ids[run_offsets[doc_offsets]],
                "runs": lists(runs, np.diff(doc_offsets, append=len(runs))),
            }
        )

    return group_by_partition(positions).applyInArrow(
        build_runs, "doc_id long, runs array<struct<first: int, last: int>>"
    )
