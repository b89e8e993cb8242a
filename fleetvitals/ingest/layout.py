"""Partition exports into evenly sized data files, clustered by section and instance.

An export's *cell* is a Z-order value that interleaves the bits of its section and instance buckets. Cells are sorted
and range-partitioned by cumulative byte size, so one section or instance spans about sqrt(n) of n files. Exports are
positioned within a cell by hash, which handles skew: an instance with a third of the fleet's data fills a third of the
files. The position is a fraction of the cell's size, so locality is preserved when the cell grows or shrinks, and
compaction builds each new file from only a few old ones.

The layout depends only on names and sizes and uses no sampling, so partitioning is deterministic across task retries.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetvitals.ingest.exports import FILE_KEY, SECTION_BUCKETS, section_bucket

INSTANCE_BUCKETS = 4096

# Fixed overhead for an export's name and validation result, even if the export is empty.
_BYTES_PER_EXPORT = 100

_POSITIONS_PER_CELL = 1 << 30


def instance_bucket() -> Column:
    """Return the hash bucket of ``instance_name``."""
    return (F.crc32("instance_name") % INSTANCE_BUCKETS).cast("int")


@dataclass(frozen=True)
class FileLayout:
    """Export counts and byte sizes for the non-empty Z-order ``cells``, sorted by cell. At most 64 * 4,096 rows."""

    cells: pa.Table

    @classmethod
    def of(cls, exports: DataFrame) -> "FileLayout":
        """Build a layout from (instance_name, section, piece, n_bytes) rows."""
        cell_stats = exports.groupBy(_cluster_cell().alias("cell")).agg(
            F.count("*").alias("n_entries"),
            F.count("piece").alias("n_pieces"),
            F.count_if(F.zeroifnull("piece") == 0).alias("n_exports"),
            F.sum(F.col("n_bytes") + _BYTES_PER_EXPORT).alias("cell_bytes"),
        )
        return cls(cell_stats.toArrow().sort_by("cell"))

    @property
    def n_exports(self) -> int:
        """The number of exports, counting each once regardless of its splits."""
        return self._total("n_exports")

    @property
    def has_pieces(self) -> bool:
        """Whether any export was read in splits."""
        return self._total("n_pieces") > 0

    @property
    def n_bytes(self) -> int:
        """The total uncompressed size in bytes."""
        return self._total("cell_bytes")

    @property
    def most_in_a_cell(self) -> int:
        """The largest entry count of any cell. Bounds the exports per (instance, section), as each maps to one cell."""
        return pc.max(self.cells["n_entries"]).as_py() or 0

    def files_needed(self, bytes_per_file: float) -> int:
        """Return the number of data files required. A single export or split is never divided across files."""
        return max(
            min(math.ceil(self.n_bytes / bytes_per_file), self._total("n_entries")), 1
        )

    def deal(self, exports: DataFrame, n_files: int, *sort_cols: str) -> DataFrame:
        """Repartition the layout's rows, one partition per data file, sorted by cell, ``sort_cols`` and name."""
        with_cell = exports.withColumn("cell", _cluster_cell())
        if n_files == 1:
            partitioned = with_cell.repartition(1)
        else:
            cell_offsets = self.cells.append_column(
                "cell_end", pc.cumulative_sum(self.cells["cell_bytes"])
            )
            with_offsets = with_cell.join(
                F.broadcast(exports.sparkSession.createDataFrame(cell_offsets)),
                "cell",
                "left",
            )
            fraction = (
                F.pmod(
                    F.xxhash64(*FILE_KEY, F.zeroifnull("piece")),
                    F.lit(_POSITIONS_PER_CELL),
                )
                / _POSITIONS_PER_CELL
            )
            position = F.col("cell_end") - 1 - F.floor(fraction * F.col("cell_bytes"))
            partitioned = with_offsets.repartitionById(
                n_files, F.zeroifnull(position / self.n_bytes * n_files).cast("int")
            )
        return partitioned.sortWithinPartitions(
            "cell", *sort_cols, "section", *FILE_KEY, "piece"
        ).select(*exports.columns)

    def _total(self, column: str) -> int:
        return pc.sum(self.cells[column], min_count=0).as_py()


def _cluster_cell() -> Column:
    def spread_bits(bits: Column) -> Column:
        """Insert a zero between adjacent bits by parsing the binary digits as base 4."""
        return F.conv(F.bin(bits), 4, 10).cast("int")

    # There are more instance buckets than section buckets, so the extra instance bits become the low-order bits.
    bucket_ratio = INSTANCE_BUCKETS // SECTION_BUCKETS
    interleaved = 2 * spread_bits(section_bucket(F.col("section"))) + spread_bits(
        F.floor(instance_bucket() / bucket_ratio)
    )
    return interleaved * bucket_ratio + instance_bucket() % bucket_ratio
