"""ORC storage for token ids, sorted by ``doc_id`` in ascending order.

Each row is one document. ORC stores a stripe's token ids as one run-length encoded integer stream,
using only the bit width they need. Each stripe can be read by a separate task. Its row index holds
min/max statistics and a Bloom filter on ``doc_id`` for every few hundred rows, so a lookup by id
skips almost all other data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, xxhash64

from seatledger.llm.arrays import to_list_array
from seatledger.llm.encoding import BATCH_BYTES, Vocabulary
from seatledger.llm.frames import (
    Columns,
    select_id_and_text,
    map_batches,
    split_batches,
)
from seatledger.sources.filesystem import escape_glob

_ENCODED_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class TokenStore:
    """A directory with token ids in ``tokens`` and each file's global token offset in ``parts``."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        stripe_bytes: int = 16 << 20,
        rows_per_index_entry: int = 1000,
    ) -> None:
        """Encode each document once in full and write the store, which must not exist yet.

        Null text is treated as empty, so it encodes to just the end-of-document token. Null ids
        sort first. Duplicate rows are all written, and rows with the same id are ordered by a hash
        of their text. Other columns are ignored, and empty input produces an empty store.

        ``parts`` is written last, so its presence marks the store as complete.
        """

        def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            tokens_written = 0
            for batch in split_batches(batches, BATCH_BYTES):
                token_ids, offsets = vocabulary.encode(batch["text"])
                yield {
                    "doc_id": batch["doc_id"],
                    "start_in_part": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_list_array(token_ids.view("<i4"), offsets),
                }
                tokens_written += len(token_ids)

        sort_keys = ("doc_id", xxhash64("text"))
        sorted_df = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        encoded_df = map_batches(
            sorted_df, encode_partition, _ENCODED_SCHEMA
        ).withColumn("part", spark_partition_id())
        options = {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.stripe.size": stripe_bytes,
            "orc.rows.between.memory.checks": 1000,
            "orc.create.index": True,
            "orc.row.index.stride": rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": 0.01,
        }
        encoded_df.write.options(**options).orc(f"{self.path}/tokens")

        part_sizes_df = (
            self._tokens().groupBy("part").agg(F.sum("n_tokens").alias("size"))
        )
        part_offset = F.sum("size").over(Window.orderBy("part")) - col("size")
        part_sizes_df.select("part", part_offset.alias("before")).write.orc(
            f"{self.path}/parts"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``.

        No shuffle is needed, and filters on ``doc_id`` are pushed down to the ORC indexes. The
        broadcast table has one row per file.
        """
        part_offsets_df = self._table("parts", "part int, before long")
        start = (col("before") + col("start_in_part")).alias("start")
        joined_df = self._tokens().join(broadcast(part_offsets_df), "part")
        return joined_df.select("doc_id", start, "n_tokens", "ids")

    def _tokens(self) -> DataFrame:
        return self._table("tokens", f"{_ENCODED_SCHEMA}, part int")

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).orc(escape_glob(f"{self.path}/{name}"))
