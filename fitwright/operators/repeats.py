"""Row deduplication for batch and streaming DataFrames."""

import numpy as np
from pyspark.sql import DataFrame


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Drop duplicate rows. Rows with the same ID must be identical, and IDs must not be null.

    Each task deduplicates before the shuffle, so a heavily duplicated row does not cause skew.
    Streaming queries keep all IDs in state, so duplicates are dropped however late they arrive.
    """
    if not df.isStreaming:
        return df.distinct()

    # Spark performs map-side deduplication only in batch queries.
    def deduplicate_batches(batches):
        for batch in batches:
            ids = batch[id_column].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(ids, return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([id_column])
