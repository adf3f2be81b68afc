"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard verification."""

from quotewatch.llm.near_duplicates.groups import (
    drop_near_duplicates,
    group_near_duplicates,
)
from quotewatch.llm.near_duplicates.sketches import MinHash

__all__ = ["MinHash", "drop_near_duplicates", "group_near_duplicates"]
