"""URL filtering with a Bloom filter cascade, using only built-in Spark functions."""

from quotewatch.llm.urls.rules import judge_urls, keep_allowed_urls

__all__ = ["judge_urls", "keep_allowed_urls"]
