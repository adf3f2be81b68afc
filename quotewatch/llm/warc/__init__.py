"""Builds metadata and plain-text derivatives from the response records of WARC files (ISO 28500)."""

from quotewatch.llm.warc.archives import read_archives, write_archives
from quotewatch.llm.warc.derivatives import build_derivatives

__all__ = ["build_derivatives", "read_archives", "write_archives"]
