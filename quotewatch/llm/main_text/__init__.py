"""Main-text extraction from web pages, using gradient-boosted trees to classify DOM nodes."""

from quotewatch.llm.main_text.extraction import (
    extract_main_text,
    fit_extractor,
    stock_extractor,
)

__all__ = ["extract_main_text", "fit_extractor", "stock_extractor"]
