"""Main text extraction for web pages. The entry point is :mod:`lendcart.llm.html.extraction`."""
