"""Incremental maintenance of claim features and claim cells from streamed reserve records."""
