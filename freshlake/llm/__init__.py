"""Preparing text collections for language-model training: scoring, filtering, deduplicating,
mixing, masking, formatting and encoding documents as Spark jobs."""
