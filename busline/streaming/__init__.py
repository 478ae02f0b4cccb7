"""Structured Streaming forms of the jobs: same transformations, with watermarks, checkpoints and
emission modes in place of the table rules."""
