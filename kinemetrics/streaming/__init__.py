"""Structured Streaming forms of the jobs: typed or raw inputs as streams, the per-ball
fold kept in the state store, and sinks that survive restarts."""
