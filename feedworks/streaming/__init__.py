"""Structured Streaming: topic sources and sinks, micro-batch upsert logs and
the streaming forms of the meter and post jobs."""
