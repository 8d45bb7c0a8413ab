"""Streaming jobs that incrementally update warehouse tables as export files arrive.

On-chain data can arrive days late and must not be dropped, so no job sets a watermark. Job state is
stored in tables, of which each micro-batch reads only the relevant parts, and writes are tagged with
the batch id for idempotency. Results do not depend on batch boundaries, late data or restarts.
"""
