"""Structured Streaming jobs. Each processes its micro-batches with the same steps as its batch counterpart.

Late data is always accepted, so no event-time watermark can bound a state store. State is kept in
warehouse tables instead, and every step is idempotent, which gives each job exactly-once semantics.
"""
