"""Structured Streaming front ends: daily gains, branch notices and selling
clients kept current as rows arrive, and ledger recomputation of the
client-quarters each micro-batch touches."""
