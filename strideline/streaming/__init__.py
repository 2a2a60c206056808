"""Structured Streaming jobs over a folder of landed fetch files.

Every job reads the landing folder as a file stream with the declared
landing schema, keeps its progress in a checkpoint folder, and applies each
micro-batch with ``foreachBatch`` through the same replay-safe writes as the
batch jobs. No watermark is used: fetches may arrive weeks late and must still
rescore their days, and staging keys live in tables, not in streaming state.
"""
