"""Restartable Structured Streaming jobs.

Every job reads its source as a stream, keeps what it must remember (seen
message positions, emitted ids, running counts) in checkpointed state or in
tables written per micro-batch, and resumes after a stop from its
checkpoint without losing or repeating output.
"""
