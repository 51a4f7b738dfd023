"""Streaming jobs that process input as it arrives.

Input can be arbitrarily late and delivered multiple times, so no watermark is safe. State is
therefore kept in persisted tables instead of the state store. Each micro-batch is written as one
run of its output, which commits atomically and is skipped on replay.
"""
