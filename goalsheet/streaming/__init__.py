"""Streaming jobs that incrementally update tables as matches and feed messages arrive.

Results and their duplicates can arrive years late and must still be processed, so no stream uses a
watermark. Each micro-batch writes its output under its batch id, which makes replays idempotent.
"""
