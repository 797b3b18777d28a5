"""Structured Streaming jobs that keep stored tables up to date.

Late data is never dropped, so results don't depend on micro-batch boundaries or order. Each job
checkpoints to its store folder and resumes from there without losing or duplicating rows.
"""
