"""Structured Streaming jobs that keep tables up to date as files arrive.

Devices can upload days late and the batch reports include those rows, so no job uses a watermark.
Each job stores its checkpoint under its output root and resumes from it on restart.
"""
