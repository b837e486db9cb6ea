"""Column expressions shared by batch and streaming jobs.

Everything here builds native Spark expressions (regex, casts, date
functions), so it stays inside whole-stage code generation.
"""
