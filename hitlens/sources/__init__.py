"""Readers for the raw inputs: log lines, event messages, window updates, requests."""
