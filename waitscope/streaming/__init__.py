"""Structured Streaming jobs that keep warehouse tables current as data arrives."""
