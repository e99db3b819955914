"""Streaming jobs replayed over full tables, with a restart after every batch."""
