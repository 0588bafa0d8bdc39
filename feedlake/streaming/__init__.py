"""Structured Streaming jobs over landing directories. All resume from checkpoints on restart."""
