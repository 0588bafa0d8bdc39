"""Sentiment and topic models. Sentiment models are interchangeable in the gold layer load."""
