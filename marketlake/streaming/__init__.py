"""Structured Streaming jobs: the app event stream and the order record feed."""
