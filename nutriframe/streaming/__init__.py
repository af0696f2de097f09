"""Structured Streaming jobs: landed pages, the product feed and dashboard picks, with checkpointed restarts."""
