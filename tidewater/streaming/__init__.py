"""Continuous forms of the jobs over topic streams, with checkpointed restarts."""
