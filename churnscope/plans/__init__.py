"""Runnable jobs: each reads a warehouse folder and returns (or writes) a result."""
