"""Restartable batch jobs that write their output under a root directory."""
