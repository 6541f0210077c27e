"""Batch jobs. Stages exchange data only through a ``Workspace``."""
