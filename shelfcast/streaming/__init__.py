"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving sales always count toward their event month, so there are no watermarks. State is
one row per series and month, never per daily row. Each job takes a trigger ``interval`` such as
``"5 minutes"``; without one it processes all available data and stops. When restarted with the
same workspace, it resumes without losing or duplicating rows.
"""
