"""Sinks for output tables and queue directories on a shared file system."""
