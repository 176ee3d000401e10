"""Batch research assistant: prompt routing, command execution and reply generation."""
